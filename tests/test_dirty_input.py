"""Broken JSON, identical descriptions and repeated results. All rows are made up for the tests."""

from __future__ import annotations

from enrolflow.functions.text import field_list
from enrolflow.operators import clean
from enrolflow.plans.common import Dataset
from enrolflow.streaming.events import parse_events


def test_field_lists_must_be_whole_json(spark):
    texts = ['["Art", " x "]', '["art"] tail', "['art']", '["art"', "", None, "[]", '{"a": 1}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["f"] for r in rows.select("i", field_list("t").alias("f")).collect()}
    assert got == {0: ["art", "x"], **{i: [] for i in range(1, 8)}}


def test_stream_lines_must_be_whole_json(spark):
    good = '{"result": {"user_id": " U_1 ", "course_id": "C_2"}}'
    lines = [good, good + " tail", good.replace('"', "'"), good[:-1], "", None, '{"x": 1, "result": {"course_id": "C_3", "user_id": "U_4", "y": [1]}}']
    events = parse_events(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id bigint, line string"))
    assert sorted(tuple(r) for r in events.collect()) == [(0, "U_1", "C_2"), (6, "U_4", "C_3")]


def test_core_filter_runs_until_nothing_is_removed(spark):
    # A path of learners and courses: every round removes only its two ends.
    path = [(f"u{i}", f"c{i + j}") for i in range(8) for j in (0, 1)]
    pairs = spark.createDataFrame([*path, *[(u, c) for u in ("v", "w") for c in ("x", "y")]], "user_id string, course_id string")
    left, rounds = clean.n_core(pairs, 2, 2)
    left = left.select("user_id", "course_id")
    assert {tuple(r) for r in left.collect()} == {(u, c) for u in ("v", "w") for c in ("x", "y")} and rounds > 4


def test_a_second_result_leaves_the_first_readable(spark, tiny_dir):
    ds = Dataset(spark, tiny_dir)
    first, second = ds.write(spark.range(3), "twice"), ds.write(spark.range(5), "twice")
    assert (first.count(), second.count()) == (3, 5)


def test_enrolments_are_grouped_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(clean, "TASK_ROWS", 10)
    rows = [(f"U_{i % 90}", f"C_{i % 7}", str(i)) for i in range(900)]
    pairs = clean.first_enrolments(spark.createDataFrame(rows, "user_id string, course_id string, enroll_time string"))
    assert pairs.count() == 630 and pairs.rdd.getNumPartitions() == 90
