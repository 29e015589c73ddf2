"""Live histories equal the batch answer for files of mixed lines, late ones and replaced files. All lines are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from enrolflow.functions.text import json_string_list
from enrolflow.plans import live
from enrolflow.plans.common import Dataset

COURSES = [f"C_{i}" for i in range(1, 7)]
LEARNERS = [f"U_{i}" for i in range(1, 9)]


def _texts(path, names: str, rows: list[tuple]) -> None:
    pq.write_table(pa.table({n: pa.array([r[i] for r in rows], pa.string()) for i, n in enumerate(names.split())}), path)


def _dataset(data) -> None:
    (data / "interact_lines.parquet").mkdir(parents=True)
    _texts(data / "users.parquet", "user_id name gender year_of_birth school", [(u, *[None] * 4) for u in LEARNERS])
    _texts(data / "courses.parquet", "course_id name field prerequisites about name_vn about_vn", [(c, *[None] * 6) for c in COURSES])
    taken = [(u, c) for i, u in enumerate(LEARNERS) for c in COURSES[: 1 + i % 6]]
    at = pa.array([dt.datetime(2020, 1, 1) + dt.timedelta(days=i) for i in range(len(taken))], pa.timestamp("us"))
    pq.write_table(pa.table({"user_id": [u for u, _ in taken], "course_id": [c for _, c in taken], "enroll_time": at}), data / "user_course.parquet")
    weights = [("bias", 0.5), *((f"course:{c}", i / 7) for i, c in enumerate(COURSES))]
    factors = pa.array([[0.0] * 16] * len(weights), pa.list_(pa.float32()))
    pq.write_table(pa.table({"feature": [f for f, _ in weights], "weight": [w for _, w in weights], "factors": factors}), data / "fm_weights.parquet")


def _write(data, name: str, events: list[tuple]) -> None:
    lines = [json.dumps({"result": {"user_id": u, "course_id": c}}) for _, u, c in events]
    at = pa.array([dt.datetime(2022, 1, 1)] * len(events), pa.timestamp("us"))
    pq.write_table(pa.table({"line_id": [e[0] for e in events], "received_at": at, "line": lines}), data / "interact_lines.parquet" / name)


def _expected(events: list[tuple]) -> dict[int, list[int]]:
    histories = {u: [1 + k for k in range(1 + i % 6)] for i, u in enumerate(LEARNERS)}
    out = {}
    for line_id, user, course in sorted(events):
        histories[user] = [*histories[user], COURSES.index(course) + 1]
        out[line_id] = histories[user]
    return out


def _check(spark, data, events: list[tuple]) -> None:
    want = _expected(events)
    assert {r["line_id"]: r["history"] for r in live.running_history(spark, str(data)).collect()} == want
    top = {r["line_id"]: r["top5_courses"] for r in live.online_recommend(spark, str(data)).collect()}
    assert top == {i: [c for c in COURSES[::-1] if COURSES.index(c) + 1 not in h][:5] for i, h in want.items()}
    last = {u: (top[max(i for i, v, _ in events if v == u)], sum(v == u for _, v, _ in events)) for u in {u for _, u, _ in events}}
    assert {r["user_id"]: (r["top5_courses"], r["n_events"]) for r in live.streaming_recommendation_job(spark, str(data)).collect()} == last
    examples = {r["line_id"]: [t for t in r["pos"] if t] for r in live.online_examples(spark, str(data)).collect()}
    assert examples == {i: h[1:][-15:] for i, h in want.items() if len(h) > 1}


def test_many_files_of_mixed_lines_late_lines_and_replaced_files(spark, tmp_path):
    rng = random.Random(1)
    events = [(i, rng.choice(LEARNERS), rng.choice(COURSES)) for i in range(1, 901)]
    rng.shuffle(events)
    _dataset(tmp_path)
    for k in range(300):
        _write(tmp_path, f"part-{k}.parquet", events[2 * k : 2 * k + 2])
    _check(spark, tmp_path, events[:600])
    _write(tmp_path, "late.parquet", events[600:])  # ids between those already read
    _check(spark, tmp_path, events)
    kept = [*events[:600], *events[700:]]
    _write(tmp_path, "late.parquet", events[700:])
    _check(spark, tmp_path, kept)


def test_text_after_a_json_list_is_refused(spark):
    texts = ['["art"]', ' ["art"] ', '["art"],"x":1', '["art"],2', '["art"]]', '["art"', "[]", None, "", '["art"] x']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", json_string_list("text").alias("list"))
    assert dict(map(tuple, rows.collect())) == {0: ["art"], 1: ["art"], 6: []} | dict.fromkeys([2, 3, 4, 5, 7, 8, 9])
