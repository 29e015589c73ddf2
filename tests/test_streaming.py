"""The live jobs give the batch answer for any micro-batch split and after a restart."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from enrolflow.plans import live
from enrolflow.plans.common import Dataset
from enrolflow.streaming.events import ENVELOPE, parse_events, read_lines


def _split_lines(src_dir: str, parts: int) -> tuple[str, list[str]]:
    """Copy interact_lines into ``parts`` files by line_id range, oldest first."""
    table = pq.read_table(os.path.join(src_dir, "interact_lines.parquet")).sort_by("line_id")
    folder = tempfile.mkdtemp(prefix="lines-")
    staged = tempfile.mkdtemp(prefix="lines-staged-")
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), os.path.join(staged, name))
        os.utime(os.path.join(staged, name), (1_000_000 + i, 1_000_000 + i))
        names.append(name)
    return folder, [os.path.join(staged, n) for n in names]


def _publish(folder: str, files: list[str]) -> None:
    for path in files:
        target = os.path.join(folder, os.path.basename(path))
        with open(path, "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        st = os.stat(path)
        os.utime(target, (st.st_mtime, st.st_mtime))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_envelope_parsing(spark):
    # Made-up lines covering the dirty forms of the stream.
    lines = spark.createDataFrame(
        [
            (1, '{"result": {"user_id": "U_1", "course_id": "C_1"}}'),
            (2, '{"result":{"course_id":"C_2","user_id":"U_2"},"source":"web"}'),
            (3, '{"result": {"user_id": " U_3 ", "course_id": "c_3"}}'),
            (4, '{"result": {"user_id": null, "course_id": "C_4"}}'),
            (5, '{"result": {"user_id": "U_5"}}'),
            (6, '{"result": {"user_id": "U_6", "course_id": "C_6"'),
            (7, ""),
            (8, None),
            (9, '{"result": {"user_id": "  ", "course_id": "C_9"}}'),
        ],
        "line_id bigint, line string",
    )
    got = sorted(tuple(r) for r in parse_events(lines).collect())
    assert got == [(1, "U_1", "C_1"), (2, "U_2", "C_2"), (3, "U_3", "c_3")]
    assert ENVELOPE["result"].dataType.names == ["user_id", "course_id"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_histories_take_no_python_call_a_learner(spark, tiny_dir):
    plan = _plan(live.histories(Dataset(spark, tiny_dir)))
    assert "StateStoreSave" in plan and "Python" not in plan and "Pandas" not in plan


def test_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([(1, "{}")], "line_id bigint, line string").repartition(2)
    assert _plan(parse_events(lines)).count("from_json") <= 3


def test_history_independent_of_micro_batches(spark, small_dir):
    ds = Dataset(spark, small_dir)
    whole = live.running_history(spark, small_dir)
    folder, files = _split_lines(small_dir, 4)
    _publish(folder, files)
    lines = read_lines(spark, folder, max_files_per_trigger=1)
    hist = live.histories(ds, lines=lines)
    got = live.run_available(hist, ds, f"history-split-{os.path.basename(folder)}")
    assert _rows(got, ["line_id", "user_index", "history"]) == _rows(whole, ["line_id", "user_index", "history"])


def test_live_job_survives_restart(spark, small_dir):
    ds = Dataset(spark, small_dir)
    whole = live.streaming_recommendation_job(spark, small_dir)
    folder, files = _split_lines(small_dir, 5)
    name = f"live-restart-{os.path.basename(folder)}"
    _publish(folder, files[:2])
    query, log, _ = live.live_recommendation_stream(ds, lines=read_lines(spark, folder, max_files_per_trigger=1), name=name)
    query.awaitTermination()
    _publish(folder, files[2:])
    query, log, _ = live.live_recommendation_stream(ds, lines=read_lines(spark, folder, max_files_per_trigger=2), name=name)
    query.awaitTermination()
    got = live.latest_lists_table(spark, log)
    cols = ["user_id", "top5_courses", "n_events"]
    assert _rows(got, cols) == _rows(whole, cols)


def test_online_examples_laws(spark, small_dir):
    ex = live.online_examples(spark, small_dir)
    hist = live.running_history(spark, small_dir)
    n = Dataset(spark, small_dir).n_courses
    joined = ex.join(hist, ["line_id", "user_index"])
    assert ex.count() == hist.where(F.size("history") >= 2).count()
    bad = joined.where(
        (F.size("seq") != 15) | (F.size("pos") != 15) | (F.size("neg") != 15)
        | F.exists(F.arrays_zip("pos", "neg"), lambda z: (z["pos"] == 0) != (z["neg"] == 0))
        | F.exists("neg", lambda x: (x != 0) & (F.array_contains(F.col("history"), x) | (x < 1) | (x > n)))
        | (F.element_at("pos", -1) != F.element_at("history", -1))
        | (F.element_at("seq", -1) != F.element_at("history", -2))
    )
    assert bad.count() == 0


@pytest.mark.parametrize("parts", [3])
def test_stream_equals_batch_replay(spark, small_dir, parts):
    hist = live.running_history(spark, small_dir)
    last = hist.groupBy("user_index").agg(F.max_by(F.size("history"), "line_id").alias("final_len"))
    eq = live.stream_batch_equivalence(spark, small_dir)
    assert _rows(eq, ["user_index", "final_len"]) == _rows(last, ["user_index", "final_len"])
