"""A second Spark session goes on from what the first one stored. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq

SESSION = """
import json, sys
from pyspark.sql import SparkSession
from enrolflow.plans import catalog, live
from enrolflow.plans.common import Dataset
from enrolflow.sources.keyed import read_keyed
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
histories = sorted((r["line_id"], r["history"]) for r in live.running_history(spark, sys.argv[2]).collect())
loaded = sorted(r["teacher_id"] for r in catalog.load_teachers(spark, sys.argv[2]).collect())
stored = read_keyed(spark, Dataset(spark, sys.argv[2]).store_path("keyed", "teachers"))
print("RESULT" + json.dumps([histories, loaded, sorted(r["teacher_id"] for r in stored.collect())]))
"""


def _session(store: str, data: str):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    run = subprocess.run([sys.executable, "-c", SESSION, store, data], env=env, capture_output=True, text=True, timeout=300)
    assert "RESULT" in run.stdout, run.stderr[-2000:]
    return json.loads(run.stdout.split("RESULT")[1])


def _texts(path, names: str, rows: list[tuple]) -> None:
    pq.write_table(pa.table({n: pa.array([r[i] for r in rows], pa.string()) for i, n in enumerate(names.split())}), path)


def _lines(folder, first: int, courses: list[str]) -> None:
    text = [json.dumps({"result": {"user_id": "U_1", "course_id": c}}) for c in courses]
    ids = list(range(first, first + len(courses)))
    at = [dt.datetime(2022, 1, 1)] * len(courses)
    pq.write_table(pa.table({"line_id": ids, "received_at": pa.array(at, pa.timestamp("us")), "line": text}), folder / f"part-{first}.parquet")


def test_second_session_reads_only_what_is_new(tmp_path):
    data, lines = tmp_path / "data", tmp_path / "data" / "interact_lines.parquet"
    lines.mkdir(parents=True)
    _texts(data / "users.parquet", "user_id name gender year_of_birth school", [("U_1", None, None, None, None)])
    _texts(data / "courses.parquet", "course_id name field prerequisites about name_vn about_vn", [(c, *[None] * 6) for c in ("C_1", "C_2")])
    taken = {"user_id": ["U_1", "U_1"], "course_id": ["C_1", "C_2"], "enroll_time": pa.array([dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)], pa.timestamp("us"))}
    pq.write_table(pa.table(taken), data / "user_course.parquet")
    teacher = "teacher_id name name_en about job_title org_name"
    _texts(data / "teachers.parquet", teacher, [("T_1", *[None] * 5)])
    _lines(lines, 1, ["C_2", "C_1"])
    store = str(tmp_path / "store")
    assert _session(store, str(data)) == [[[1, [1, 2, 2]], [2, [1, 2, 2, 1]]], ["T_1"], ["T_1"]]

    _lines(lines, 3, ["C_2"])
    _texts(data / "teachers.parquet", teacher, [("T_2", *[None] * 5)])
    # Lines read twice would show up twice here, and a lost history would start from the enrolments again.
    assert _session(store, str(data)) == [[[1, [1, 2, 2]], [2, [1, 2, 2, 1]], [3, [1, 2, 2, 1, 2]]], ["T_2"], ["T_1", "T_2"]]
