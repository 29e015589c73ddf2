"""The log of micro-batches: few runs to open, the same newest lists, and half-written runs."""

from __future__ import annotations

import random

from enrolflow.plans.live import LISTS, newest_lists
from enrolflow.session import fresh_path
from enrolflow.streaming import run_log


def test_many_batches_are_read_from_few_runs(spark):
    rng, log, newest = random.Random(3), fresh_path(spark, "run_log"), {}
    for batch in range(34):
        rows = [(f"U_{u}", batch, [f"C_{rng.randrange(9)}"], 10 * batch + u) for u in rng.sample(range(40), 0 if batch == 5 else 3)]
        newest |= {r[0]: r for r in rows}
        if batch in (9, 15):  # written, but stopped before the stream noted it
            run_log.append(spark.createDataFrame(rows, LISTS).coalesce(1), log, batch, newest_lists, fan_in=4)
        run_log.append(spark.createDataFrame(rows, LISTS).coalesce(1), log, batch, newest_lists, fan_in=4)
        if batch in (0, 6, 15, 33):
            runs = run_log.current_runs(spark, log, fan_in=4)
            digits = [batch + 1 >> shift & 3 for shift in (0, 2, 4)]
            assert len(runs) == sum(digits)
            table = spark.read.schema(LISTS).parquet(*runs)
            assert {r["user_id"]: tuple(r) for r in newest_lists(table).collect()} == newest


def test_a_half_written_run_does_not_count(spark):
    log = fresh_path(spark, "run_log")
    assert run_log.current_runs(spark, log) == []
    rows = spark.createDataFrame([("U_1", 1, ["C_1"], 1)], LISTS)
    run_log.append(rows, log, 0, newest_lists)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log}/level=0/group=0/run=1/try=stopped")
    assert len(run_log.current_runs(spark, log)) == 1
    run_log.append(rows, log, 1, newest_lists)
    assert len(run_log.current_runs(spark, log)) == 2
