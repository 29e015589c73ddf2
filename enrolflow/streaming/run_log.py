"""A log of micro-batches that stays quick to read, however many there were.

Every micro-batch writes one run. Whenever ``FAN_IN`` runs of a level are complete, they are merged into one run of
the next level, so after n micro-batches a reader opens fewer than ``FAN_IN`` runs on each of about log n levels.
A run lies in ``level=L/group=G/run=R/try=T``: level, number of the run that it will be merged into, its own number,
and one folder for each attempt to write it. An attempt counts once it is complete; later ones are not made.
Merged runs stay where they are, for readers that have begun with them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Runs that are merged into one.
FAN_IN = 8


def _numbers(spark: SparkSession, folder: str, kind: str) -> list[int]:
    """The numbers N of the folders ``kind=N`` in a folder, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n.removeprefix(f"{kind}=")) for n in names if n.startswith(f"{kind}="))


def _complete(spark: SparkSession, run: str) -> str | None:
    """The complete attempt at a run, if there is one."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{run}/try=*/_SUCCESS")
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(str(f.getPath().getParent()) for f in fs.globStatus(done) or [])
    return found[0] if found else None


def _folder(log: str, level: int, number: int, fan_in: int) -> str:
    return f"{log}/level={level}/group={number // fan_in}/run={number}"


def _write_once(rows: DataFrame, run: str) -> None:
    if _complete(rows.sparkSession, run) is None:
        rows.write.parquet(f"{run}/try={uuid.uuid4().hex[:12]}")


def append(rows: DataFrame, log: str, batch_id: int, merge: Callable[[DataFrame], DataFrame], fan_in: int = FAN_IN) -> None:
    """Write the rows of a micro-batch, empty ones too, and merge the runs that it completes.

    ``merge`` turns the rows of several runs into those to keep. Micro-batches are numbered from 0 without gaps.
    One that was stopped half-way may be written again.
    """
    spark = rows.sparkSession
    _write_once(rows, _folder(log, 0, batch_id, fan_in))
    level, number = 0, batch_id
    while (number + 1) % fan_in == 0:
        parts = [_complete(spark, _folder(log, level, n, fan_in)) for n in range(number + 1 - fan_in, number + 1)]
        level, number = level + 1, number // fan_in
        _write_once(merge(spark.read.schema(rows.schema).parquet(*parts)), _folder(log, level, number, fan_in))


def current_runs(spark: SparkSession, log: str, fan_in: int = FAN_IN) -> list[str]:
    """The fewest complete runs that hold all micro-batches so far."""
    runs, covered = [], 0  # micro-batches in the runs found
    for level in reversed(_numbers(spark, log, "level")):
        size = fan_in**level
        group = f"{log}/level={level}/group={covered // (size * fan_in)}"
        for number in _numbers(spark, group, "run"):
            path = _complete(spark, f"{group}/run={number}")
            if path and number * size == covered:
                runs.append(path)
                covered += size
    return runs


def write_batch(rows: DataFrame, log: str, batch_id: int) -> None:
    """Write the rows of a micro-batch to a log that merges nothing. One may be written again after a stop."""
    rows.write.parquet(f"{log}/run={batch_id}/try={uuid.uuid4().hex[:12]}")


def read_batches(spark: SparkSession, log: str, schema: StructType | str) -> DataFrame:
    """The rows of all micro-batches that :func:`write_batch` wrote, one complete attempt at each."""
    runs = [_complete(spark, f"{log}/run={n}") for n in _numbers(spark, log, "run")]
    runs = [run for run in runs if run]
    return spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)
