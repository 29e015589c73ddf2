"""Keyed tables: one row per key, where the newest load that has a key decides its row.

A table lies in hash buckets. A load rewrites only the buckets that its keys fall into, and then writes a
manifest that names the folder of every bucket. Readers take the newest complete manifest, so a stopped load
leaves the table as it was. Within one load, a deterministic rule picks the row of a repeated key; loading the
same rows again therefore changes nothing. Folders that no newer manifest names stay until somebody removes
them (see :func:`superseded`), as a reader may still be using them.

One load at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Winner = Callable[[list[str]], Column]

#: The column of the stored files that holds the number of the load a row comes from.
LOAD = "__load"
BUCKET = "__bucket"
#: Rows in a bucket at a table's first load, about.
BUCKET_ROWS = 500_000

def greatest_row(cols: list[str]) -> Column:
    """Pick the greatest row of a key (struct order, NULL fields sort first)."""
    return F.max(F.struct(*[F.col(c) for c in cols]))


def latest_by(order_col: str) -> Winner:
    """Pick the row with the greatest ``order_col``; ties go to the greatest row."""

    def pick(cols: list[str]) -> Column:
        rest = [c for c in cols if c != order_col]
        return F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest]))

    return pick


def dedupe_on_key(rows: DataFrame, key: Sequence[str], winner: Winner = greatest_row) -> DataFrame:
    """One row per key: rows with a NULL key part are dropped, then one winner per key."""
    key = list(key)
    others = [c for c in rows.columns if c not in key]
    kept = rows.dropna(subset=key)
    if not others:
        return kept.distinct()
    picked = kept.groupBy(*key).agg(winner(others).alias("_w"))
    out = picked.select(*key, *[F.col("_w")[c].alias(c) for c in others])
    return out.select(*rows.columns)


@dataclass(frozen=True)
class Manifest:
    """The state of a keyed table after load ``number``: the folder of each bucket that has rows."""

    number: int
    buckets: int
    folders: dict[int, str]


def _folders(spark: SparkSession, target: str, prefix: str) -> list[str]:
    """Names of the complete folders of ``target`` that begin with ``prefix``, oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{target}/{n}/_SUCCESS")))


def read_manifest(spark: SparkSession, target: str) -> Manifest | None:
    target = target.rstrip("/")
    names = _folders(spark, target, "manifest=")
    if not names:
        return None
    rows = spark.read.parquet(f"{target}/{names[-1]}").collect()  # one row a bucket
    return Manifest(int(names[-1].split("=")[1].split("-")[0]), rows[0]["buckets"], {r["bucket"]: r["folder"] for r in rows if r["folder"]})


def superseded(spark: SparkSession, target: str) -> list[str]:
    """Folders of buckets that the newest manifest no longer names, for whoever tidies the storage."""
    target, manifest = target.rstrip("/"), read_manifest(spark, target)
    used = set(manifest.folders.values()) if manifest else set()
    loads = _folders(spark, target, "load=")
    jvm = spark.sparkContext._jvm
    found = []
    for name in loads:
        path = jvm.org.apache.hadoop.fs.Path(f"{target}/{name}")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found += [f"{name}/{s.getPath().getName()}" for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(set(found) - used)


def _read(spark: SparkSession, target: str, folders: list[str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{target}/{f}" for f in folders])


def read_keyed(spark: SparkSession, target: str, with_load: bool = False) -> DataFrame | None:
    """All rows of a keyed table, or None if nothing was ever loaded. ``with_load`` adds the load of each row."""
    target, manifest = target.rstrip("/"), read_manifest(spark, target)
    if manifest is None or not manifest.folders:
        return None
    table = spark.read.parquet(*[f"{target}/{f}" for f in manifest.folders.values()])
    return table if with_load else table.drop(LOAD)


def upsert(
    spark: SparkSession,
    target: str,
    rows: DataFrame,
    key: Sequence[str],
    winner: Winner = greatest_row,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Load ``rows`` into the keyed table at ``target`` and return the table's rows of the loaded keys.

    A loaded key's whole row comes from this load, also where its values are smaller or NULL; all other
    keys stay as they are.
    """
    target, before = target.rstrip("/"), read_manifest(spark, target)
    number = before.number + 1 if before else 0
    buckets = before.buckets if before else max(1, -(-rows.count() // bucket_rows))
    new = dedupe_on_key(rows, key, winner).withColumn(LOAD, F.lit(number))
    schema = new.schema
    folder = f"load={number:06d}-{uuid.uuid4().hex[:12]}"
    old = dict(before.folders) if before else {}
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    touched = [r[0] for r in new.select(bucket).distinct().collect()] if old else []  # at most one row a bucket
    kept = _read(spark, target, [old[b] for b in touched if b in old], schema)
    merged = new.unionByName(kept.join(new.select(*key), list(key), "left_anti")) if old else new
    written = merged.withColumn(BUCKET, bucket)
    if buckets > 1:
        written = written.repartition(min(buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))), BUCKET)
    written.write.partitionBy(BUCKET).parquet(f"{target}/{folder}")

    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/{folder}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fresh = {int(s.getPath().getName().split("=")[1]): f"{folder}/{s.getPath().getName()}" for s in fs.listStatus(path) if s.isDirectory()}
    state = [(b, f, buckets) for b, f in (old | fresh).items()] or [(0, None, buckets)]
    spark.createDataFrame(state, "bucket int, folder string, buckets int").coalesce(1).write.parquet(f"{target}/manifest={number:06d}-{uuid.uuid4().hex[:12]}")
    return _read(spark, target, list(fresh.values()), schema).where(F.col(LOAD) == number).drop(LOAD)
