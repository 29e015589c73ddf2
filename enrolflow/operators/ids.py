"""Gap-free dense ids without funnelling rows through one partition.

The rows are range-partitioned on the ordering columns and sorted within each
partition; ``monotonically_increasing_id`` then carries (partition, position)
for every row.  After materialising that to the shared checkpoint folder, the
per-partition row counts (one small row per partition) give each partition's
offset, and ``offset + position`` is the dense rank.  Row numbers within groups
work the same way, with the offsets summed per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def _partitions(spark: SparkSession, n: int | None) -> int:
    return n or int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    out: str = "rn",
    group_by: Sequence[str] = (),
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order (within ``group_by`` groups).

    Ties in ``order_by`` are numbered in an arbitrary but fixed order; pass a
    unique ordering for a deterministic result.
    """
    spark = df.sparkSession
    group_by = list(group_by)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    keys = [F.col(g) for g in group_by] + order_cols
    n = _partitions(spark, partitions)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _POS_BITS))
    )
    ranged = ranged.checkpoint()
    if group_by:
        # Rows of one group are contiguous inside a partition, so a row's place
        # in its group there is its id minus the group's first id.  The counts
        # table has one row per (partition, group present in it).
        counts = ranged.groupBy("_pid", *group_by).agg(
            F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
        )
        w = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
        out_df = ranged.join(offsets, ["_pid", *group_by], "inner").withColumn(
            "_pos", F.col("_mid") - F.col("_first")
        ).drop("_first")
    else:
        ranged = ranged.withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK)))
        counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        # One row per partition, so this single-partition window and broadcast are bounded.
        offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
        out_df = ranged.join(F.broadcast(offsets), "_pid", "inner")
    return out_df.withColumn(out, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("bigint")).drop(
        "_mid", "_pid", "_pos", "_off"
    )


def dense_ids(
    keys: DataFrame,
    key: str,
    order_by: Sequence[str | Column] | None = None,
    start: int = 0,
    key_out: str = "org_id",
    id_out: str = "remap_id",
) -> DataFrame:
    """A gap-free dictionary ``(org_id, remap_id)`` over the distinct values of ``key``."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    order = list(order_by) if order_by else [key]
    if key not in [o for o in order if isinstance(o, str)]:
        order = order + [key]
    numbered = row_numbers(distinct, order, out=id_out, start=start)
    return numbered.select(F.col(key).alias(key_out), F.col(id_out))


def encode(df: DataFrame, col: str, dictionary: DataFrame, out: str, missing: int | None = -1) -> DataFrame:
    """Replace-by-lookup: add ``out`` = the dictionary id of ``col`` (``missing`` when absent)."""
    d = dictionary.select(F.col("org_id").alias(col), F.col("remap_id").alias(out))
    joined = df.join(d, col, "left")
    if missing is None:
        return joined
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(missing).cast("bigint")))
