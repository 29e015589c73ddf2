"""Helpers shared by the corpus operators: table access and skew-safe numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrolflow.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, by any path that Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there: later passes do not
    repeat the work before it, and a lost executor costs only a reread."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def positions_in_groups(df: DataFrame, group_by: Sequence[str], row_hash: Column, out: str) -> DataFrame:
    """Number the rows of each group 0, 1, ... without gathering a group in one task.

    A group's rows are dealt by ranges of ``row_hash`` into as many slices as there are shuffle
    partitions. Each slice is numbered on its own and shifted by the sizes of the slices before it, so
    rows are numbered in the order of their hash, however many slices there are. ``df`` is read twice,
    so it should be cheap to read (see :func:`cut`) and ``row_hash`` repeatable; rows that agree in
    ``row_hash`` are numbered in any order.
    """
    keys = list(group_by)
    slices = shuffle_partitions(df.sparkSession)
    share = F.shiftright("__hash", 32) + 2**31  # 0 to 2**32 - 1, in the order of the hash
    dealt = df.withColumn("__hash", row_hash).withColumn("__slice", F.floor(share * slices / 2**32))
    before = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(*keys, "__slice").agg(F.count(F.lit(1)).alias("__n"))
        .select(*keys, "__slice", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__shift"))
    )
    within = Window.partitionBy(*keys, "__slice").orderBy("__hash")
    numbered = dealt.withColumn("__row", F.row_number().over(within) - 1)
    return (
        numbered.join(shifts, [*keys, "__slice"])
        .withColumn(out, F.col("__shift") + F.col("__row"))
        .drop("__hash", "__slice", "__row", "__shift")
    )


def is_held_out(doc_id: Column) -> Column:
    """True for the third of documents that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int], longest: int, most_bytes: int | None = None) -> list[tuple[str, int]]:
    """(text, label) of at most ``most[label]`` documents per label, none held out or over ``longest`` characters.

    With ``most_bytes``, the texts of a label add up to so many bytes at most.

    Ids are picked in the order of their hash, so the choice is the same at every run. A document with
    contradicting labels counts with the greater one.
    """
    known = labels.where(~is_held_out(F.col("doc_id")) & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    picked = None
    for value, n in most.items():
        some = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        picked = some if picked is None else picked.unionByName(some)
    ids = {r["doc_id"]: r["label"] for r in picked.collect()}  # at most sum(most.values()) ids
    if not ids:
        return []
    chosen = F.broadcast(picked.sparkSession.createDataFrame(list(ids.items()), "doc_id bigint, label int"))
    rows = docs.select("doc_id", "text").where(F.length("text") <= longest).join(chosen, "doc_id").dropDuplicates(["doc_id"])
    if most_bytes is not None:  # a label has at most ``most[label]`` rows here
        so_far = F.sum(F.octet_length("text")).over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
        rows = rows.withColumn("so_far", so_far).where(F.col("so_far") <= most_bytes)
    return [(r["text"], r["label"]) for r in rows.orderBy("doc_id").collect()]


def fit_logistic(x, y, penalty: float = 1e-3):
    """Weights and intercept (last) of a logistic regression with balanced classes, by Newton steps."""
    import numpy as np

    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (share * (p - y)) + penalty * w
        step = np.linalg.solve((x.T * (share * p * (1 - p))) @ x + penalty * np.eye(len(w)), gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w
