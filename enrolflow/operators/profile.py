"""Profiling: missing values, duplicates, summaries, cardinalities, degrees, histograms.

Every function is a single aggregation plan (partial aggregation on the map
side, so a hot key costs one row per partition before the shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrolflow.functions.text import col_


def missing_counts(df: DataFrame, sentinels: Sequence[str] = ("", "[]")) -> DataFrame:
    """Per column: NULL count, sentinel-string count and their sum (one scan).

    Only string columns are compared with the sentinels; other types count NULLs.
    """
    aggs: list[Column] = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.isin(*sentinels)).alias(f"s{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"s{i}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("null_count"),
                F.col(f"s{i}").cast("bigint").alias("sentinel_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    out = one.select(F.inline(rows))
    return out.withColumn("missing_count", F.col("null_count") + F.col("sentinel_count"))


def duplicate_rows(df: DataFrame, count_col: str = "occurrences") -> DataFrame:
    """Whole rows occurring more than once (NULLs compare equal), with their count."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def describe(df: DataFrame, col: str, cast: str = "int") -> DataFrame:
    """Count, mean, sample standard deviation, min and max of one numeric column."""
    c = F.col(col)
    return df.agg(
        F.count(c).cast("bigint").alias("n"),
        F.avg(c.cast("double")).alias("mean"),
        F.stddev_samp(c.cast("double")).alias("stddev"),
        F.min(c).cast(cast).alias("min"),
        F.max(c).cast(cast).alias("max"),
    )


def relation_cardinality(df: DataFrame, left: str, right: str, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Row count and distinct non-NULL counts of each side of a two-column relation."""
    if exact:
        l_agg = F.count_distinct(F.col(left))
        r_agg = F.count_distinct(F.col(right))
    else:
        l_agg = F.approx_count_distinct(F.col(left), rsd)
        r_agg = F.approx_count_distinct(F.col(right), rsd)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        l_agg.cast("bigint").alias("left_distinct"),
        r_agg.cast("bigint").alias("right_distinct"),
    )


def degree(df: DataFrame, key: str, partner: str | None = None, out: str = "n", top: int | None = None) -> DataFrame:
    """Rows (or distinct non-NULL partners) per non-NULL key, largest first, ties by key."""
    kept = df.where(F.col(key).isNotNull())
    if partner is None:
        agg = F.count(F.lit(1))
    else:
        agg = F.count_distinct(F.col(partner))
    res = kept.groupBy(key).agg(agg.cast("bigint").alias(out))
    res = res.orderBy(F.col(out).desc(), F.col(key).asc())
    return res.limit(top) if top else res


def unit_histogram(values: DataFrame, col: str, bin_col: str = "k", count_col: str = "n_users") -> DataFrame:
    """How many rows have each distinct value of an integer column (unit bins)."""
    return values.groupBy(F.col(col).alias(bin_col)).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))


def equal_width_histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """``(bin, lower, upper, n)``: all ``bins`` equally wide bins from the column's least to its greatest value.

    A value on a limit belongs to the higher bin, the greatest value to the last one. If all values are
    equal, the range is theirs plus and minus one half. NULLs don't count; without values there are no bins.
    """
    lo, hi = values.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return values.sparkSession.createDataFrame([], "bin int, lower double, upper double, n bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    place = F.least(F.floor(bins * (F.col(col) - lo) / (hi - lo)) + 1, F.lit(bins)).cast("int")
    counts = values.where(F.col(col).isNotNull()).groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    step = (hi - lo) / bins
    limits = [(i + 1, float(lo + i * step), float(hi if i == bins - 1 else lo + (i + 1) * step)) for i in range(bins)]
    return values.sparkSession.createDataFrame(limits, "bin int, lower double, upper double").join(counts, "bin", "left").fillna(0, subset=["n"])


def array_lengths(df: DataFrame, key: str, col: str, out: str = "n") -> DataFrame:
    """Number of elements per key; a NULL array has length 0."""
    return df.select(key, F.coalesce(F.size(col_(col)), F.lit(0)).cast("bigint").alias(out))


def element_counts(df: DataFrame, key: str, col: str, elem: str = "element", out: str = "n") -> DataFrame:
    """Distinct keys per array element."""
    return (
        df.select(key, F.explode(F.array_distinct(col_(col))).alias(elem))
        .groupBy(elem)
        .agg(F.count_distinct(key).cast("bigint").alias(out))
    )
