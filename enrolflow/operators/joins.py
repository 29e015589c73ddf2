"""Joins that keep or drop rows by the keys of another table.

No side is marked for broadcast: adaptive execution sees the measured bytes of both sides, picks the
join from them, and splits a skewed partition (for example that of one very popular course).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(parent: DataFrame, parent_col: str, col: str) -> DataFrame:
    return parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()


def keep_known(df: DataFrame, col: str, parent: DataFrame, parent_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` occurs in ``parent``."""
    return df.join(_keys(parent, parent_col or col, col), col, "left_semi").select(*df.columns)


def drop_known(df: DataFrame, col: str, parent: DataFrame, parent_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` does not occur in ``parent``."""
    return df.join(_keys(parent, parent_col or col, col), col, "left_anti").select(*df.columns)
