"""Seeded hash draws.

A draw is the first 8 hex digits of ``md5('<seed>:<key>:<index>')`` read as
an unsigned 32-bit integer.  Unlike ``rand()`` it depends only on its inputs,
so it is stable under task retries, lost executors and repartitioning, and
any engine that has md5 can reproduce it.  Each purpose uses its own seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(1 << 32)


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    return F.lit(x)


def draw(seed, key, index) -> Column:
    """An integer in [0, 2^32) determined by (seed, key, index)."""
    text = F.concat_ws(":", _c(seed).cast("string"), _c(key).cast("string"), _c(index).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform(seed, key, index) -> Column:
    """A double in [0, 1) determined by (seed, key, index)."""
    return draw(seed, key, index) / F.lit(TWO_32)


def draw_below(seed, key, index, n) -> Column:
    """An integer in [0, n) determined by (seed, key, index)."""
    return F.pmod(draw(seed, key, index), _c(n).cast("bigint"))
