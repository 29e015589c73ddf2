"""Array expressions for fixed-length, left-padded model windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements (all of them when shorter); safe for empty arrays."""
    size = F.size(arr)
    return F.when(size <= n, arr).otherwise(F.slice(arr, size - F.lit(n) + 1, F.lit(n)))


def left_pad(arr: Column, n: int, pad: int = 0) -> Column:
    """Left-pad with ``pad`` to length ``n`` (arrays are assumed to have at most n elements)."""
    missing = F.greatest(F.lit(n) - F.size(arr), F.lit(0))
    fill = F.array_repeat(F.lit(pad).cast("bigint"), missing)
    return F.concat(fill, arr.cast("array<bigint>"))


def window(arr: Column, n: int, pad: int = 0) -> Column:
    """Last ``n`` elements, left-padded to exactly ``n``."""
    return left_pad(last_n(arr, n), n, pad)


def drop_last(arr: Column) -> Column:
    size = F.size(arr)
    return F.when(size <= 1, F.array().cast("array<bigint>")).otherwise(F.slice(arr, 1, size - 1))


def drop_first(arr: Column) -> Column:
    size = F.size(arr)
    return F.when(size <= 1, F.array().cast("array<bigint>")).otherwise(F.slice(arr, 2, size - 1))


def shift(arr: Column, by: int = 1) -> Column:
    """Add ``by`` to every element (index to token)."""
    return F.transform(arr, lambda x: x + F.lit(by))


def array_text(arr: Column) -> Column:
    """A list as text in the form ``[3, 8]``."""
    return F.concat(F.lit("["), F.array_join(arr.cast("array<string>"), ", "), F.lit("]"))


def parse_array_text(c: Column) -> Column:
    """Inverse of :func:`array_text`."""
    return F.from_json(c, "array<bigint>")
