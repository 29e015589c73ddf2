"""Exact integer matrix products by Strassen's recursion: seven half-sized products instead of eight."""

from __future__ import annotations

import numpy as np

#: Matrices with a side of at most this length are multiplied directly.
LEAF = 32


def _padded(x: np.ndarray) -> np.ndarray:
    """``x`` with a row and a column of zeros where its sides are odd."""
    rows, columns = x.shape
    out = np.zeros((rows + rows % 2, columns + columns % 2), x.dtype)
    out[:rows, :columns] = x
    return out


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for matrices of int64, of Python integers where 64 bits are too few, or of small integers in doubles.

    Sums and differences on the way may wrap around in int64. They do so modulo 2**64, so every entry that
    itself fits in 64 bits comes out exact.
    """
    if min(*a.shape, b.shape[1]) <= LEAF:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a, b = _padded(a), _padded(b)
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    out = np.empty((2 * i, 2 * j), a.dtype)
    corner = multiply(a11 + a22, b11 + b22)
    out[:i, :j] = out[i:, j:] = corner
    part = multiply(a21 + a22, b11)
    out[i:, :j] = part
    out[i:, j:] -= part
    part = multiply(a11, b12 - b22)
    out[:i, j:] = part
    out[i:, j:] += part
    part = multiply(a22, b21 - b11)
    out[:i, :j] += part
    out[i:, :j] += part
    part = multiply(a11 + a12, b22)
    out[:i, :j] -= part
    out[:i, j:] += part
    out[i:, j:] += multiply(a21 - a11, b11 + b12)
    out[:i, :j] += multiply(a12 - a22, b21 + b22)
    return out[:rows, :columns]
