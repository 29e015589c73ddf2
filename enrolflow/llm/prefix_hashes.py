"""Prefix polynomial hashes: compare any two spans of a text in constant time.

``prefix[i]`` is the polynomial hash of the first i characters modulo a prime. The hash of a span follows
from two prefixes, so equal spans anywhere have equal hashes, and a binary search over span lengths
finds how far two places agree.
"""

from __future__ import annotations

import numpy as np

PRIME = np.uint64((1 << 31) - 1)
_BASES = (1_000_003, 736_338_717)
_powers = np.ones((2, 2, 1), np.uint64)  # for both bases: the powers, and those of the inverse


def _mod(x: np.ndarray) -> np.ndarray:
    """x modulo the prime, for x below 2**62."""
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.minimum(x, x - PRIME)  # below the prime, the difference wraps round to a huge number


def powers(n: int) -> np.ndarray:
    """At least n powers of the bases and of their inverses, kept and doubled as needed."""
    global _powers
    while _powers.shape[2] < n:
        size = _powers.shape[2]
        steps = np.array([[pow(b, size, int(PRIME)), pow(b, -size, int(PRIME))] for b in _BASES], np.uint64)
        _powers = np.concatenate([_powers, _mod(_powers * steps[:, :, None])], axis=2)
    return _powers


class PrefixHashes:
    """Span hashes of one string of code points (or several laid end to end)."""

    def __init__(self, points: np.ndarray):
        self.n = len(points)
        self.powers = powers(self.n + 1)
        terms = _mod((points.astype(np.uint64) + np.uint64(1)) * self.powers[:, 0, : self.n])
        # Sums of up to 2**31 terms below 2**31 fit 62 bits.
        self.prefix = np.zeros((2, self.n + 1), np.uint64)
        np.cumsum(terms, axis=1, out=self.prefix[:, 1:])
        self.prefix = _mod(self.prefix)

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` characters, by start."""
        if self.n < width:
            return np.zeros(0, np.uint64)
        p = self.prefix[0]
        return _mod(_mod(p[width:] + PRIME - p[: self.n + 1 - width]) * self.powers[0, 1, : self.n + 1 - width])

    def span(self, start: int, end: int, base: int) -> int:
        """31-bit hash of one span under one base."""
        prefix, inverse = self.prefix[base], self.powers[base, 1]
        return (int(prefix[end]) - int(prefix[start])) * int(inverse[start]) % int(PRIME)


def same_span(a: PrefixHashes, i: int, b: PrefixHashes, j: int, length: int) -> bool:
    """Whether two spans are equal, by both bases."""
    return all(a.span(i, i + length, base) == b.span(j, j + length, base) for base in (0, 1))


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """The length of the longest common span that starts at i in one text and at j in the other."""
    low, high = 0, min(a.n - i, b.n - j)
    while low < high:
        middle = (low + high + 1) // 2
        if same_span(a, i, b, j, middle):
            low = middle
        else:
            high = middle - 1
    return low
