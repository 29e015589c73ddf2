"""Vectorized 64-bit hashes of byte strings, their spans and their words."""

from __future__ import annotations

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
ODD = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x5851F42D4C957F2D


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown as texts need them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> Powers:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_BASE, -size, 1 << 64))])
        return self


POWERS = Powers()


def prefix_sums(codes: np.ndarray) -> tuple[np.ndarray, Powers]:
    """Sums of codes times powers: the hash of [i, j) is (sums[j] - sums[i]) * powers.down[i]."""
    powers = POWERS.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + GOLDEN) * powers.up[: len(codes)], out=sums[1:])
    return sums, powers


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of every word, words being parted by ASCII white space."""
    codes = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], (codes > 32), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    sums, powers = prefix_sums(codes)
    starts, ends = edges[::2], edges[1::2]
    return mix((sums[ends] - sums[starts]) * powers.down[starts])
