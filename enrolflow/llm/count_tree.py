"""Packed R-trees over count vectors: which points of a tree may stand for similar sets.

The rows of many trees lie side by side. Each level joins up to ``FAN`` neighbours to a box, which knows the
greatest count of every group and the smallest set below it. The search takes pairs of boxes of one tree,
from the roots down, and drops a pair when the summed smaller counts can't reach the overlap that a link needs.
"""

from __future__ import annotations

import numpy as np

FAN = 8
#: Pairs of boxes whose bounds are worked out at once.
_AT_ONCE = 20_000


def pack_point(counts: np.ndarray) -> bytes:
    """A point as a unit and one byte a group: how often the unit fits its count, rounded up."""
    unit = max(1, -(-int(counts.max(initial=0)) // 255))
    return np.uint32(unit).tobytes() + (-(-counts // unit)).astype(np.uint8).tobytes()


def unpack_points(packed: list[bytes], groups: int) -> np.ndarray:
    """One row of counts for each packed point; a count is never less than it was."""
    rows = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, groups + 4)
    return rows[:, 4:] * np.ascontiguousarray(rows[:, :4]).view(np.uint32)


def _packed_order(trees: np.ndarray, sizes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Rows by tree; inside it in slabs of similar size, each sorted by the weight of half the groups."""
    by_size = np.lexsort((sizes, trees))
    place = np.arange(len(trees)) - np.searchsorted(trees[by_size], trees[by_size])
    half = points[:, : points.shape[1] // 2].sum(1, dtype=np.int64)[by_size]
    return by_size[np.lexsort((half, place // FAN**2, trees[by_size]))]


def similar_points(trees: np.ndarray, roots: np.ndarray, sizes: np.ndarray, points: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (first, second) of all pairs of one tree and different ``roots`` that may be linked.

    ``sizes`` are the sets' sizes and ``points`` their counts by group. A link needs ``percent`` of the union
    in common; pairs whose counts rule that out are left out, and no others.
    """
    order = _packed_order(trees, sizes, points)
    levels = [(points[order], sizes[order], roots[order], roots[order], trees[order], np.arange(len(order) + 1))]
    while len(levels[-1][4]) > len(np.unique(levels[-1][4])):
        most, least, low, high, owner, _ = levels[-1]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        starts = np.flatnonzero(place % FAN == 0)
        levels.append((
            np.maximum.reduceat(most, starts), np.minimum.reduceat(least, starts), np.minimum.reduceat(low, starts),
            np.maximum.reduceat(high, starts), owner[starts], np.append(starts, len(owner)),
        ))
    first = second = np.arange(len(levels[-1][4]))
    for (most, least, low, high, _, _), (*_, children) in zip(levels[-2::-1], levels[:0:-1], strict=True):
        found = []
        width = np.diff(children)
        step = max(1, _AT_ONCE // FAN**2)
        for at in range(0, len(first), step):
            a, b = first[at : at + step], second[at : at + step]
            n = width[a] * width[b]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            a, b, across = np.repeat(a, n), np.repeat(b, n), np.repeat(width[b], n)
            a, b = children[a] + nth // across, children[b] + nth % across
            open_ = (a <= b) & ((low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b]))
            a, b = a[open_], b[open_]
            common = np.minimum(most[a], most[b]).sum(1, dtype=np.int64)
            fits = (100 + percent) * common >= percent * (least[a] + least[b])
            found.append((a[fits], b[fits]))
        first, second = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
    pairs = first != second
    return order[first[pairs]], order[second[pairs]]
