"""Weighted-Jaccard signatures of shingle multisets (BagMinHash), a batch of texts at a time.

A shingle that occurs c times in a text covers the weight range [0, c). Ranges double in width: [0, 1),
[1, 2), [2, 4), ... On each range a shingle has its own Poisson process, the same in every text, whose
points have a time, a place in the range and one of the signature's components. A text sees the points
that lie under its count, and each component keeps the earliest. Two texts agree in a component with a
probability equal to their weighted Jaccard similarity. Points come in order of time, so a shingle is done
once its next point is later than all that the text keeps.
"""

from __future__ import annotations

import numpy as np

from enrolflow.llm.hashing import GOLDEN, ODD, mix, word_hashes


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of all runs of ``words`` words, repeats kept; a shorter text is one run, even an empty one."""
    hashes = word_hashes(text)
    width = min(words, len(hashes))
    if not width:
        return np.zeros(1, np.uint64)
    runs = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        runs = runs * ODD + hashes[i : i + len(runs)]
    return np.sort(mix(runs))


def signatures(texts: list[np.ndarray], size: int) -> np.ndarray:
    """For each sorted multiset of hashes its signature: the times kept by ``size`` components."""
    kept = np.full((len(texts), size), np.inf)
    flat = kept.reshape(-1)
    hashes = np.concatenate(texts) if texts else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    if not len(hashes):
        return kept
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]))
    count = np.diff(np.append(first, len(hashes)))
    hashes, owner = hashes[first], owner[first]
    seeds, owners, counts, lows, widths = [hashes], [owner], [count], [np.zeros(len(hashes))], [np.ones(len(hashes))]
    low = 1
    while (more := np.flatnonzero(count > low)).size:  # the ranges [1, 2), [2, 4), ... of repeated shingles
        seeds.append(mix(hashes[more] + np.uint64(low * int(GOLDEN) % 2**64)))
        owners.append(owner[more])
        counts.append(count[more])
        lows.append(np.full(len(more), float(low)))
        widths.append(np.full(len(more), float(low)))
        low *= 2
    seed, owner, count, low, width = map(np.concatenate, (seeds, owners, counts, lows, widths))
    time = np.zeros(len(seed))
    while len(seed):
        seed = seed + GOLDEN
        draw = mix(seed)
        place = mix(draw)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / width
        seen = low + width * ((place >> np.uint64(40)).astype(float) * 2.0**-24) < count
        component = (place & np.uint64(0xFFFFFFFF)) % np.uint64(size)
        np.minimum.at(flat, (owner * size + component.astype(np.int64))[seen], time[seen])
        going = time < kept.max(1)[owner]
        seed, owner, count, low, width, time = (x[going] for x in (seed, owner, count, low, width, time))
    return kept


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One key for each run of ``rows`` components of each signature."""
    bits = signature.view(np.uint64).reshape(len(signature), -1, rows)
    keys = np.arange(bits.shape[1], dtype=np.uint64)[None, :] * GOLDEN
    for i in range(rows):
        keys = mix(keys + bits[:, :, i])
    return keys.view(np.int64)


def elements(runs: np.ndarray) -> np.ndarray:
    """A sorted multiset as a set of 32-bit values: the n-th copy of a hash is a value of its own."""
    first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    copy = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
    return (mix(runs + copy.astype(np.uint64) * GOLDEN) >> np.uint64(32)).astype(np.uint32)


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the first one of its component, sets being linked from a Jaccard ``similarity`` on.

    Every set is compared with all later ones at once, until all are in one component.
    """
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    here = np.zeros(ids.max() + 1, np.int32)
    for i in range(len(sets) - 1):
        own = ids[starts[i] : starts[i] + sizes[i]]
        here[own] = 1
        common = np.add.reduceat(here[ids[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1])
        here[own] = 0
        near = np.flatnonzero(common >= similarity * (sizes[i] + sizes[i + 1 :] - common) - 1e-9) + i + 1
        if len(near):
            joined = np.unique(np.append(root[near], root[i]))
            root[np.isin(root, joined)] = joined[0]
            if not root.any():
                break
    return root
