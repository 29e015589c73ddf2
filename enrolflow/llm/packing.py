"""Best-fit packing: documents cut and laid into as few training sequences as possible.

Packing depends on lengths alone, and there are at most ``capacity`` different ones. So the packing is
solved once over the number of pieces of each length, by bin completion: take the longest piece left,
branch over the undominated fillings of the room beside it, and go back where the waste exceeds what a
better plan may have. The first incumbent is the better of a greedy and a best-fit plan. Packing is NP-hard, so the search for better ones
ends after a number of steps; it is not needed where the greedy plan fills all sequences but the last. The
list of fillings is short whatever the corpus size; each piece then finds its sequence from its place among
the pieces of its length.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolflow.llm.common import cut, positions_in_groups

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
#: Fillings tried in each search for a plan with fewer sequences.
_STEPS = 1000
_PLACED = _PIECES + ", sequence_id bigint, offset bigint"

#: How byte-level BPE of this family splits a text into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Written out in a text, this mark is one token; its id follows those of the rank file.
_END_OF_TEXT = "<|endoftext|>"


@cache
def load_tokenizer(rank_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file (a token in base64 and its id on each line), kept by each worker."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})


def tokenized_pieces(docs: DataFrame, rank_file: str, capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """One row per piece: each text's ids and ``end_id``, cut into pieces of ``capacity`` from the end."""
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(rank_file).encode_to_numpy
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
                stops = range(len(ids) // 4, 0, -capacity)[::-1]
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity)
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col(text).alias("text")).mapInArrow(cut_up, _PIECES)


def _reachable(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """For each length, shortest first: the sums up to ``room`` that it and shorter ones can make, as bits."""
    sums, mask, out = 1, (1 << (room + 1)) - 1, []
    for length in sorted(x for x in counts if x <= room):
        left, step = min(counts[length], room // length), 1
        while left:  # in doubling steps, so any number of pieces up to the count is covered
            take = min(step, left)
            sums |= (sums << (take * length)) & mask
            left, step = left - take, step * 2
        out.append((length, sums))
    return out


def best_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """Pieces from ``counts`` that leave the least of ``room``.

    Branch and bound, long pieces first. The sums that shorter pieces can still make bound what a
    branch can waste, so a branch that cannot reach the least waste is never entered. Among fillings of
    equal waste this finds the one with the longest pieces, which dominates those that split them up.
    """
    levels = _reachable(counts, room)
    target = (levels[-1][1].bit_length() - 1) if levels else 0
    filling: dict[int, int] = {}
    for i in range(len(levels) - 1, -1, -1):
        length = levels[i][0]
        shorter = levels[i - 1][1] if i else 1
        for n in range(min(counts[length], target // length), -1, -1):
            if shorter >> (target - n * length) & 1:
                if n:
                    filling[length] = n
                target -= n * length
                break
    return filling


def _exact_fillings(levels: list[tuple[int, int]], counts: dict[int, int], total: int) -> Iterator[dict[int, int]]:
    """All choices of pieces that add up to ``total``, those with the longest pieces first."""
    if not total:
        yield {}
    for i in range(len(levels) - 1, -1, -1):
        length, sums = levels[i]
        if not total or not sums >> total & 1:
            return
        shorter = levels[i - 1][1] if i else 1
        for n in range(min(counts[length], total // length), 0, -1):
            if shorter >> (total - n * length) & 1:
                for rest in _exact_fillings(levels[:i], counts, total - n * length):
                    yield {length: n, **rest}


def _is_dominated(filling: dict[int, int], counts: dict[int, int], room: int) -> bool:
    """Whether a piece left out could take the place of shorter ones, which then fit wherever it went."""
    slack = room - sum(k * n for k, n in filling.items())
    sums = 1
    for length, n in filling.items():
        for _ in range(n):
            sums |= sums << length
    for x, n in counts.items():
        if x <= room and n > filling.get(x, 0):
            least = max(0, x - slack)
            if sums >> least & ((1 << (x - least)) - 1):
                return True
            if x not in filling and sums >> x & 1:
                return True
    return False


def _completions(left: dict[int, int], capacity: int, spare: int, split: bool) -> Iterator[tuple[int, dict[int, int], int] | None]:
    """(times, filling, waste) for sequences with the longest piece left, least waste first; None for a dominated one."""
    longest = max(left)
    others = {k: rest for k, n in left.items() if (rest := n - (k == longest))}
    room = capacity - longest
    levels = _reachable(others, room)
    for waste in range(min(room, spare) + 1):
        for filling in _exact_fillings(levels, others, room - waste):
            if _is_dominated(filling, others, room):
                yield None
                continue
            filling[longest] = filling.get(longest, 0) + 1
            times = min(left[k] // n for k, n in filling.items())
            times = min(times, spare // waste) if waste else times
            while times:
                yield times, filling, times * waste
                times = times // 2 if split else 0


def _search(counts: dict[int, int], capacity: int, spare: int, split: bool) -> list[tuple[int, dict[int, int]]] | None:
    """A plan that wastes at most ``spare``, or None if none is found in ``_STEPS`` steps.

    A filling is used as often as the pieces last, with ``split`` also less often.
    """
    plan: list[tuple[int, dict[int, int]]] = []
    path = [(counts, spare, _completions(counts, capacity, spare, split))]
    for _ in range(_STEPS + len(counts)):
        left, spare, completions = path[-1]
        step = next(completions, False)
        if step is None:
            continue
        if not step:
            path.pop()
            if not path:
                return None
            plan.pop()
            continue
        times, filling, waste = step
        plan.append((times, filling))
        left = {k: rest for k, n in left.items() if (rest := n - times * filling.get(k, 0))}
        if not left:
            return plan
        path.append((left, spare - waste, _completions(left, capacity, spare - waste, split)))
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(number of sequences, pieces of each length in one of them), until all pieces are used."""
    best = min((_greedy_plan(counts, capacity), _best_fit_plan(counts, capacity)), key=lambda plan: sum(times for times, _ in plan))
    total = sum(k * n for k, n in counts.items())
    fewest, most = -(-total // capacity), sum(times for times, _ in best)
    while fewest < most:  # halve the gap between what may be possible and the incumbent
        aim = fewest if fewest == -(-total // capacity) else (fewest + most) // 2
        found = next((p for split in (False, True) if (p := _search(counts, capacity, aim * capacity - total, split))), None)
        if found:
            best, most = found, sum(times for times, _ in found)
        else:
            fewest = aim + 1
    return best


def _greedy_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """A plan that always takes the least wasteful filling."""
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        filling = best_filling({k: n for k, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(left[k] // n for k, n in filling.items())
        plan.append((times, filling))
        left = {k: rest for k, n in left.items() if (rest := n - times * filling.get(k, 0))}
    return plan


def _best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """The plan of best-fit decreasing: each piece, longest first, goes where it leaves the least room.

    Sequences of equal filling are handled together, as a piece fits all of them alike.
    """
    plan: dict[tuple[tuple[int, int], ...], int] = {}
    rooms: dict[int, list[tuple[tuple[int, int], ...]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, fillings in rooms.items() if r >= length and fillings), default=None)
            filling = () if room is None else rooms[room].pop()
            room = capacity if room is None else room
            there = plan.pop(filling, left)  # new sequences are opened as needed
            each = min(room // length, left)
            times = min(there, left // each)
            if filling and there > times:
                plan[filling] = there - times
                rooms[room].append(filling)
            longer = (*filling, (length, each))
            plan[longer] = plan.get(longer, 0) + times
            rooms.setdefault(room - each * length, []).append(longer)
            left -= times * each
    return [(times, dict(filling)) for filling, times in plan.items()]


def _slots(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first place, pieces in a sequence, first sequence, offset), by first place."""
    used: dict[int, int] = {}
    slots: dict[int, list] = {}
    first_sequence = 0
    for times, filling in plan:
        offset = 0
        for length in sorted(filling, reverse=True):
            n = filling[length]
            slots.setdefault(length, []).append((used.get(length, 0), n, first_sequence, offset))
            used[length] = used.get(length, 0) + n * times
            offset += n * length
        first_sequence += times
    return {k: np.array(v, np.int64) for k, v in slots.items()}


def pack(docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = 2, text: str = "text") -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    A document is its token ids and ``end_id``. Only one longer than ``capacity`` is cut, into full
    pieces after a first one that may be shorter. Returns doc_id, piece, start, length, ids_crc32 (of the
    ids as unsigned little-endian 32-bit integers), sequence_id and offset. A null or empty text is a
    document of just ``end_id``; repeated rows are packed each on their own; no rows give no sequences.
    """
    pieces = cut(tokenized_pieces(docs, rank_file, capacity, end_id, text))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    slots = _slots(plan_sequences(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, places = (np.asarray(batch.column(name)) for name in ("length", "place"))
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                table = slots[int(length)]
                first, n, first_sequence, start = table[np.searchsorted(table[:, 0], places[rows], "right") - 1].T
                nth, slot = np.divmod(places[rows] - first, n)
                sequence[rows], offset[rows] = first_sequence + nth, start + slot * int(length)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"])

    placed = positions_in_groups(pieces, ["length"], F.xxhash64("doc_id", "piece", "ids_crc32"), "place")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place").mapInArrow(place, _PLACED)
