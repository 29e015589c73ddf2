"""Removal of byte strings that the corpus has shown before, by a depth-limited radix sort of suffixes.

To find equal strings of 100 bytes, suffixes need sorting only through their first 100 bytes, and only
some of them. In every window of 100 bytes the 32-byte string of least hash is its anchor, so equal
windows have equal anchors at equal places. Suffixes are sorted most significant digit first:

1. by the anchor: one that occurs once in the corpus ends all windows around it;
2. by all bytes of the windows that share the anchor: where these agree, all the windows are repeats of
   the first ones;
3. where only the anchor agrees, by the 100 bytes of each window.

Groups that are equal through the last digit are exactly the repeated windows.

A phrase found everywhere does not gather in one task: of its different surroundings each batch sends only a
few to the bucket of the anchor, enough to show that it is shared, and all its windows are dealt by their hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolflow.llm.common import cut, shuffle_partitions
from enrolflow.llm.hashing import GOLDEN, mix, prefix_sums

WINDOW = 100
ANCHOR = 32
#: Bytes hashed at once, and buckets of anchors for each shuffle partition; one bucket is in memory at a time.
_CHUNK = 1 << 20
_BUCKETS = 8

#: A document's place in the order: its id (null last), then a hash of its text where ids repeat.
_LAST = 2**63 - 1
#: While no more ids than this have several texts, the rows of all others go without that hash.
_FEW = 1000
_RUNS = "bucket bigint, anchor array<bigint>, around array<bigint>, doc array<bigint>, tie array<bigint>, start array<int>, shape array<smallint>"
_WINDOWS = "bucket bigint, anchor array<bigint>, bytes array<bigint>, doc array<bigint>, tie array<bigint>, start array<int>"
_RUN = "doc bigint, tie bigint, start int, n int"
#: The shape of a run packs its number of windows and its anchor's distance. These distances mark settled runs
#: and those that are known to share only the anchor with others.
_SETTLED, _OPEN = 127, 126
#: Different surroundings of an anchor that a batch sends to its bucket (two at least), and open runs of an
#: anchor from which on its windows are dealt by their own hash.
_SENT = 8
_CROWD = 1000
#: Parts that the runs of one anchor are dealt into while crowded anchors are looked up.
_PARTS = 64


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_runs(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, in texts laid end to end that stop at ``ends``.

    Returns for each run: the hash of its anchor, the hash of all its bytes, its first window's start, its
    number of windows, and the anchor's distance from the start.
    """
    none = (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    if len(codes) < WINDOW:
        return none
    sums, powers = prefix_sums(codes)
    grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * powers.down[: len(sums) - ANCHOR])
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_sliding_min(keys, WINDOW - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.concatenate([[0], ends[:-1]])
    long = ends - begins >= WINDOW
    inside = np.zeros(len(anchors) + 1, np.int32)  # 1 where a window begins and ends in one text, after summing
    inside[begins[long]] += 1
    inside[ends[long] - WINDOW + 1] -= 1
    anchors[np.cumsum(inside[:-1]) == 0] = -1
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    n = np.diff(np.append(first, len(anchors)))
    whole = anchors[first] >= 0
    first, n = first[whole], n[whole]
    at = anchors[first]
    around = (sums[first + n + WINDOW - 1] - sums[first]) * powers.down[first]
    return grams[at], mix(around + ((at - first) * 256 + n).astype(np.uint64) * GOLDEN), first, n, at - first


def _repeats(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each group that agrees in the first two keys, by the order of all keys; and the
    rows that come later. A row that equals the first in every key is the same place, read twice, and is
    in neither."""
    order = np.lexsort(keys[::-1])
    if not len(order):
        return order, order
    a, b = keys[0][order], keys[1][order]
    is_first = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    first = order[is_first]
    of = first[np.cumsum(is_first) - 1]
    later = np.logical_or.reduce([k[order] != k[of] for k in keys[2:]])
    return first, order[later]


def _nth_of_equals(values: np.ndarray) -> np.ndarray:
    """The place of each value among its equals, which stand together."""
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return np.arange(len(values)) - np.repeat(first, np.diff(np.append(first, len(values))))


def _joined(doc: np.ndarray, tie: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Single windows as runs: doc, tie, first start and number of windows."""
    order = np.lexsort((start, tie, doc))
    doc, tie, start = doc[order], tie[order], start[order]
    first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (tie[1:] != tie[:-1]) | (start[1:] != start[:-1] + 1)])) if len(order) else order
    return doc[first], tie[first], start[first], np.diff(np.append(first, len(order)))


def _bucketed(names: str, bucket: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with the values of each column in lists."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, np.int64)
    offsets = pa.array(np.append(starts, len(bucket)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts]), *lists], [field.split()[0] for field in names.split(", ")])


def _find_runs(buckets: int) -> Callable:
    """Maps (doc, tie, text) to runs in lists by bucket of their anchor.

    Repeats inside a batch are settled here and dealt evenly, as are all but a few of the different
    surroundings of an anchor, so that a string found everywhere does not fill one bucket.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tie = (np.asarray(batch.column(i)) for i in (0, 1))
            found, texts, first_row, size = [], [], 0, 0
            for row, text in enumerate(batch.column(2)):
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1])
                if size >= _CHUNK or row == len(doc) - 1:
                    ends = np.cumsum([len(t) for t in texts])
                    anchor, around, start, n, lead = anchored_runs(np.frombuffer(b"".join(texts), np.uint8), ends)
                    of = np.searchsorted(ends, start, "right")
                    found.append((anchor, around, of + first_row, start - (ends - [len(t) for t in texts])[of], n, lead))
                    texts, first_row, size = [], row + 1, 0
            if not found:
                continue
            anchor, around, of, start, n, lead = map(np.concatenate, zip(*found, strict=True))
            firsts, again = _repeats(anchor, around, doc[of], tie[of], start)
            lead[again] = _SETTLED
            lead[firsts[_nth_of_equals(anchor[firsts]) >= _SENT]] = _OPEN
            shape = (n << 7 | lead).astype(np.int16)
            bucket = (np.where(lead >= _OPEN, around + start.astype(np.uint64) * GOLDEN, anchor) % np.uint64(buckets)).astype(np.int64)
            columns = [anchor.view(np.int64), around.view(np.int64), doc[of], tie[of], start.astype(np.int32), shape]
            yield _bucketed(_RUNS, bucket, columns)

    return find


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """All lists of one bucket after the other, joined column by column; rows come sorted by bucket."""
    held: list[pa.RecordBatch] = []
    current = None

    def joined() -> list[np.ndarray]:
        return [np.concatenate([np.asarray(b.column(i).flatten()) for b in held]) for i in range(1, held[0].num_columns)]

    for batch in batches:
        buckets = np.asarray(batch.column(0))
        edges = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]])) if len(buckets) else []
        for start, stop in zip(edges, [*edges[1:], len(buckets)], strict=True):
            if held and buckets[start] != current:
                yield joined()
                held = []
            current = buckets[start]
            held.append(batch.slice(start, stop - start))
    if held:
        yield joined()


def _settle_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digits 1 and 2: repeated runs, and (with their anchor) those that share only the anchor with others."""
    for anchor, around, doc, tie, start, shape in _by_bucket(batches):
        lead = shape & 127
        at = np.flatnonzero(lead < _OPEN)
        firsts, again = (at[x] for x in _repeats(anchor[at], around[at], doc[at], tie[at], start[at]))
        same = anchor[firsts][1:] == anchor[firsts][:-1]
        shared = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(firsts) else np.zeros(0, bool)
        repeated, open_ = np.concatenate([np.flatnonzero(lead == _SETTLED), again]), np.concatenate([np.flatnonzero(lead == _OPEN), firsts[shared]])
        rows = np.concatenate([repeated, open_])
        unsettled = np.arange(len(rows)) >= len(repeated)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[rows]), pa.array(tie[rows]), pa.array(start[rows]), pa.array((shape[rows] >> 7).astype(np.int32)), pa.array(anchor[rows], mask=~unsettled)],
            ["doc", "tie", "start", "n", "anchor"])


def _hash_windows(buckets: int) -> Callable:
    """Maps texts with their open runs to the hash of each window, in lists by bucket of the anchor, or of the
    hash itself if the anchor is crowded.

    Repeats inside a batch are settled here and dealt evenly, as runs: with a start below zero, and their
    number of windows in place of the hash.
    """

    def hash_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            found = []
            for doc, tie, text, runs in zip(*(batch.column(i) for i in range(4)), strict=True):
                sums, powers = prefix_sums(np.frombuffer(unpack(text.as_py()), np.uint8))
                start, n, anchor, crowded = (runs.values.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                windows = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                hashes = mix((sums[windows + WINDOW] - sums[windows]) * powers.down[windows])
                found.append((np.repeat(anchor, n), hashes.view(np.int64), np.full(len(windows), doc.as_py()), np.full(len(windows), tie.as_py()), windows.astype(np.int32), np.repeat(crowded, n)))
            if found:
                anchor, hashes, doc, tie, start, crowded = map(np.concatenate, zip(*found, strict=True))
                firsts, again = _repeats(hashes, anchor, doc, tie, start)
                firsts.sort()  # back to the order of the texts, which compresses better
                *place, begin, n = _joined(doc[again], tie[again], start[again])
                by_hash = np.concatenate([hashes[firsts], mix((place[0] + begin).view(np.uint64)).view(np.int64)]).view(np.uint64)
                by_anchor = np.concatenate([anchor[firsts], np.zeros(len(n), np.int64)]).view(np.uint64)
                spread = np.concatenate([crowded[firsts], np.ones(len(n), bool)])
                # One bucket in _BUCKETS takes what is dealt by hash, or each batch would send a row to every bucket.
                bucket = np.where(spread, by_hash % np.uint64(buckets // _BUCKETS) * np.uint64(_BUCKETS), by_anchor % np.uint64(buckets)).astype(np.int64)
                settled = np.zeros(len(n), np.int64), n, *place, ~begin
                columns = [np.concatenate([c[firsts], x]) for c, x in zip((anchor, hashes, doc, tie, start), settled, strict=True)]
                yield _bucketed(_WINDOWS, bucket, columns)

    return hash_


def _settle_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digit 3: all windows but the first of those that are equal, joined to runs."""
    for anchor, hashes, doc, tie, start in _by_bucket(batches):
        done, at = np.flatnonzero(start < 0), np.flatnonzero(start >= 0)
        rows = at[_repeats(*(c[at] for c in (hashes, anchor, doc, tie, start)))[1]]
        runs = zip((doc[done], tie[done], ~start[done], hashes[done]), _joined(doc[rows], tie[rows], start[rows]), strict=True)
        doc, tie, start, n = map(np.concatenate, runs)
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(tie), pa.array(start), pa.array(n.astype(np.int32))], ["doc", "tie", "start", "n"])


def removed_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal spans that intervals cover together; touching ones are joined."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > ends[:-1]]) if len(starts) else np.zeros(0, bool)
    return starts[first], ends[np.append(np.flatnonzero(first)[1:] - 1, len(ends) - 1)] if len(starts) else ends


def _packed(texts: DataFrame) -> DataFrame:
    """(doc, tie, data): the texts compressed, so that a shuffle moves half as much."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            data = pa.array([compress((t.as_py() or "").encode()) for t in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], data], ["doc", "tie", "data"])

    return texts.mapInArrow(pack, "doc bigint, tie bigint, data binary")


def _placed(docs: DataFrame) -> DataFrame:
    """(doc, tie, text): equal doc and tie mean equal id and text."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("tie"), "text")
    several = texts.groupBy("doc").agg(F.min("tie").alias("least"), F.max("tie").alias("most")).where("least != most")
    ids = [r["doc"] for r in several.select("doc").limit(_FEW + 1).collect()]
    if len(ids) > _FEW:
        return texts
    return texts.withColumn("tie", F.when(F.col("doc").isin(ids), F.col("tie")).otherwise(F.lit(0).cast("bigint")))


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(doc, tie, start, n): runs of n windows that each also start earlier in the corpus. ``texts``: doc, tie, text."""
    partitions = shuffle_partitions(texts.sparkSession)
    buckets = partitions * _BUCKETS

    def sorted_buckets(lists: DataFrame) -> DataFrame:
        return lists.repartition(partitions, "bucket").sortWithinPartitions("bucket")

    settled = cut(sorted_buckets(texts.mapInArrow(_find_runs(buckets), _RUNS)).mapInArrow(_settle_runs, f"{_RUN}, anchor bigint"))
    open_ = settled.where("anchor is not null")
    crowds = open_.groupBy("anchor").count().where(F.col("count") > _CROWD).select("anchor", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"), F.lit(True).alias("crowd"))
    marked = open_.withColumn("part", F.pmod(F.xxhash64("doc", "tie"), F.lit(_PARTS)).cast("int")).join(crowds, ["anchor", "part"], "left").withColumn("crowded", F.col("crowd").isNotNull())
    runs = marked.groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "n", "anchor", "crowded")).alias("runs"))
    windows = _packed(texts).join(runs, ["doc", "tie"]).select("doc", "tie", "data", "runs").mapInArrow(_hash_windows(buckets), _WINDOWS)
    return settled.where("anchor is null").drop("anchor").unionByName(sorted_buckets(windows).mapInArrow(_settle_windows, _RUN))


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """What is left of every text without the bytes of any 100-byte string that also starts earlier.

    Earlier means in a document of smaller doc_id, or before it in the same one. Strings are judged on the
    input, may overlap, and never cross documents. Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256 and kept (the remaining bytes). Null texts count as empty and a null doc_id
    comes last. Rows that repeat both id and text are one document and get equal results; other
    rows that share an id are ordered by a 64-bit hash of their text.
    """
    texts = _placed(docs)
    runs = repeated_runs(texts).groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed, runs in zip(batch.column(1), batch.column(2), strict=True):
                data = unpack(packed.as_py())
                starts, ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if runs.is_valid:
                    start, n = (np.asarray(runs.values.field(i)) for i in (0, 1))
                    starts, ends = removed_spans(start, start + n + WINDOW - 1)
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True))
                rows.append((len(data), len(data) - len(kept), len(starts), hashlib.sha256(kept).hexdigest(), kept))
            if rows:
                types = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    joined = _packed(texts).join(runs, ["doc", "tie"], "left").withColumn("doc_id", F.when(F.col("doc") != _LAST, F.col("doc")))
    return joined.select("doc_id", "data", "runs").mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
