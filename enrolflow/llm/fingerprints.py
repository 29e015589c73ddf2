"""Document fingerprints: short strings that stay alike when a text is edited.

A fingerprint holds a hash of the whole text and the smallest hashes of its spans, all taken from prefix
polynomial hashes. The share of common smallest hashes estimates how much of two texts is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolflow.llm.common import shuffle_partitions
from enrolflow.llm.prefix_hashes import PRIME, PrefixHashes, common_extension

#: Characters in a span, and how many of the smallest hashes are kept.
LONG_SPAN, KEEP = 24, 96
#: Texts of under so many characters have few long spans, so theirs are short.
SHORT_TEXT, SHORT_SPAN = 120, 4


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _smallest(hashes: np.ndarray, keep: int) -> np.ndarray:
    """The ``keep`` smallest distinct hashes."""
    if len(hashes) > 4 * keep:  # look below the value that about twice as many fall under
        low = _distinct(hashes[hashes < np.uint64(int(PRIME) * 2 * keep // len(hashes))])
        if len(low) >= keep:
            return low[:keep]
    return _distinct(hashes)[:keep]


def fingerprint(hashes: PrefixHashes) -> str:
    """``length-texthash-spans`` in hexadecimal digits, eight for each span hash; short texts end in ``-`` and short spans."""
    spans = [_smallest(hashes.windows(width), KEEP).astype(">u4").tobytes().hex() for width in ((LONG_SPAN, SHORT_SPAN) if hashes.n < SHORT_TEXT else (LONG_SPAN,))]
    return "-".join([f"{hashes.n:x}", f"{hashes.span(0, hashes.n, 0):08x}{hashes.span(0, hashes.n, 1):08x}", *spans])


def likeness(a: str, b: str) -> float:
    """Estimated Jaccard similarity of two texts' spans, 0 to 1; equal texts give 1."""
    left, right = a.split("-"), b.split("-")
    if left[:2] == right[:2]:
        return 1.0
    level = min(len(left), len(right)) - 1  # short spans if both texts have them
    x, y = ({h[i : i + 8] for i in range(0, len(h), 8)} for h in (left[level], right[level]))
    union = sorted(x | y)[:KEEP]
    return len(x.intersection(y, union)) / len(union) if union else 0.0


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def with_next_document(docs: DataFrame) -> DataFrame:
    """(part, doc_id, text, is_edge), sorted within partitions so that every document is followed by the
    next one in descending order of doc_id.

    Ranges of ids are the parts; each ends with a copy of the next part's first document, marked as the
    edge, and the last with a copy of the very first. So no part has to see another.
    """
    n = shuffle_partitions(docs.sparkSession)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    bounds = sorted(set(keyed.approxQuantile("key", [i / n for i in range(1, n)], 0.2 / n)), reverse=True)
    part = F.size(F.filter(F.array(*[F.lit(int(b)) for b in bounds]) if bounds else F.array().cast("array<bigint>"), lambda b: F.col("key") < b))
    parts = keyed.withColumn("part", part)
    firsts = parts.groupBy("part").agg(F.max_by("tie", F.struct("key", "tie")).alias("tie"), F.max("key").alias("key")).orderBy("part").collect()  # one row per part
    if not firsts:
        return parts.select("part", "doc_id", "text", F.lit(False).alias("is_edge"))
    before = {r["part"]: firsts[i - 1]["part"] for i, r in enumerate(firsts)}
    leads = F.create_map(*[x for r in firsts for x in (F.lit(r["part"]), F.struct(F.lit(r["key"]).alias("key"), F.lit(r["tie"]).alias("tie"), F.lit(before[r["part"]]).alias("before")))])
    lead = F.element_at(leads, F.col("part"))
    places = F.when((F.col("key") == lead["key"]) & (F.col("tie") == lead["tie"]),
                    F.array(F.struct("part", F.lit(False).alias("is_edge")), F.struct(lead["before"].alias("part"), F.lit(True).alias("is_edge"))))
    placed = parts.withColumn("place", F.explode(F.coalesce(places, F.array(F.struct("part", F.lit(False).alias("is_edge"))))))
    return (
        placed.select(F.col("place.part").alias("part"), "key", "tie", "doc_id", "text", F.col("place.is_edge").alias("is_edge"))
        .repartition(n, "part")
        .sortWithinPartitions("part", "is_edge", F.desc("key"), F.desc("tie"))
        .select("part", "doc_id", "text", "is_edge")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they are.

    The edited text has its last third (rounded down) replaced by as many first characters of the next
    document in descending order of doc_id, or by all it has; the first document follows the last.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next, and
    common_edited, the length of the beginning that the edited text shares. Null texts count as empty and
    a null doc_id comes last; rows that share a doc_id follow each other in the order of a text hash.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # (part, doc_id, text, hashes, fingerprint) of the row that waits for its next one
        for batch in batches:
            rows = []
            for part, doc_id, text, is_edge in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if is_edge and (last is None or last[0] != part):
                    continue  # a further copy of the edge
                hashes = PrefixHashes(_points(text))
                print_ = fingerprint(hashes)
                if last is not None and last[0] == part:
                    rows.append((last[1], last[3].n, *_compare(last, text, print_)))
                last = None if is_edge else (part, doc_id, text, hashes, print_)
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=schema)

    def _compare(row, next_text: str, next_print: str):
        _, _, text, hashes, print_ = row
        third = hashes.n // 3
        edited = text[: hashes.n - third] + next_text[:third]
        edited_hashes = PrefixHashes(_points(edited))
        edited_print = fingerprint(edited_hashes)
        return (hashlib.sha256(edited.encode()).hexdigest(), print_, edited_print, likeness(print_, edited_print),
                likeness(print_, next_print), common_extension(hashes, 0, edited_hashes, 0))

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()), ("common_edited", pa.int64())])
    names = schema.names
    return with_next_document(docs).select("part", F.col("doc_id").cast("bigint"), "text", "is_edge").mapInArrow(
        describe, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, common_edited bigint")
