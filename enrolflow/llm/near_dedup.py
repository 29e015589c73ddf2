"""Near-duplicate documents by weighted MinHash signatures, bands and an exact check.

Equal texts are one node. Signatures (see :mod:`bag_minhash`) are cut into bands, and nodes that share a
band meet in a bucket. There the shingle multisets themselves are compared, and nodes of at least the
wanted weighted Jaccard similarity are linked. Connected nodes form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolflow.llm.bag_minhash import band_keys, elements, linked, shingles, signatures
from enrolflow.llm.common import cut, shuffle_partitions
from enrolflow.llm.components import components

#: 25 bands of 5: a pair of similarity 0.8 shares none with a probability of 0.00005.
BANDS, BAND_ROWS = 25, 5
#: A bucket of more nodes is cut into blocks of half the size, and every two blocks are compared in a task.
BUCKET_NODES = 4096
_BATCH_TEXTS = 500


def _node(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def _bands(docs: DataFrame, words: int) -> DataFrame:
    """(node, bands) for every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_TEXTS):
                part = batch.slice(at, _BATCH_TEXTS)
                runs = [shingles((t.as_py() or "").encode(), words) for t in part.column("text")]
                keys = band_keys(signatures(runs, BANDS * BAND_ROWS), BAND_ROWS)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), pa.array(keys.reshape(-1)))
                yield pa.RecordBatch.from_arrays([part.column("node"), bands], ["node", "bands"])

    return docs.select(_node(F.col("text")).alias("node"), "text").mapInArrow(sign, "node string, bands array<bigint>")


def _elements(docs: DataFrame, words: int) -> DataFrame:
    """(node, elements) for every row: its shingle multiset as packed 32-bit values."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [elements(shingles((t.as_py() or "").encode(), words)).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(packed, pa.binary())], ["node", "elements"])

    return docs.select("node", "text").mapInArrow(pack, "node string, elements binary")


def _buckets(bands: DataFrame) -> DataFrame:
    """(bucket, node) of all buckets that hold several nodes, one for each set of nodes."""
    members = bands.select("node", F.explode("bands").alias("bucket"))
    held = F.struct(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("total"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("mixed"))
    several = members.groupBy("bucket").agg(held.alias("held")).where("held.n > 1").groupBy("held").agg(F.min("bucket").alias("bucket"))
    blocks = F.when(F.col("held.n") > BUCKET_NODES, F.ceil(F.col("held.n") / (BUCKET_NODES // 2))).otherwise(1).cast("int")
    return members.join(several.select("bucket", blocks.alias("blocks")), "bucket")


def _meetings(members: DataFrame) -> DataFrame:
    """(meeting, node): where a node is compared. Two nodes of a bucket always share a meeting."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array(own)))
    met = members.withColumn("own", own).withColumn("other", F.explode(others))
    return met.select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "node")


def near_links(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Links (a, b) between texts, named by their MD5, that connect all near-duplicate ones."""
    bands = cut(_bands(docs, words).dropDuplicates(["node"]))
    meetings = cut(_meetings(_buckets(bands)))
    texts = docs.select(_node(F.col("text")).alias("node"), "text").join(meetings.select("node").distinct(), "node", "left_semi")
    sets = cut(_elements(texts, words).dropDuplicates(["node"]))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes: list[str] = []
        found: list[np.ndarray] = []
        current = None

        def settle() -> list[tuple[str, str]]:
            root = linked(found, similarity) if len(found) > 1 else []
            return [(nodes[i], nodes[r]) for i, r in enumerate(root) if r != i]

        for batch in batches:
            out = []
            for meeting, node, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if meeting != current:
                    out += settle()
                    nodes, found, current = [], [], meeting
                nodes.append(node)
                found.append(np.frombuffer(packed, np.uint32))
            yield _links(out)
        yield _links(settle())

    grouped = meetings.join(sets, "node").repartition(shuffle_partitions(docs.sparkSession), "meeting").sortWithinPartitions("meeting", "node")
    return grouped.select("meeting", "node", "elements").mapInArrow(link, "a string, b string")


def _links(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["a", "b"])


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, class_id, node) for every row of ``docs``; class_id is the least doc_id of the class.

    Texts are compared as multisets of runs of ``words`` words by weighted Jaccard similarity; classes are
    the connected components of all pairs of at least ``similarity``. A text of fewer words is one run.
    Null counts as empty, and texts without words form a class. Equal texts always share a class.
    """
    roots = components(near_links(docs, words, similarity))
    keyed = cut(docs.select("doc_id", _node(F.col("text")).alias("node"))).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = keyed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return keyed.join(least, "root").select("doc_id", "class_id", "node")


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row of each class of near duplicates: the one of least doc_id (nulls last), all columns kept."""
    roots = components(near_links(docs, words, similarity))
    keyed = docs.select(F.coalesce(F.col("doc_id"), F.lit(2**63 - 1)).alias("__id"), _node(F.col("text")).alias("node"))
    first = (
        keyed.join(roots, "node", "left").groupBy(F.coalesce("root", "node").alias("root"))
        .agg(F.min(F.struct("__id", "node")).alias("first")).select(F.col("first.__id").alias("__id"), F.col("first.node").alias("__node"))
    )
    marked = docs.withColumns({"__id": F.coalesce(F.col("doc_id"), F.lit(2**63 - 1)), "__node": _node(F.col("text"))})
    return marked.join(first, ["__id", "__node"], "left_semi").dropDuplicates(["__id", "__node"]).drop("__id", "__node")
