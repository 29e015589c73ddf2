"""N-gram Jaccard join: documents whose sets of word runs overlap almost entirely, found exactly.

A document is the set of its runs of ``words`` words. The runs are hashed into ``GROUPS`` groups, and the
number of runs in each group makes the document a point. Two sets share at most the sum of the smaller count
of each group, so an R-tree over the points, whose boxes know the greatest counts below them, rules out most
pairs without looking at a set. Those left are compared run by run.

One tree over a whole corpus would lie in one task. Spark therefore grows many small trees. Sets that are
similar enough must have one of their first few runs in common, whatever the order of runs, and all sets
with the same early run form a tree. The most frequent runs come last in that order, so a phrase found
everywhere doesn't fill a tree. First one set of each tree is compared with the others, twice, which joins
large groups of copies. Only sets that are still apart are then searched for in the trees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolflow.llm.common import cut, shuffle_partitions
from enrolflow.llm.components import components
from enrolflow.llm.count_tree import pack_point, similar_points, unpack_points
from enrolflow.llm.hashing import ODD, mix, prefix_sums

#: Groups that runs are hashed into: the coordinates of a document's point.
GROUPS = 128
#: At most so many runs are known as frequent ones. Any choice gives the same links; a good one saves work.
FREQUENT_RUNS = 250_000
_FREQUENT_FROM = 32
#: Runs counted together before the repeated ones among them are handed on.
_COUNTED_RUNS = 4_000_000
#: A tree of more sets is cut into blocks of half the size, and every two blocks make a tree.
TREE_SETS = 1024
#: Partners that are compared with the first set of a tree in one go; further ones may be elsewhere.
_PARTNERS = 256
#: Trees that a set is known to be in while pairs are searched for; a pair that shares none of these may come twice.
_LISTED_TREES = 12
#: Keys of sets are broadcast up to this number (16 bytes each).
_BROADCAST_KEYS = 1_000_000


def run_set(text: bytes, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words, A-Z in lower case.

    Words are parted by blanks and the control characters from tab to return. A shorter text is one run;
    one without words has none.
    """
    codes = np.frombuffer(text, np.uint8)
    codes = codes + np.uint8(32) * ((codes >= 65) & (codes <= 90))
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    sums, powers = prefix_sums(codes)
    starts, ends = edges[::2], edges[1::2]
    hashes = mix((sums[ends] - sums[starts]) * powers.down[starts])
    width = min(words, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mix(runs * ODD + hashes[i : i + len(runs)])
    return np.unique(runs)


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def _run_sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    return (run_set((t.as_py() or "").encode(), words) for t in batch.column("text"))


def frequent_runs(docs: DataFrame, words: int) -> np.ndarray:
    """The sorted hashes of the runs that most documents share, at most ``FREQUENT_RUNS``."""

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        runs, n = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(runs[n > 2].view(np.int64)), pa.array(n[n > 2])], ["run", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for runs in _run_sets(batch, words):
                held.append(runs)
                size += len(runs)
                if size > _COUNTED_RUNS:
                    yield repeated(held)
                    held, size = [], 0
        yield repeated(held)

    counts = docs.select("text").mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
    most = counts.where(F.col("n") >= _FREQUENT_FROM).orderBy(F.desc("n"), "run").limit(FREQUENT_RUNS)
    return np.sort(np.array([r["run"] for r in most.collect()], np.int64).view(np.uint64))


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row its text key, set, number of runs, early runs and point."""
    frequent = frequent_runs(docs, words)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, early, points = [], [], [], []
            for runs in _run_sets(batch, words):
                names.append(hashlib.md5(runs.tobytes()).digest())
                sizes.append(len(runs))
                late = frequent[np.searchsorted(frequent, runs).clip(max=len(frequent) - 1)] == runs if len(frequent) else np.zeros(len(runs), bool)
                n_early = len(runs) - -(-percent * len(runs) // 100) + 1 if len(runs) else 0
                early.append(np.concatenate([runs[~late], runs[late]])[:n_early].view(np.int64))
                points.append(pack_point(np.bincount((runs % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)))
            ends = np.cumsum([0, *map(len, early)]).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*early, np.zeros(0, np.int64)])))
            columns = [*batch.columns[:2], pa.array(names, pa.binary()), pa.array(sizes, pa.int64()), keys, pa.array(points, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "node", "size", "early", "point"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", _text_key(F.col("text")).alias("text_key"), "text")
    return rows.mapInArrow(sketch, f"doc_id {kind}, text_key binary, node binary, size bigint, early array<bigint>, point binary")


def _trees(nodes: DataFrame, percent: int) -> DataFrame:
    """(tree, node): the sets that share an early run, but for those without a partner of similar size."""
    members = nodes.select(F.explode("early").alias("tree"), "node", "size").repartition(shuffle_partitions(nodes.sparkSession), "tree")
    by_size = Window.partitionBy("tree").orderBy("size")
    near_size = (100 * F.lag("size").over(by_size) >= percent * F.col("size")) | (100 * F.col("size") >= percent * F.lead("size").over(by_size))
    return members.withColumn("kept", near_size).where("kept").select("tree", "node")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share ``percent`` of their union. Pairs of a ``place`` meet in a task, with each set there once."""
    asked = pairs.select("place", F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = asked.join(sets, "node").select("place", F.col("node").alias("a"), F.lit(None).cast("binary").alias("b"), "runs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, here = None, {}
        for batch in batches:
            found = []
            for place, a, b, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place != current:
                    current, here = place, {}
                if b is None:
                    here[a] = np.frombuffer(packed, np.uint64)
                    continue
                common = len(np.intersect1d(here[a], here[b], assume_unique=True))
                if 100 * common >= percent * (len(here[a]) + len(here[b]) - common):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], pa.binary()) for i in (0, 1)], ["a", "b"])

    rows = needed.unionByName(pairs.select("place", "a", "b"), allowMissingColumns=True)
    grouped = rows.repartition(shuffle_partitions(pairs.sparkSession), "place").sortWithinPartitions("place", F.asc_nulls_first("b"))
    return grouped.mapInArrow(compare, "a binary, b binary")


def _whole_sets(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """(node, runs) of every set in ``pairs``, made again from one of its texts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([r.tobytes() for r in _run_sets(batch, words)], pa.binary())], ["node", "runs"])

    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    keys = cut(nodes.join(asked, "node", "left_semi").select("node", "text_key"))
    if keys.count() <= _BROADCAST_KEYS:
        keys = F.broadcast(keys)
    texts = docs.select(_text_key(F.col("text")).alias("text_key"), "text").join(keys, "text_key")
    return cut(texts.select("node", "text").mapInArrow(pack, "node binary, runs binary").dropDuplicates(["node"]))


def _possible_pairs(placed: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(place, a, b): all sets in one tree, but not yet of one component, that their points do not rule out."""
    # Trees of one component have nothing left to find, and trees of the same sets find the same.
    held = placed.groupBy("tree").agg(
        F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("mixed"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("mixed_too"),
    ).where("low <> high").groupBy("n", "mixed", "mixed_too").agg(F.min("tree").alias("tree"))
    blocks = F.when(F.col("n") > TREE_SETS, F.ceil(F.col("n") / (TREE_SETS // 2))).otherwise(1).cast("int")
    open_trees = cut(placed.join(held.select("tree", blocks.alias("blocks")), "tree"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("own")))
    met = open_trees.withColumn("own", own).withColumn("other", F.explode(others))
    planted = met.select(F.xxhash64("tree", F.least("own", "other"), F.greatest("own", "other")).alias("place"), "tree", "node", "root")
    listed = open_trees.groupBy("node").agg(F.slice(F.sort_array(F.collect_list("tree")), 1, _LISTED_TREES).alias("trees"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            places = table.column("place").to_numpy()
            whole = int(np.searchsorted(places == places[-1], True)) if len(places) else 0  # the last tree may go on
            yield _pairs(table.slice(0, whole), percent)
            rest = table.slice(whole).combine_chunks().to_batches()[0] if whole < len(places) else None
        if rest is not None:
            yield _pairs(pa.Table.from_batches([rest]), percent)

    described = nodes.select("node", "size", "point").join(listed, "node")
    rows = planted.join(described, "node").repartition(shuffle_partitions(nodes.sparkSession), "place")
    return rows.sortWithinPartitions("place").select("place", "tree", "node", "root", "size", "point", "trees").mapInArrow(search, "place bigint, a binary, b binary")


def _met_before(trees: np.ndarray, first: np.ndarray, second: np.ndarray, tree: np.ndarray) -> np.ndarray:
    """Whether the rows ``first`` and ``second`` also share a tree of a lower number than ``tree``."""
    out = np.zeros(len(first), bool)
    for at in range(0, len(first), 10_000):
        here = slice(at, at + 10_000)
        a, b = trees[first[here]], trees[second[here]]
        out[here] = ((a[:, :, None] == b[:, None, :]) & (a < tree[here, None])[:, :, None]).any((1, 2))
    return out


def _pairs(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """The pairs that the trees of ``rows`` leave. Sets that meet in several trees are a pair in the first one."""
    names, places = np.array(rows.column("node").to_pylist(), object), rows.column("place").to_numpy()
    first = second = np.zeros(0, np.int64)
    if len(names):
        roots = np.unique(np.array(rows.column("root").to_pylist(), object), return_inverse=True)[1]
        points = unpack_points(rows.column("point").to_pylist(), GROUPS)
        first, second = similar_points(places, roots, rows.column("size").to_numpy(), points, percent)
        trees = np.full((len(names), _LISTED_TREES), np.iinfo(np.int64).max)
        for own, listed in zip(trees, rows.column("trees").to_pylist(), strict=True):
            own[: len(listed)] = listed
        new = ~_met_before(trees, first, second, rows.column("tree").to_numpy()[first])
        first, second = first[new], second[new]
    return pa.RecordBatch.from_arrays([pa.array(places[first]), *(pa.array(names[x], pa.binary()) for x in (first, second))], ["place", "a", "b"])


def _first_pairs(trees: DataFrame, nodes: DataFrame, orders: int, percent: int) -> DataFrame:
    """(place, a, b): the first set ``a`` of each tree with every ``b`` of another component that its point leaves.

    ``trees`` holds (tree, node, root). Trees pick their first set by one of ``orders`` orders, so that the
    copies of a text have few different ones.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (unpack_points(batch.column(c).to_pylist(), GROUPS) for c in ("point_a", "point_b"))
            common = np.minimum(a, b).sum(1, dtype=np.int64)
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * common >= percent * sizes))

    first = F.min_by(F.struct("node", "root"), F.xxhash64(F.pmod("tree", F.lit(orders)), "node", F.lit(orders))).alias("first")
    pairs = trees.join(trees.groupBy("tree").agg(first), "tree").where("root <> first.root").select(F.col("first.node").alias("a"), F.col("node").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("point").alias(f"point_{side}")), side)
    near = cut(pairs.mapInArrow(keep, "a binary, b binary"))
    parts = near.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / _PARTNERS).alias("parts"))
    return near.join(parts, "a").select(F.xxhash64("a", F.pmod(F.xxhash64("b"), F.col("parts"))).alias("place"), "a", "b")


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``n_shingles`` is the number of distinct runs of ``words`` words. Two documents are linked if they share at
    least ``percent`` of all runs that either has; ``component_id`` is the least doc_id that links lead to, the
    document itself included. Texts of fewer words are one run. Null, empty and blank texts have no runs and
    link with nothing. Rows that repeat a doc_id are documents of their own; other columns are not read.
    """
    sketches = cut(_sketches(docs, words, percent))
    nodes = cut(sketches.where("size > 0").drop("doc_id").dropDuplicates(["node"]))
    trees = cut(_trees(nodes, percent))

    links = roots = None
    for find in (partial(_first_pairs, orders=4), partial(_first_pairs, orders=16), _possible_pairs):
        if roots is None:
            placed = trees.withColumn("root", F.col("node"))
        else:
            placed = cut(trees.join(roots, "node", "left").select("tree", "node", F.coalesce("root", "node").alias("root")))
        pairs = cut(find(placed, nodes, percent=percent))
        found = cut(_linked(pairs, _whole_sets(docs, nodes, pairs, words), percent))
        links = found if links is None else links.unionByName(found)
        roots = components(links)

    # Texts without runs are alone: each is named by its own row.
    member = sketches.where("size > 0").select("doc_id", "node", "size").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = member.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = sketches.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return member.join(least, "root").select("doc_id", F.col("size").alias("n_shingles"), "component_id").unionByName(alone)
