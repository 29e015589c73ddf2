"""Hard negatives: for an anchor and a row like it, the rows of other labels that score almost as high.

The vectors are cut into tiles, the anchors into bundles, and every bundle meets every tile. A meeting is one
exact integer product (see :mod:`strassen`). A task takes one bundle through a shelf of tiles, one tile after the
other, so it holds one tile at a time, and there are as many tasks as the session shuffles to. A first pass keeps each anchor's best rows of its own label, its
positives. A second one keeps, for each positive, the best rows of other labels in a window below its score.
Both keep heaps of a few rows that merge in any order, in a task as well as between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolflow.llm.common import cut, shuffle_partitions
from enrolflow.llm.strassen import LEAF, multiply

TILE_ROWS = 4096
BUNDLE_ROWS = 8192
#: Anchors of a bundle whose scores with a tile are held at once.
BLOCK_ROWS = 1024

_LEAST = np.iinfo(np.int64).min


def scored_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with each component x as floor(scale * x).

    Rows without an id, label or vector, or with a null or non-finite component, take no part. Rows that
    repeat an id count once, with the greatest label and vector.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    known = embeddings.where("vec_id is not null and label is not null").where(finite)
    floored = F.transform(x, lambda v: F.floor(v * scale).cast("double"))
    best = known.groupBy("vec_id").agg(F.max(F.struct(F.col("label").cast("bigint").alias("label"), floored.alias("vector"))).alias("best"))
    return best.select("vec_id", "best.label", "best.vector")


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Rows of components, shorter vectors ended by zeros."""
    lengths, values = np.diff(np.asarray(vectors.offsets)), np.asarray(vectors.flatten())
    out = np.zeros((len(vectors), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of whole numbers, held to the range of a long."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    most = [float(np.abs(x).max(initial=0)) for x in (a, b)]
    halvings = max(0, int(np.ceil(np.log2(max(1, width) / LEAF))))
    if most[0] * most[1] * max(1, width) * 64.0**halvings < 2**53:
        return multiply(a, np.ascontiguousarray(b.T)).astype(np.int64)  # all sums on the way are exact in doubles
    if max(most) < 2**26 and width < 2**10:
        a, b = a.astype(np.int64), b.astype(np.int64)
    else:  # Python integers where int64 could overflow
        a, b = (np.array([[int(v) for v in row] for row in x], object).reshape(x.shape) for x in (a, b))
    return np.clip(multiply(a, np.ascontiguousarray(b.T)), _LEAST + 1, np.iinfo(np.int64).max).astype(np.int64)


def best_of(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the ``k`` best allowed (scores, ids), ties to the first of the ascending ``ids``; unused places score least."""
    left = np.where(allowed, scores, _LEAST)
    rows, top, top_ids = np.arange(len(scores)), np.full((len(scores), k), _LEAST), np.zeros((len(scores), k), np.int64)
    for i in range(min(k, left.shape[1])):
        at = left.argmax(1)
        top[:, i], top_ids[:, i] = left[rows, at], ids[at]
        left[rows, at] = _LEAST
    return top, top_ids


def merged(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The heaps of two sets of rows as those of all of them."""
    scores, ids = (np.concatenate(x, axis=-1) for x in zip(one, other, strict=True))
    order = np.lexsort((ids, ~scores), axis=-1)[..., : one[0].shape[-1]]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def _positives(anchors: dict, tile: dict, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Heaps (anchor, k) of the best other rows with the anchor's label."""
    return best_of(scores, (anchors["label"][:, None] == tile["label"]) & (anchors["vec_id"][:, None] != tile["vec_id"]), tile["vec_id"], k)


def _negatives(anchors: dict, tile: dict, scores: np.ndarray, k: int, window: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Heaps (anchor, positive, k) of the best rows of other labels inside each positive's window."""
    other = anchors["label"][:, None] != tile["label"]
    most = max(map(len, anchors["positives"]))
    heaps = []
    for i in range(most):
        positive = [p[i]["score"] if i < len(p) else None for p in anchors["positives"]]
        low = np.array([0 if p is None else -(-window[0] * p // 100) for p in positive])[:, None]
        high = np.array([-1 if p is None else window[1] * p // 100 for p in positive])[:, None]
        heaps.append(best_of(scores, other & (scores >= low) & (scores <= high), tile["vec_id"], k))
    return tuple(np.stack(x, axis=1) for x in zip(*heaps, strict=True))


def _columns(rows: pa.StructArray) -> dict:
    """A bundle's or a tile's rows as columns, the vectors as a matrix."""
    out = {c: np.asarray(rows.field(c)) for c in ("vec_id", "label")} | {"vector": _matrix(rows.field("vector"))}
    if rows.type.get_field_index("positives") >= 0:
        # Every anchor gets as many places as the one with most positives, so that the heaps of blocks fit together.
        listed = rows.field("positives").to_pylist()
        most = max(map(len, listed))
        out["positives"] = np.empty(len(listed), object)
        out["positives"][:] = [[*p, *[{"score": None}] * (most - len(p))] for p in listed]
    return out


def _search(anchors: DataFrame, tiles: DataFrame, n_tiles: int, find) -> DataFrame:
    """(anchor_id, positive, row_id, score): what ``find`` keeps of every meeting, merged within each task."""
    tasks = shuffle_partitions(anchors.sparkSession)
    bundles = max(1, -(-anchors.count() // BUNDLE_ROWS))
    shelves = min(n_tiles, -(-tasks // bundles))
    bundle = F.pmod(F.xxhash64("vec_id"), F.lit(bundles)).cast("int").alias("bundle")
    asked = anchors.groupBy(bundle).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    asked = asked.withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))))
    met = tiles.select((F.col("tile") % shelves).alias("shelf"), "rows").withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, anchors, heaps = None, None, None
        for batch in batches:
            for row in range(batch.num_rows):
                cell = batch.column("bundle")[row].as_py(), batch.column("shelf")[row].as_py()
                if cell != current:
                    if heaps is not None:
                        yield _rows(anchors["vec_id"], *heaps)
                    current, anchors, heaps = cell, None, None
                if batch.column("anchors")[row].is_valid:  # sorted before the tiles that they meet
                    anchors = _columns(batch.column("anchors")[row].values)
                elif anchors is not None:
                    tile = _columns(batch.column("rows")[row].values)
                    found = []
                    for at in range(0, len(anchors["vec_id"]), BLOCK_ROWS):
                        block = {c: x[at : at + BLOCK_ROWS] for c, x in anchors.items()}
                        found.append(find(block, tile, _scores(block["vector"], tile["vector"])))
                    new = tuple(np.concatenate(x) for x in zip(*found, strict=True))
                    heaps = new if heaps is None else merged(heaps, new)
        if heaps is not None:
            yield _rows(anchors["vec_id"], *heaps)

    cells = asked.unionByName(met, allowMissingColumns=True).repartitionById(tasks, F.col("bundle") * shelves + F.col("shelf"))
    dealt = cells.sortWithinPartitions("bundle", "shelf", F.col("anchors").isNull())
    return dealt.select("bundle", "shelf", "anchors", "rows").mapInArrow(search, "anchor_id bigint, positive int, row_id bigint, score bigint")


def _rows(own: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    if scores.ndim == 2:
        scores, ids = scores[:, None], ids[:, None]
    anchor, positive, place = np.nonzero(scores > _LEAST)
    columns = [own[anchor], positive.astype(np.int32), ids[anchor, positive, place], scores[anchor, positive, place]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive", "row_id", "score"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` is a condition on vec_id. Scores are integer inner products of the scaled vectors, higher
    first, ties to the smaller vec_id. An anchor's ``positives`` are its best other rows of the same label.
    Each gets its ``negatives`` best rows of other labels whose score lies between the two percentages of
    the positive's; with fewer, all are returned. See :func:`scored_vectors` for rows that take no part.
    Vectors of unequal length are compared as if the shorter ended in zeros. No rows give no rows.
    """
    vectors = cut(scored_vectors(embeddings, scale))
    n_tiles = max(1, -(-vectors.count() // TILE_ROWS))
    tile = F.pmod(F.xxhash64("vec_id"), F.lit(n_tiles)).cast("int").alias("tile")
    tiles = cut(vectors.groupBy(tile).agg(F.sort_array(F.collect_list(F.struct("vec_id", "label", "vector"))).alias("rows")))
    anchors = vectors.where(is_anchor)
    alike = cut(_ranked(_search(anchors, tiles, n_tiles, lambda a, t, s: _positives(a, t, s, positives)), positives))
    listed = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "row_id", "score"))).alias("positives"))
    found = _search(anchors.join(listed, "vec_id"), tiles, n_tiles, lambda a, t, s: _negatives(a, t, s, negatives, window))
    chosen = alike.select("anchor_id", (F.col("rank") - 1).alias("positive"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return _ranked(found, negatives).join(chosen, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
