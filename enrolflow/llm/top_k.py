"""Exact top-k search by inner product, with blocks of vectors pruned by bounds.

Similar vectors lie together: in the order of the nearest of some pivot vectors, they are cut into segments, and
these into blocks. Each block knows the greatest and the least value of every component. Multiplied with a query
and summed, these bound every score in the block. A query first searches the segment that it lies in. The k-th
score found there is its floor: it travels to another segment, and is scored with a block, only if the bound
reaches the floor. Blocks are taken in the order of their bounds.

The pivots only decide which vectors lie together. Results are the same for any of them, but vectors without any
groups, such as random ones, leave little to skip.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, blocks in a segment, queries that travel together, segments whose bounds travel together.
BLOCK_ROWS = 1024
SEGMENT_BLOCKS = 8
QUERY_ROWS = 512
SHELF_SEGMENTS = 1024
#: Vectors that others are ordered by; the driver reads so many.
PIVOTS = 256

_FOUND = "query_id bigint, vec_id bigint, score bigint"
_SEGMENT = "segment bigint, width int, ids binary, vectors binary, asks binary, most binary, least binary"
_ASKED = "home bigint, width int, query_ids binary, queries binary, floors binary"


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, components) with each component x as floor(scale * x).

    Vectors that are null or hold a null or non-finite component take no part, nor do rows without an id.
    Rows that repeat an id count once, with the greatest vector.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (
        embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select("vec_id", x.alias("x")).where(F.coalesce(finite, F.lit(False)))
        .groupBy("vec_id").agg(F.max("x").alias("x"))
        .select("vec_id", F.transform("x", lambda v: F.floor(v * scale).cast("double")).alias("components"))
    )


def _matrix(components: list, width: int = 0) -> np.ndarray:
    """Rows of components; shorter vectors end in zeros."""
    out = np.zeros((len(components), max([width, *map(len, components)])))
    for i, row in enumerate(components):
        out[i, : len(row)] = row
    return out


def _unpack(data: bytes, width: int, to_width: int = 0) -> np.ndarray:
    """Rows of ``width`` doubles, with zeros behind them up to ``to_width``."""
    rows = np.frombuffer(data).reshape(-1, width) if width else np.zeros((len(data), 0))
    return np.pad(rows, ((0, 0), (0, to_width - width))) if to_width > width else rows


def _products(queries: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Exact integer inner products, held to the range of a long."""
    if np.abs(queries).max(initial=0) * np.abs(block).max(initial=0) * queries.shape[1] < 2**53:
        return (queries @ block.T).astype(np.int64)  # all sums are exact in doubles
    exact = np.array([[int(v) for v in row] for row in queries], object) @ np.array([[int(v) for v in row] for row in block], object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def score_bounds(queries: np.ndarray, most: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The highest score that each query can have with vectors between ``least`` and ``most``."""
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    bounds += np.abs(queries) @ np.maximum(np.abs(most), np.abs(least)).T * 1e-12  # rounding never hides a block
    return np.maximum(bounds, -(2.0**63))


def best_in_segment(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                    floors: np.ndarray | None = None, block_rows: int = BLOCK_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best in a segment: ids and scores, and which of these places are taken.

    Blocks whose bound lies below a query's floor, or below its k-th score so far, are skipped.
    """
    starts = np.arange(0, len(ids), block_rows)
    bounds = score_bounds(queries, np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts))
    top_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    top = np.full(len(queries), -np.inf) if floors is None else floors.copy()
    found = np.zeros((len(queries), k), bool)
    scores = np.zeros((len(queries), k), np.int64)
    order = np.argsort(-bounds, axis=1, kind="stable")
    for step in range(len(starts)):  # the step-th best block of every query, queries of one block together
        blocks = order[:, step]
        open_ = bounds[np.arange(len(queries)), blocks] >= top
        if not open_.any():
            break
        for b in np.unique(blocks[open_]):
            rows = np.flatnonzero(open_ & (blocks == b))
            at = slice(starts[b], starts[b] + block_rows)
            new = _products(queries[rows], vectors[at])
            own = ids[at][None, :] == query_ids[rows][:, None]
            all_ids = np.hstack([top_ids[rows], np.broadcast_to(ids[at], new.shape)])
            all_scores = np.hstack([scores[rows], new])
            valid = np.hstack([found[rows], ~own])
            # Smallest last: invalid rows, then by score, then by id.
            pick = np.lexsort((all_ids, np.where(valid, -np.maximum(all_scores, -(2**63) + 1), 2**63 - 1), ~valid), axis=1)[:, :k]
            top_ids[rows], scores[rows], found[rows] = (np.take_along_axis(x, pick, 1) for x in (all_ids, all_scores, valid))
            top[rows] = np.maximum(top[rows], np.where(found[rows, -1], scores[rows, -1], -np.inf))
    return top_ids, scores, found


def chain(pivots: np.ndarray) -> np.ndarray:
    """The pivots in an order in which each is followed by the nearest one left."""
    left, order = list(range(1, len(pivots))), [0]
    while left:
        order.append(left.pop(int(np.argmin(((pivots[left] - pivots[order[-1]]) ** 2).sum(1)))))
    return pivots[order]


def pack_segments(vectors: DataFrame, is_query, rows: int) -> DataFrame:
    """One row for each segment of about ``rows`` vectors, similar ones together, with the range of every component."""
    pivots = [r[0] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("components").collect()]
    pivot_rows = chain(_matrix(pivots)) if pivots else np.zeros((1, 0))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                width = max(pivot_rows.shape[1], *map(len, batch["components"]), 0)
                near, x = _unpack(pivot_rows.tobytes(), pivot_rows.shape[1], width), _matrix(list(batch["components"]), width)
                batch["pivot"] = np.argmin((near**2).sum(1) - 2 * x @ near.T, axis=1)
                batch["width"], batch["vector"] = width, [row.tobytes() for row in x]
            yield batch.reindex(columns=["vec_id", "asks", "pivot", "width", "vector"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        if parts:
            part = pd.concat(parts)
            x = _matrix([np.frombuffer(v) for v in part["vector"]])
            ids, asks = part["vec_id"].to_numpy(np.int64), part["asks"].to_numpy(bool)
            columns = [ids, x, asks, x.max(0), x.min(0)]
            yield pd.DataFrame([(TaskContext.get().partitionId(), x.shape[1], *(c.tobytes() for c in columns))], columns=[c.split()[0] for c in _SEGMENT.split(", ")])

    placed = vectors.withColumn("asks", F.coalesce(is_query, F.lit(False))).mapInPandas(place, "vec_id bigint, asks boolean, pivot int, width int, vector binary").checkpoint()
    order = ["pivot", F.xxhash64("vec_id"), "vec_id"]  # many vectors at one pivot still make many segments
    return placed.repartitionByRange(max(1, -(-placed.count() // rows)), *order).sortWithinPartitions(*order).mapInPandas(pack, _SEGMENT).checkpoint()


def search_home(segments: DataFrame, k: int, block_rows: int) -> DataFrame:
    """Queries in bundles, with what each found in its own segment and its k-th score there as its floor."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                ids, vectors = np.frombuffer(s.ids, np.int64), _unpack(s.vectors, s.width)
                asking = np.flatnonzero(np.frombuffer(s.asks, bool))
                for at in range(0, len(asking), QUERY_ROWS):
                    rows = asking[at : at + QUERY_ROWS]
                    near, scores, found = best_in_segment(ids[rows], vectors[rows], ids, vectors, k, block_rows=block_rows)
                    floors = np.where(found[:, -1], scores[:, -1].astype(float), -np.inf)
                    q, rank = np.nonzero(found)
                    hits = [dict(query_id=int(a), vec_id=int(b), score=int(c)) for a, b, c in zip(ids[rows][q], near[q, rank], scores[q, rank], strict=True)]
                    yield pd.DataFrame([(s.segment, s.width, ids[rows].tobytes(), vectors[rows].tobytes(), np.nextafter(floors, -np.inf).tobytes(), hits)],
                                       columns=["home", "width", "query_ids", "queries", "floors", "found"])

    hits = "found array<struct<query_id: bigint, vec_id: bigint, score: bigint>>"
    return segments.select("segment", "width", "ids", "vectors", "asks").mapInPandas(search, f"{_ASKED}, {hits}").checkpoint()


def send_queries(asked: DataFrame, segments: DataFrame) -> DataFrame:
    """The queries for each segment other than their own whose bound reaches their floor."""
    shelf = F.floor(F.col("segment") / SHELF_SEGMENTS)
    shelves = segments.groupBy(shelf.alias("shelf")).agg(F.collect_list(F.struct("segment", F.col("width").alias("across"), "most", "least")).alias("ranges"))
    last = segments.agg(F.coalesce(F.max(shelf), F.lit(0))).first()[0]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in batch.itertuples():
                width = max(a.width, *(r["across"] for r in a.ranges))
                most, least = (np.vstack([_unpack(r[side], r["across"], width) for r in a.ranges]) for side in ("most", "least"))
                ids, floors = np.frombuffer(a.query_ids, np.int64), np.frombuffer(a.floors)
                queries = _unpack(a.queries, a.width, width)
                open_ = score_bounds(queries, most, least) >= floors[:, None]
                for i, r in enumerate(a.ranges):
                    if r["segment"] != a.home and open_[:, i].any():
                        rows = open_[:, i]
                        yield pd.DataFrame([(r["segment"], width, ids[rows].tobytes(), queries[rows].tobytes(), floors[rows].tobytes())],
                                           columns=["segment", "across", "query_ids", "queries", "floors"])

    bundles = asked.drop("found").withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(shelves, "shelf").drop("shelf")
    return bundles.mapInPandas(send, "segment bigint, across int, query_ids binary, queries binary, floors binary")


def top_k(embeddings: DataFrame, is_query, k: int = 5, scale: int = 256, block_rows: int = BLOCK_ROWS, segment_blocks: int = SEGMENT_BLOCKS) -> DataFrame:
    """The k highest scores of every query among all other vectors: query_id, rank, vec_id, score.

    ``is_query`` is a condition on vec_id. Ties go to the smaller vec_id; with fewer than k others all
    are returned. Vectors of unequal length are compared as if the shorter ended in zeros.
    """
    segments = pack_segments(integer_vectors(embeddings, scale), is_query, block_rows * segment_blocks)
    asked = search_home(segments, k, block_rows)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                width, query_ids = max(s.width, s.across), np.frombuffer(s.query_ids, np.int64)
                near, scores, found = best_in_segment(query_ids, _unpack(s.queries, s.across, width), np.frombuffer(s.ids, np.int64),
                                                      _unpack(s.vectors, s.width, width), k, np.frombuffer(s.floors), block_rows)
                q, rank = np.nonzero(found)
                yield pd.DataFrame({"query_id": query_ids[q], "vec_id": near[q, rank], "score": scores[q, rank]})

    tasks = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = send_queries(asked, segments).repartition(tasks, "segment")
    away = sent.join(segments.select("segment", "width", "ids", "vectors"), "segment").mapInPandas(search, _FOUND)
    found = asked.select(F.explode("found").alias("f")).select("f.*").unionByName(away)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
