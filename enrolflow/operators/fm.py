"""Factorization machine: features, scores, full-catalog ranking, BPR training.

With one user feature and one course feature per pair, the second-order
machine score reduces to ``b + w_u + w_c + <v_u, v_c>``.  Pair scores are
therefore two joins and a dot product, and ranking every course for every
learner never builds a feature row per pair: each Arrow batch of learners is
multiplied with the course matrix, which is bounded by the catalog size and
broadcast only after that bound is checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrolflow.functions.text import col_

# Largest slice of the course weight matrix broadcast to every task, in bytes,
# and the allowance per course id in that estimate.
MAX_BROADCAST_BYTES = 256 << 20
ID_BYTES = 64
# Cells of a learners-by-courses score block held in memory at once.
BLOCK_CELLS = 4_000_000


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two double arrays; 0 when either is NULL."""
    prod = F.zip_with(col_(a), col_(b), lambda x, y: x * y)
    return F.coalesce(F.aggregate(prod, F.lit(0.0).cast("double"), lambda acc, x: acc + x), F.lit(0.0))


def side_weights(weights: DataFrame, prefix: str, key: str) -> DataFrame:
    """``(key, w, v)`` rows of one side (``'user:'`` or ``'course:'``), factors as doubles."""
    return weights.where(F.col("feature").startswith(prefix)).select(
        F.substring(F.col("feature"), len(prefix) + 1, 1 << 30).alias(key),
        F.col("weight").cast("double").alias("w"),
        F.col("factors").cast("array<double>").alias("v"),
    )


def global_bias(weights: DataFrame) -> float:
    row = weights.where(F.col("feature") == "bias").agg(F.sum("weight")).first()
    return float(row[0]) if row and row[0] is not None else 0.0


def score_pairs(pairs: DataFrame, weights: DataFrame, user: str = "user_id", item: str = "course_id") -> DataFrame:
    """Score each (user, item) pair; a feature without a weight row adds nothing."""
    bias = global_bias(weights)
    users = side_weights(weights, "user:", user).withColumnRenamed("w", "_wu").withColumnRenamed("v", "_vu")
    items = side_weights(weights, "course:", item).withColumnRenamed("w", "_wc").withColumnRenamed("v", "_vc")
    joined = pairs.join(users, user, "left").join(items, item, "left")
    score = (
        F.lit(bias) + F.coalesce(F.col("_wu"), F.lit(0.0)) + F.coalesce(F.col("_wc"), F.lit(0.0)) + dot("_vu", "_vc")
    )
    return joined.select(*pairs.columns, score.alias("score"))


@dataclass
class ItemMatrix:
    """A contiguous slice of the course weights: entry ``i`` is course index ``offset + i``.

    Courses of equal weights share a row, so their scores are equal to the last bit and tie.
    """

    ids: np.ndarray  # object array of course ids (N,)
    row: np.ndarray  # each course's row in ``w`` and ``v`` (N,)
    w: np.ndarray  # (rows,)
    v: np.ndarray  # (rows, d)
    bias: float
    offset: int = 0

    @property
    def n(self) -> int:
        return len(self.ids)


@dataclass
class CourseSide:
    """The course half of a model, aligned with the course dictionary.

    It is loaded in slices of at most ``chunk_rows`` courses, each small
    enough to broadcast (``max_bytes``).  A catalog within the bound is one
    slice and every job scores it in a single pass; a larger one is scored
    slice by slice, one broadcast at a time, and the partial results merged.
    """

    course_dictionary: DataFrame
    weights: DataFrame
    n: int
    dim: int
    bias: float
    chunk_rows: int
    _sent: Broadcast | None = None

    def broadcast(self) -> Broadcast:
        """The whole side of a catalog of one slice, collected and sent once, however often it is used."""
        if self._sent is None:
            self._sent = self.weights.sparkSession.sparkContext.broadcast(self.chunk(0))
        return self._sent

    def release(self) -> None:
        """Free what :meth:`broadcast` sent, once nothing is scored with it any more."""
        if self._sent is not None:
            self._sent.destroy()
            self._sent = None

    @property
    def n_chunks(self) -> int:
        return max(1, -(-self.n // self.chunk_rows))

    def chunk(self, c: int) -> ItemMatrix:
        """Collect slice ``c`` (course indexes ``c * chunk_rows`` up to the next slice)."""
        lo = c * self.chunk_rows
        hi = min(self.n, lo + self.chunk_rows)
        items = side_weights(self.weights, "course:", "org_id")
        rows = (
            self.course_dictionary.where((F.col("remap_id") >= lo) & (F.col("remap_id") < hi))
            .join(items, "org_id", "left")
            .select("remap_id", "org_id", "w", "v")
            .orderBy("remap_id")
            .collect()
        )
        ids = np.array([r["org_id"] for r in rows], dtype=object)
        w = np.array([r["w"] if r["w"] is not None else 0.0 for r in rows], dtype=np.float64)
        v = np.zeros((len(rows), self.dim), dtype=np.float64)
        for i, r in enumerate(rows):
            if r["v"] is not None:
                v[i, :] = np.asarray(r["v"], dtype=np.float64)
        distinct, row = np.unique(np.column_stack([w, v]), axis=0, return_inverse=True)
        return ItemMatrix(ids=ids, row=row.reshape(-1), w=distinct[:, 0], v=distinct[:, 1:], bias=self.bias, offset=lo)


def item_matrix(course_dictionary: DataFrame, weights: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> CourseSide:
    """The course side of ``weights`` over the dictionary, sliced to fit ``max_bytes`` per broadcast."""
    n = int(course_dictionary.count())
    dim_row = weights.where(F.col("feature") != "bias").select(F.size("factors")).first()
    dim = int(dim_row[0]) if dim_row else 0
    per_row = 8 * (dim + 1) + ID_BYTES
    chunk_rows = max(1, int(max_bytes // per_row))
    return CourseSide(course_dictionary, weights, n, dim, global_bias(weights), chunk_rows)


def with_user_weights(df: DataFrame, weights: DataFrame, user: str = "user_id") -> DataFrame:
    """Attach ``uw`` and ``uv`` (the user's linear weight and factors; NULL when absent)."""
    users = side_weights(weights, "user:", user).select(user, F.col("w").alias("uw"), F.col("v").alias("uv"))
    return df.join(users, user, "left")


def _list_column(batch: pa.RecordBatch, name: str):
    """Flat values and offsets of a list column (NULL lists are empty)."""
    arr = batch.column(batch.schema.get_field_index(name))
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    arr = arr.fill_null(pa.scalar([], type=arr.type)) if arr.null_count else arr
    offsets = np.asarray(arr.offsets, dtype=np.int64)
    values = np.asarray(arr.flatten().fill_null(0), dtype=np.int64)
    return values, offsets


def _user_scores(batch: pa.RecordBatch, m: ItemMatrix, lo: int, hi: int) -> np.ndarray:
    uw = np.asarray(batch.column(batch.schema.get_field_index("uw")).slice(lo, hi - lo).fill_null(0.0), dtype=np.float64)
    uv_arr = batch.column(batch.schema.get_field_index("uv")).slice(lo, hi - lo)
    d = m.v.shape[1]
    uv = np.zeros((hi - lo, d), dtype=np.float64)
    valid = np.asarray(uv_arr.is_valid())
    if valid.any():
        flat = np.asarray(uv_arr.filter(pa.array(valid)).flatten().fill_null(0.0), dtype=np.float64)
        uv[valid] = flat.reshape(-1, d)
    return np.take(m.bias + uw[:, None] + m.w[None, :] + uv @ m.v.T, m.row, axis=1)


def _seen_mask(values: np.ndarray, offsets: np.ndarray, lo: int, hi: int, m: ItemMatrix, shift: int = 0) -> np.ndarray:
    """Rows ``lo:hi`` by the slice's courses: True where the row has seen the course."""
    mask = np.zeros((hi - lo, m.n), dtype=bool)
    start, end = offsets[lo], offsets[hi]
    if end > start:
        rows = np.repeat(np.arange(hi - lo), np.diff(offsets[lo:hi + 1]))
        cols = values[start:end] - shift - m.offset
        ok = (cols >= 0) & (cols < m.n)
        mask[rows[ok], cols[ok]] = True
    return mask


def _blocks(n_rows: int, n_items: int):
    step = max(1, BLOCK_CELLS // max(1, n_items))
    for lo in range(0, n_rows, step):
        yield lo, min(n_rows, lo + step)


def _best_in_block(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``n`` finite entries of every row: score descending, ties by column.

    Returns ``(rows, cols, ranks)`` ordered by row, then rank (1-based).  A
    row's n-th best score comes from one partition per row; every entry at or
    above it (ties at the boundary included) is then ordered by a single
    lexsort, so the choice among equal scores is exact.
    """
    n_rows, n_cols = scores.shape
    empty = np.zeros(0, dtype=np.int64)
    if n_rows == 0 or n_cols == 0 or n <= 0:
        return empty, empty, empty
    if n < n_cols:
        kth = np.partition(scores, n_cols - n, axis=1)[:, n_cols - n]
        keep = scores >= kth[:, None]
    else:
        keep = np.ones_like(scores, dtype=bool)
    keep &= np.isfinite(scores)
    rows, cols = np.divmod(np.flatnonzero(keep), n_cols)
    order = np.lexsort((cols, -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    starts = np.searchsorted(rows, np.arange(n_rows))
    ranks = np.arange(rows.size) - starts[rows] + 1
    first = ranks <= n
    return rows[first].astype(np.int64), cols[first].astype(np.int64), ranks[first].astype(np.int64)


def _best_of_runs(batch: pa.RecordBatch, m: ItemMatrix, values: np.ndarray, offsets: np.ndarray, starts: np.ndarray, n: int, shift: int):
    """The best ``n`` unseen courses of rows that come in runs of one learner; run ``i`` is ``starts[i]:starts[i + 1]``.

    A run's scores are computed once. The best ``n`` courses that no row of the run has seen are open to all its
    rows, so a row's list holds only these and courses that others of the run have seen and that score no less than
    the last of these. Returns what :func:`_best_in_block` does, for all rows of the runs.
    """
    lo, hi = starts[0], starts[-1]
    lengths = np.diff(starts)
    run = np.repeat(np.arange(len(lengths)), lengths)
    scores = _user_scores(batch.take(pa.array(starts[:-1])), m, 0, len(lengths))
    seen_rows = np.repeat(np.arange(hi - lo), np.diff(offsets[lo:hi + 1]))
    seen_cols = values[offsets[lo]:offsets[hi]] - shift - m.offset
    inside = (seen_cols >= 0) & (seen_cols < m.n)
    seen_rows, seen_cols = seen_rows[inside], seen_cols[inside]
    seen_scores = scores[run[seen_rows], seen_cols]
    open_scores = scores.copy()
    open_scores[run[seen_rows], seen_cols] = -np.inf
    best_run, best, ranks = _best_in_block(open_scores, n)
    # Runs with fewer than n open courses may need any course that one of their rows has not seen.
    least, last = np.full(len(lengths), -np.inf), ranks == n
    least[best_run[last]] = scores[best_run[last], best[last]]
    near = seen_scores >= least[run[seen_rows]]
    seen_rows, seen_cols = seen_rows[near], seen_cols[near]
    of_run, courses = np.divmod(np.unique(np.concatenate([run[seen_rows] * m.n + seen_cols, best_run * m.n + best])), m.n)
    # Every row gets its run's candidates, without those it has seen itself.
    sizes = np.bincount(of_run, minlength=len(lengths))
    n_of_row, begins = sizes[run], (np.cumsum(sizes) - sizes)[run]
    rows = np.repeat(np.arange(hi - lo), n_of_row)
    at = np.arange(len(rows)) + np.repeat(begins - (np.cumsum(n_of_row) - n_of_row), n_of_row)
    cols = courses[at]
    found = scores[run[rows], cols]
    keep = np.isfinite(found) & ~np.isin(rows * m.n + cols, seen_rows * m.n + seen_cols)
    rows, cols, found = rows[keep], cols[keep], found[keep]
    order = np.lexsort((cols, -found, rows))
    rows, cols, found = rows[order], cols[order], found[order]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, np.arange(hi - lo))[rows] + 1
    top = ranks <= n
    return rows[top], cols[top], ranks[top], found[top]


def _runs(batch: pa.RecordBatch, name: str | None) -> np.ndarray:
    """Where runs of rows with one value of ``name`` start, and the number of rows; without a name each row is a run."""
    if name is None or batch.num_rows == 0:
        return np.arange(batch.num_rows + 1)
    codes = _column(batch, name).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(codes[1:] != codes[:-1]) + 1, [batch.num_rows]])


def _column(batch: pa.RecordBatch, name: str):
    return batch.column(batch.schema.get_field_index(name))


def _in_slices(side: CourseSide, users: DataFrame, part: Callable[[object], DataFrame]) -> DataFrame:
    """Union of ``part(broadcast slice)`` over the slices of a catalog beyond the broadcast bound.

    Each slice's result is checkpointed before its broadcast is released, so
    the driver and executors hold one slice at a time.
    """
    spark = users.sparkSession
    outs = []
    for c in range(side.n_chunks):
        bc = spark.sparkContext.broadcast(side.chunk(c))
        outs.append(part(bc).checkpoint())
        bc.destroy()
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def top_n_unseen(
    users: DataFrame,
    side: CourseSide,
    n: int,
    seen_col: str,
    keys: list[str],
    seen_shift: int = 0,
    as_list: bool = False,
    learner: str | None = None,
) -> DataFrame:
    """Best ``n`` courses per row not in ``seen_col`` (score desc, ties by course index).

    ``users`` carries ``keys``, ``uw``, ``uv`` and the seen list (course
    indexes, or tokens with ``seen_shift=1``).  Output: the keys plus
    ``rank``, ``course_id``, ``score`` rows, or one ``top_courses`` list per row.
    A catalog beyond the broadcast bound is ranked slice by slice; the best
    ``n`` of each slice are merged per row (at most ``n`` per slice), which is
    exact because every course lies in exactly one slice.

    Where a learner has many rows, ``learner`` names the column that tells learners apart: the learner's courses
    are then scored once for all neighbouring rows.
    """
    key_fields = [users.schema[k] for k in keys]
    row_fields = [
        T.StructField("rank", T.IntegerType()),
        T.StructField("course_index", T.LongType()),
        T.StructField("course_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
    if as_list and side.n_chunks == 1:
        out_schema = T.StructType(key_fields + [T.StructField("top_courses", T.ArrayType(T.StringType()))])
    else:
        out_schema = T.StructType(key_fields + row_fields)
    emit_lists = as_list and side.n_chunks == 1

    def scorer(bc):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mat: ItemMatrix = bc.value
            for batch in batches:
                values, offsets = _list_column(batch, seen_col)
                key_cols = {k: _column(batch, k) for k in keys}
                runs = _runs(batch, learner)
                for a, b in _blocks(len(runs) - 1, mat.n):
                    lo, hi = int(runs[a]), int(runs[b])
                    if learner is None:
                        scores = _user_scores(batch, mat, lo, hi)
                        scores[_seen_mask(values, offsets, lo, hi, mat, seen_shift)] = -np.inf
                        take_rows, take_items, ranks = _best_in_block(scores, n)
                        best = scores[take_rows, take_items]
                    else:
                        take_rows, take_items, ranks, best = _best_of_runs(batch, mat, values, offsets, runs[a:b + 1], n, seen_shift)
                    if emit_lists:
                        counts = np.bincount(take_rows, minlength=hi - lo)
                        list_offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                        names = pa.array(mat.ids[take_items].tolist(), type=pa.string())
                        cols = {k: v.slice(lo, hi - lo) for k, v in key_cols.items()}
                        cols["top_courses"] = pa.ListArray.from_arrays(pa.array(list_offsets), names)
                    else:
                        cols = {k: v.take(pa.array(take_rows + lo)) for k, v in key_cols.items()}
                        cols["rank"] = pa.array(ranks, type=pa.int32())
                        cols["course_index"] = pa.array(take_items + mat.offset, type=pa.int64())
                        cols["course_id"] = pa.array(mat.ids[take_items].tolist(), type=pa.string())
                        cols["score"] = pa.array(best, type=pa.float64())
                    yield pa.RecordBatch.from_pydict(cols)

        return users.mapInArrow(run, out_schema)

    if side.n_chunks == 1:
        out = scorer(side.broadcast())
        return out if emit_lists else out.drop("course_index")
    best = _in_slices(side, users, scorer)
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("course_index"))
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    if not as_list:
        return ranked.select(*keys, "rank", "course_id", "score")
    listed = ranked.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("rank", "course_id"))).alias("_l"))
    # Every input row gets a list, empty when it has no candidate (as in a single pass).
    lists = users.select(*keys).join(listed, keys, "left")
    return lists.select(
        *keys, F.coalesce(F.transform("_l", lambda x: x["course_id"]), F.array().cast("array<string>")).alias("top_courses")
    )


def full_rank(users: DataFrame, side: CourseSide, keys: list[str]) -> DataFrame:
    """Rank of each row's target course among all courses outside ``seen`` (target included).

    ``users`` carries ``keys`` (unique per row), ``uw``, ``uv``, ``seen``
    (course indexes, target included) and ``target`` (a course index).
    rank = 1 + candidates scoring higher + candidates scoring equal with a
    smaller index.  Beyond the broadcast bound the
    target scores are taken from the target's slice first, then every slice
    counts its higher and tied candidates and the counts are summed per row.
    """
    key_fields = [users.schema[k] for k in keys]
    out_schema = T.StructType(
        key_fields
        + [
            T.StructField("score", T.DoubleType()),
            T.StructField("rank", T.LongType()),
            T.StructField("n_candidates", T.LongType()),
        ]
    )
    target_schema = T.StructType(key_fields + [T.StructField("_st", T.DoubleType())])

    def ranker(df: DataFrame, bc, mode: str) -> DataFrame:
        """``mode``: 'rank' (target score from the slice, or ``_st`` when given) or 'target'."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mat: ItemMatrix = bc.value
            cols_of = np.arange(mat.n)
            for batch in batches:
                values, offsets = _list_column(batch, "seen")
                target = np.asarray(_column(batch, "target"), dtype=np.int64)
                given = np.asarray(_column(batch, "_st"), dtype=np.float64) if "_st" in batch.schema.names else None
                key_cols = {k: _column(batch, k) for k in keys}
                for lo, hi in _blocks(batch.num_rows, mat.n):
                    scores = _user_scores(batch, mat, lo, hi)
                    cand = ~_seen_mask(values, offsets, lo, hi, mat)
                    t = target[lo:hi] - mat.offset
                    here = (t >= 0) & (t < mat.n)
                    r = np.arange(hi - lo)
                    cand[r[here], t[here]] = True
                    if mode == "target":
                        idx = pa.array(r[here] + lo)
                        cols = {k: v.take(idx) for k, v in key_cols.items()}
                        cols["_st"] = pa.array(scores[r[here], t[here]], type=pa.float64())
                    else:
                        st = given[lo:hi] if given is not None else scores[r, t]
                        other = cols_of[None, :] != t[:, None]
                        higher = ((scores > st[:, None]) & cand & other).sum(axis=1)
                        ties = ((scores == st[:, None]) & cand & (cols_of[None, :] < t[:, None])).sum(axis=1)
                        idx = pa.array(r + lo)
                        cols = {k: v.take(idx) for k, v in key_cols.items()}
                        cols["score"] = pa.array(st)
                        cols["rank"] = pa.array((1 + higher + ties).astype(np.int64))
                        cols["n_candidates"] = pa.array(cand.sum(axis=1).astype(np.int64))
                    yield pa.RecordBatch.from_pydict(cols)

        return df.mapInArrow(run, target_schema if mode == "target" else out_schema)

    if side.n_chunks == 1:
        return ranker(users, side.broadcast(), "rank")
    users = users.checkpoint()
    targets = _in_slices(side, users, lambda bc: ranker(users, bc, "target"))
    with_target = users.join(targets, keys, "inner").checkpoint()
    parts = _in_slices(side, with_target, lambda bc: ranker(with_target, bc, "rank"))
    summed_parts = parts.groupBy(*keys).agg(
        F.first("score").alias("score"),
        (F.sum(F.col("rank") - 1) + 1).cast("bigint").alias("rank"),
        F.sum("n_candidates").cast("bigint").alias("n_candidates"),
    )
    return summed_parts.select(*keys, "score", "rank", "n_candidates")


def pooled_classification(users: DataFrame, side: CourseSide, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """ROC AUC and mean log loss over all candidates of all rows, the targets being the positive ones.

    ``users`` is as in :func:`full_rank`, keyed by ``user_index``.  A pair of a positive and a negative
    candidate counts 1 when the positive scores higher and one half when both are equal.  The targets'
    scores are sorted and sent to the tasks, at most ``max_bytes`` at a time; a task looks its candidates'
    scores up there and hands on sums only.  Without negatives or positives the AUC is 0.
    """
    spark = users.sparkSession
    users = users.checkpoint()
    positives = full_rank(users, side, ["user_index"]).select("user_index", "score").checkpoint()
    n_positive = positives.count()
    slices = max(1, -(-8 * n_positive // max_bytes))

    def sums(bc, first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mat, positive = bc.value
            for batch in batches:
                values, offsets = _list_column(batch, "seen")
                target = np.asarray(_column(batch, "target"), dtype=np.int64)
                for lo, hi in _blocks(batch.num_rows, mat.n):
                    scores = _user_scores(batch, mat, lo, hi)
                    negative = ~_seen_mask(values, offsets, lo, hi, mat)
                    t, r = target[lo:hi] - mat.offset, np.arange(hi - lo)
                    here = (t >= 0) & (t < mat.n)
                    own = scores[r[here], t[here]]
                    negative[r[here], t[here]] = False
                    x = scores[negative]
                    halves = 2 * len(positive) * len(x) - int(np.searchsorted(positive, x, "left").sum() + np.searchsorted(positive, x, "right").sum())
                    signed = np.concatenate([own, -x]) if first else np.zeros(0)
                    p = np.clip(1 / (1 + np.exp(-np.clip(signed, -700, 700))), 1e-15, 1 - 1e-15)
                    yield pa.RecordBatch.from_pydict({"halves": [halves], "loss": [float(-np.log(p).sum())], "n": [len(signed)]})

        return run

    halves, loss, n = 0, 0.0, 0
    for c in range(side.n_chunks):
        courses = side.chunk(c)
        for s in range(slices):
            part = positives.where(F.pmod("user_index", F.lit(slices)) == s).select("score").toPandas()["score"]
            bc = spark.sparkContext.broadcast((courses, np.sort(part.to_numpy(float))))
            got = users.mapInArrow(sums(bc, s == 0), "halves bigint, loss double, n bigint").agg(
                F.sum(F.col("halves").cast("decimal(20,0)")), F.sum("loss"), F.sum("n")).first()
            bc.destroy()
            halves, loss, n = halves + int(got[0] or 0), loss + (got[1] or 0.0), n + (got[2] or 0)
    pairs = 2 * n_positive * (n - n_positive)
    row = (float(halves / pairs) if pairs else 0.0, loss / n if n else 0.0, n, n_positive)
    return spark.createDataFrame([row], "auc double, log_loss double, n_rows bigint, n_positive bigint")
