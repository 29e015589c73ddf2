"""Full-catalog scoring: top-n and full ranks agree with brute force, in one slice or many."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from enrolflow.operators import fm
from enrolflow.plans import live

# Made-up model for the test: a bias row, five courses (C_3 has no weight row,
# C_1 and C_4 share their weights so they tie) and three learners (U_3 has none).
WEIGHTS = [
    ("bias", 0.5, [0.0, 0.0]),
    ("course:C_0", 0.1, [1.0, 0.0]),
    ("course:C_1", 0.3, [0.0, 1.0]),
    ("course:C_2", -0.2, [1.0, 1.0]),
    ("course:C_4", 0.3, [0.0, 1.0]),
    ("user:U_1", 0.2, [1.0, -1.0]),
    ("user:U_2", 0.0, [0.5, 2.0]),
]
COURSES = ["C_0", "C_1", "C_2", "C_3", "C_4"]
# (user, seen course indexes, target course index); U_4 has seen everything.
USERS = [("U_1", [0], 2), ("U_2", [2, 3], 1), ("U_3", None, 3), ("U_4", [0, 1, 2, 3, 4], 4)]


@pytest.fixture(scope="module")
def model(spark):
    weights = spark.createDataFrame(WEIGHTS, "feature string, weight double, factors array<float>")
    dictionary = spark.createDataFrame(list(zip(COURSES, range(len(COURSES)))), "org_id string, remap_id bigint")
    users = spark.createDataFrame(USERS, "user_id string, seen array<bigint>, target bigint")
    return weights, dictionary, fm.with_user_weights(users, weights)


def brute_scores() -> dict[tuple[str, int], float]:
    w = {f: (b, v) for f, b, v in WEIGHTS}
    out = {}
    for (u, _, _), (i, c) in itertools.product(USERS, enumerate(COURSES)):
        bu, vu = w.get(f"user:{u}", (0.0, [0.0, 0.0]))
        bc, vc = w.get(f"course:{c}", (0.0, [0.0, 0.0]))
        out[(u, i)] = 0.5 + bu + bc + sum(a * b for a, b in zip(vu, vc))
    return out


def brute_top(n: int) -> set[tuple]:
    s = brute_scores()
    rows = set()
    for u, seen, _ in USERS:
        cands = [i for i in range(len(COURSES)) if i not in (seen or [])]
        best = sorted(cands, key=lambda i: (-s[(u, i)], i))[:n]
        rows |= {(u, r + 1, COURSES[i], round(s[(u, i)], 9)) for r, i in enumerate(best)}
    return rows


@pytest.mark.parametrize("max_bytes", [fm.MAX_BROADCAST_BYTES, 1])
def test_top_n_matches_brute_force(spark, model, max_bytes):
    weights, dictionary, users = model
    side = fm.item_matrix(dictionary, weights, max_bytes=max_bytes)
    assert side.n_chunks == (1 if max_bytes > 1 else len(COURSES))
    got = {
        (r.user_id, r.rank, r.course_id, round(r.score, 9))
        for r in fm.top_n_unseen(users, side, 3, "seen", ["user_id"]).collect()
    }
    assert got == brute_top(3)
    lists = {r.user_id: r.top_courses for r in fm.top_n_unseen(users, side, 3, "seen", ["user_id"], as_list=True).collect()}
    want = {}
    for u, _, c, _ in sorted(brute_top(3), key=lambda x: (x[0], x[1])):
        want.setdefault(u, []).append(c)
    assert {u: v for u, v in lists.items() if v} == want
    assert set(lists) == {u for u, _, _ in USERS} and lists["U_4"] == []


@pytest.mark.parametrize("max_bytes", [fm.MAX_BROADCAST_BYTES, 1])
def test_top_n_of_a_learners_rows_scores_courses_once(spark, model, max_bytes, monkeypatch):
    weights, dictionary, _ = model
    side = fm.item_matrix(dictionary, weights, max_bytes=max_bytes)
    # Made-up histories, not all of them growing: rows of one learner may have seen different courses.
    seen = {("U_1", 1): [], ("U_1", 2): [2], ("U_1", 3): [0, 2], ("U_1", 4): [1], ("U_2", 5): list(range(len(COURSES))), ("U_2", 6): [0, 99], ("U_3", 7): None}
    events = spark.createDataFrame([(u, e, s) for (u, e), s in seen.items()], "user_id string, event int, seen array<bigint>")
    rows = fm.with_user_weights(events, weights).coalesce(1).sortWithinPartitions("user_id")
    scored, score = [], fm._user_scores
    with monkeypatch.context() as patch:
        patch.setattr(fm, "_user_scores", lambda batch, m, lo, hi: scored.append(hi - lo) or score(batch, m, lo, hi))
        batch = rows.toArrow().combine_chunks().to_batches()[0]
        values, offsets = fm._list_column(batch, "seen")
        fm._best_of_runs(batch, side.chunk(0), values, offsets, fm._runs(batch, "user_id"), 3, 0)
    assert sum(scored) == 3
    got = {(r.user_id, r.event): r.top_courses for r in fm.top_n_unseen(rows, side, 3, "seen", ["user_id", "event"], as_list=True, learner="user_id").collect()}
    scores = {(u, i): 0.0 for u in ("U_1", "U_2", "U_3") for i in range(len(COURSES))} | brute_scores()
    assert got == {
        (u, e): [COURSES[i] for i in sorted(set(range(len(COURSES))) - set(s or []), key=lambda i: (-scores[(u, i)], i))[:3]]
        for (u, e), s in seen.items()
    }


@pytest.mark.parametrize("n", [1, 3, 50])
def test_rows_of_a_learner_get_the_lists_that_each_would_get_alone(n):
    # Made-up learners and histories with repeated and unknown courses, and few distinct scores, so many tie.
    rng = np.random.default_rng(7)
    distinct, row = np.unique(rng.integers(0, 2, (40, 3)).astype(float), axis=0, return_inverse=True)
    m = fm.ItemMatrix(np.arange(40).astype(str), row.reshape(-1), distinct[:, 0], distinct[:, 1:], bias=0.5)
    learners = np.repeat(np.arange(30), rng.integers(1, 9, 30))
    vectors = rng.integers(-1, 2, (30, 2)).astype(float)
    seen = [rng.integers(-1, 45, rng.integers(0, 60)).tolist() for _ in learners]
    batch = pa.RecordBatch.from_pydict({
        "user_id": [f"U_{i}" for i in learners], "seen": pa.array(seen, pa.list_(pa.int64())),
        "uw": learners.astype(float), "uv": vectors[learners].tolist()})
    values, offsets = fm._list_column(batch, "seen")
    got = fm._best_of_runs(batch, m, values, offsets, fm._runs(batch, "user_id"), n, 1)
    scores = fm._user_scores(batch, m, 0, len(seen))
    scores[fm._seen_mask(values, offsets, 0, len(seen), m, 1)] = -np.inf
    want = fm._best_in_block(scores, n)
    assert [x.tolist() for x in got] == [x.tolist() for x in (*want, scores[want[:2]])]


def test_events_are_read_once_for_their_lists(spark, model):
    weights, dictionary, _ = model
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up views; U_3 has no weight row.
    views = spark.createDataFrame([(1, "U_1", [1]), (2, "U_1", [1, 3]), (3, "U_3", [2])], "line_id bigint, user_id string, history array<bigint>")
    side = fm.item_matrix(dictionary, weights)
    got = live.recommend_for_events(views.mapInArrow(counted, views.schema), side, weights, 2).collect()
    assert read.value == 3
    assert {r.line_id: r.top2_courses for r in got} == {1: ["C_3", "C_2"], 2: ["C_3", "C_1"], 3: ["C_4", "C_0"]}


def brute_ranks() -> dict[str, tuple]:
    s = brute_scores()
    out = {}
    for u, seen, t in USERS:
        cands = {i for i in range(len(COURSES)) if i not in (seen or [])} | {t}
        higher = sum(1 for i in cands if s[(u, i)] > s[(u, t)])
        ties = sum(1 for i in cands if s[(u, i)] == s[(u, t)] and i < t)
        out[u] = (round(s[(u, t)], 9), 1 + higher + ties, len(cands))
    return out


@pytest.mark.parametrize("max_bytes", [fm.MAX_BROADCAST_BYTES, 1, 200])
def test_full_rank_matches_brute_force(spark, model, max_bytes):
    weights, dictionary, users = model
    side = fm.item_matrix(dictionary, weights, max_bytes=max_bytes)
    ranked = fm.full_rank(users, side, ["user_id", "target"]).collect()
    got = {r.user_id: (round(r.score, 9), r.rank, r.n_candidates) for r in ranked}
    assert got == brute_ranks()


@pytest.mark.parametrize("max_bytes", [fm.MAX_BROADCAST_BYTES, 16])
def test_pooled_classification_matches_brute_force(spark, model, max_bytes):
    weights, dictionary, users = model
    users = users.withColumn("user_index", F.substring("user_id", 3, 9).cast("bigint"))
    got = fm.pooled_classification(users, fm.item_matrix(dictionary, weights, max_bytes=max_bytes), max_bytes).first()
    s = brute_scores()
    positive = [s[(u, t)] for u, _, t in USERS]
    negative = [s[(u, i)] for u, seen, t in USERS for i in range(len(COURSES)) if i != t and i not in (seen or [])]
    wins = sum(1.0 if a > b + 1e-9 else 0.5 if abs(a - b) < 1e-9 else 0.0 for a in positive for b in negative)
    loss = sum(math.log(1 + math.exp(-a)) for a in positive) + sum(math.log(1 + math.exp(b)) for b in negative)
    assert got["auc"] == pytest.approx(wins / len(positive) / len(negative))
    assert got["log_loss"] == pytest.approx(loss / (len(positive) + len(negative)))
    assert (got["n_rows"], got["n_positive"]) == (len(positive) + len(negative), len(positive))
