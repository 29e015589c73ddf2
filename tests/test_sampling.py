"""Laws of the seeded samples: examples, negatives, candidates, triples, batches, features."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from enrolflow.plans import catalog, samples, serving
from enrolflow.plans.common import Dataset


@pytest.fixture(scope="module")
def ds(spark, small_dir):
    return Dataset(spark, small_dir)


def _tokens(ds):
    return {r["user_index"]: (list(r["train_tokens"]), list(r["full_tokens"])) for r in ds.tokens.collect()}


def _splits(ds):
    return {r["user_index"]: r for r in ds.splits.collect()}


def test_next_item_examples(spark, small_dir, ds):
    ex = samples.next_item_examples(spark, small_dir).collect()
    toks = _tokens(ds)
    n = ds.n_courses
    assert len(ex) == sum(1 for t, _ in toks.values() if len(t) >= 2)
    for r in ex:
        h = toks[r["user_index"]][0]
        seq, pos, neg = list(r["seq"]), list(r["pos"]), list(r["neg"])
        want_seq = ([0] * 10 + h[:-1])[-10:]
        want_pos = ([0] * 10 + h[1:])[-10:]
        assert seq == want_seq and pos == want_pos
        for p, q in zip(pos, neg):
            assert (p == 0) == (q == 0)
            if q:
                assert 1 <= q <= n and q not in h
    again = samples.next_item_examples(spark, small_dir).orderBy("user_index").collect()
    assert sorted(map(tuple, ex)) == sorted(map(tuple, again))


def test_example_window_by_hand(spark):
    from enrolflow.operators.sequences import next_item_examples

    h = spark.createDataFrame([(1, [5, 8, 2])], "user_index bigint, train_tokens array<bigint>")
    r = next_item_examples(h, 9, length=4).first()
    assert list(r["seq"]) == [0, 0, 5, 8] and list(r["pos"]) == [0, 0, 8, 2]


def test_cloze_examples(spark, small_dir, ds):
    ex = samples.cloze_examples(spark, small_dir).collect()
    toks = _tokens(ds)
    n = ds.n_courses
    selected = total = 0
    for r in ex:
        orig = ([0] * 15 + toks[r["user_index"]][0])[-15:]
        t, lab = list(r["tokens"]), list(r["labels"])
        assert len(t) == 15 and len(lab) == 15
        for o, x, y in zip(orig, t, lab):
            if y == 0:
                assert x == o
            else:
                assert y == o and (x == o or x == n + 1 or 1 <= x <= n)
                selected += 1
            total += o != 0
    assert 0.05 < selected / total < 0.3


def test_negatives_and_candidates(spark, small_dir, ds):
    negs = {r["user_index"]: r for r in samples.sample_negatives(spark, small_dir).collect()}
    splits = _splits(ds)
    n = ds.n_courses
    assert set(negs) == set(splits)
    for u, r in negs.items():
        s = splits[u]
        seen = set(s["train"]) | {s["val_label"], s["test_label"]}
        lst = list(r["negatives"])
        assert len(lst) == len(set(lst)) == r["n"] == min(100, n - len(seen))
        assert not seen & set(lst) and all(0 <= x < n for x in lst)
    cands = samples.eval_candidates(spark, small_dir).collect()
    by_user = Counter((c["user_index"], c["label"]) for c in cands)
    for u, r in negs.items():
        assert by_user[(u, 1)] == 1 and by_user[(u, 0)] == r["n"]
    assert len({(c["user_index"], c["course_index"]) for c in cands}) == len(cands)


def test_bpr_triples(spark, small_dir, ds):
    train = {}
    for r in ds.pairs.where(F.col("split") == "train").collect():
        train.setdefault(r["user_index"], set()).add(r["course_index"])
    rows = samples.bpr_triples(spark, small_dir).collect()
    assert {r["user_index"] for r in rows} == {u for u, s in train.items() if len(s) < ds.n_courses}
    for r in rows:
        assert r["pos"] in train[r["user_index"]]
        assert r["neg"] not in train[r["user_index"]] and 0 <= r["neg"] < ds.n_courses
    other = samples.bpr_triples(spark, small_dir, step=1).collect()
    assert sorted(map(tuple, rows)) != sorted(map(tuple, other))


def test_epoch_batches(spark, small_dir, ds):
    e0 = samples.epoch_batches(spark, small_dir, epoch=0).collect()
    e1 = samples.epoch_batches(spark, small_dir, epoch=1).collect()
    users = set(_splits(ds))
    assert sorted(r["user_index"] for r in e0) == sorted(users)
    slots = [(r["shard"], r["batch"], r["position"]) for r in e0]
    assert len(set(slots)) == len(slots)
    for shard in (0, 1):
        mine = sorted((r["batch"], r["position"]) for r in e0 if r["shard"] == shard)
        assert mine == [(i // 128, i % 128) for i in range(len(mine))]
    assert {r["user_index"]: (r["shard"], r["batch"], r["position"]) for r in e0} != {
        r["user_index"]: (r["shard"], r["batch"], r["position"]) for r in e1
    }


def test_pair_features(spark, small_dir, ds):
    rows = serving.pair_features(spark, small_dir)
    width = ds.n_users + 3
    cands = samples.eval_candidates(spark, small_dir).select("user_index", "course_index")
    assert rows.select("user_index", "course_index").distinct().count() == cands.count()
    users = serving.user_features(spark, small_dir)
    courses = serving.course_features(spark, small_dir)
    got_u = rows.where(F.col("feature") < width).join(users, ["user_index", "feature", "value"], "left_anti")
    got_c = rows.where(F.col("feature") >= width).withColumn("feature", F.col("feature") - width).join(
        courses, ["course_index", "feature", "value"], "left_anti"
    )
    assert got_u.count() == 0 and got_c.count() == 0
    per = rows.groupBy("user_index", "course_index").count()
    expect = cands.join(users.groupBy("user_index").count().withColumnRenamed("count", "nu"), "user_index").join(
        courses.groupBy("course_index").count().withColumnRenamed("count", "nc"), "course_index"
    )
    bad = per.join(expect, ["user_index", "course_index"]).where(F.col("count") != F.col("nu") + F.col("nc"))
    assert bad.count() == 0


def test_approximate_link_cardinality(spark, small_dir):
    exact = {r["link_table"]: r for r in catalog.link_cardinality(spark, small_dir).collect()}
    uc = Dataset(spark, small_dir).raw("user_course")
    exact["user_course"] = uc.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("user_id").alias("left_distinct"),
        F.count_distinct("course_id").alias("right_distinct"),
    ).first()
    approx = {r["link_table"]: r for r in catalog.link_cardinality_approx(spark, small_dir).collect()}
    assert set(exact) == set(approx) and len(approx) == 5
    for name, e in exact.items():
        a = approx[name]
        assert a["row_count"] == e["row_count"]
        for side in ("left_distinct", "right_distinct"):
            want, got = e[side], a[side]
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want)
