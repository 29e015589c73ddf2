"""The n-gram join, spelling variants and hard negatives against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrolflow.llm import ngram_join
from enrolflow.llm.count_tree import pack_point, similar_points, unpack_points
from enrolflow.llm.hard_negatives import hard_negatives
from enrolflow.llm.ngram_join import similar_documents
from enrolflow.llm.spelling import spelling_variants
from enrolflow.llm.strassen import multiply


def _runs(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def _components(rows: list[tuple]) -> list[tuple]:
    sets = [_runs(text) for _, text in rows]
    root = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            root = [root[i] if r == root[j] else r for r in root]
    least = {r: min((rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None), default=None) for r in set(root)}
    return sorted(((i, len(s), least[r]) for (i, _), s, r in zip(rows, sets, root, strict=True)), key=str)


@pytest.mark.parametrize("tree_sets", [ngram_join.TREE_SETS, 4])
def test_linked_documents_equal_brute_force(spark, monkeypatch, tree_sets):
    monkeypatch.setattr(ngram_join, "TREE_SETS", tree_sets)
    rng = random.Random(5)
    shared = " ".join(f"shared{i}" for i in range(50))
    texts = [None, "", " \n\t", "one", "ONE", "one two", "É a b c d", "é a b c d", "a\x1cb c d e", "word " * 300]
    for n in (8, 30, 60, 150):
        for _ in range(6):
            base = [f"w{rng.randint(0, 400)}" for _ in range(n)]
            texts.append(" ".join(base))
            for edits in (1, 1, 2, 4):  # copies on both sides of the threshold
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(n)] = "edited"
                texts.append(" ".join(copy).title() if edits == 2 else " ".join(copy))
            texts.append(f"{shared} {' '.join(base)}")
    rows = [*enumerate(texts), (3, texts[30]), (None, texts[31])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, size string").repartition(3)
    got = sorted((tuple(r) for r in similar_documents(docs).collect()), key=str)
    assert got == _components(rows)


def test_points_never_hide_a_link():
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 900, (200, 8))
    counts[100:] = np.maximum(0, counts[:100] + rng.integers(-40, 40, (100, 8)))
    points, sizes = unpack_points([pack_point(c) for c in counts], 8), counts.sum(1)
    assert (points >= counts).all()
    trees = rng.integers(0, 3, 200)
    first, second = similar_points(trees, np.arange(200), sizes, points, 85)
    found = {(min(a, b), max(a, b)) for a, b in zip(first.tolist(), second.tolist(), strict=True)}
    may = {(a, b) for a, b in combinations(range(200), 2) if trees[a] == trees[b] and 185 * np.minimum(points[a], points[b]).sum() >= 85 * (sizes[a] + sizes[b])}
    assert found == may and len(may) > 20


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert hard_negatives(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int"), F.lit(True)).collect() == []


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spellings_equal_brute_force(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("abéÀe") for _ in range(rng.randint(4, 8))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, weights=[1 + i % 40 for i in range(900)], k=400)) + ", Zebra1zebra" for _ in range(20)]
    rows = [*texts, None, "", "zebra zebrA x", "a" * 5000]
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in rows]
    n = {w: c for w, c in Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t)).items() if len(w) >= 5 and c >= 3}
    near = defaultdict(list)
    for a, b in combinations(n, 2):
        if _one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(x, key=lambda v: (-n[v], v)) for w, x in near.items()}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    got = spelling_variants(spark.createDataFrame([(t, 1) for t in rows], "text string, n int"))
    assert {tuple(r) for r in got.collect()} == {(w, form.get(w), root(w), c, len(near[w]), n.get(form.get(w))) for w, c in n.items()}
    assert len(form) > 20


def test_strassen_products_are_exact():
    rng = np.random.default_rng(1)
    for rows, inner, columns in ((1, 1, 1), (33, 65, 71), (130, 64, 99)):
        a, b = rng.integers(-(2**25), 2**25, (rows, inner)), rng.integers(-(2**25), 2**25, (inner, columns))
        assert (multiply(a, b) == a @ b).all()
        assert (multiply(a.astype(object) * 2**60, b.astype(object)) == (a.astype(object) @ b.astype(object)) * 2**60).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    from enrolflow.llm import hard_negatives as module

    monkeypatch.setattr(module, "TILE_ROWS", 60)
    monkeypatch.setattr(module, "BUNDLE_ROWS", 20)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.5, 1.0]) for _ in range(6)], rng.choice([0, 0, 0, 1, 2])) for i in range(300)]
    odd = [(400, None, 1), (401, [1.0, None], 1), (402, [float("nan")], 1), (403, [1.0] * 6, None), (None, [1.0] * 6, 1), rows[5], (404, [1.0] * 3, 7)]
    vectors = {i: ([int(256 * x // 1) for x in v], y) for i, v, y in [*rows, odd[-1]]}
    score = {(a, b): sum(x * y for x, y in zip(vectors[a][0], vectors[b][0], strict=False)) for a in vectors if a % 10 == 0 for b in vectors}
    want = set()
    for anchor in (a for a in vectors if a % 10 == 0):
        order = sorted(vectors, key=lambda b: (-score[anchor, b], b))
        for positive in [b for b in order if b != anchor and vectors[b][1] == vectors[anchor][1]][:5]:
            s = score[anchor, positive]
            fits = [b for b in order if vectors[b][1] != vectors[anchor][1] and 50 * s <= 100 * score[anchor, b] <= 95 * s]
            want |= {(anchor, positive, k, b, s, score[anchor, b]) for k, b in enumerate(fits[:3], 1)}
    table = spark.createDataFrame([(*r, "x") for r in [*rows, *odd]], "vec_id bigint, embedding array<float>, label int, score string")
    got = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 100


def test_scores_beyond_64_bits_are_held(spark):
    rows = [(0, [1e30], 1), (1, [1e30], 1), (2, [0.9e30], 2)]
    got = hard_negatives(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), F.col("vec_id") == 0)
    assert got.collect() == []  # both scores are the greatest long, so none lies in the window


def test_bundles_meet_tiles_in_as_many_tasks_as_the_session_shuffles_to(spark, monkeypatch):
    from enrolflow.llm import hard_negatives as module

    monkeypatch.setattr(module, "TILE_ROWS", 10)
    searches, search = [], module._search
    monkeypatch.setattr(module, "_search", lambda *a: searches.append(search(*a)) or searches[-1])
    rows = [(i, [float(i % 7), 1.0], i % 2) for i in range(400)]
    hard_negatives(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"), F.col("vec_id") % 10 == 0)
    assert [s.rdd.getNumPartitions() for s in searches] == [int(spark.conf.get("spark.sql.shuffle.partitions"))] * 2
