"""Mixing, packing, line removal and toxicity on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrolflow.llm import line_dedup, packing, source_mix, toxicity


def test_mix_is_the_same_for_any_number_of_partitions(spark):
    rng = random.Random(2)
    rows = [(i, f"s{i % 4}", rng.randint(1, 30)) for i in range(3000)]
    taken = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "8", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint").withColumn("row_hash", F.xxhash64("doc_id"))
            taken.append({r["doc_id"]: r["copies"] for r in source_mix.mix_sources(docs).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert taken[0] == taken[1] == taken[2]


def _best_fit(pieces: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for piece in sorted(pieces, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= piece]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= piece
        else:
            rooms.append(capacity - piece)
    return len(rooms)


def test_plans_are_never_worse_than_best_fit():
    rng = random.Random(3)
    for _ in range(60):
        capacity = rng.choice([20, 50, 100])
        pieces = [rng.randint(1, capacity) for _ in range(rng.randint(1, 80))]
        plan = packing.plan_sequences(dict(Counter(pieces)), capacity)
        used = Counter()
        for times, filling in plan:
            assert sum(k * n for k, n in filling.items()) <= capacity
            used.update({k: times * n for k, n in filling.items()})
        assert used == Counter(pieces)
        assert sum(times for times, _ in plan) <= _best_fit(pieces, capacity)


def test_long_menus_go_and_near_copies_stay(spark):
    menu = [f"menu entry {i}" for i in range(120)]
    own = ["a short text of page number"]
    pages = [(i, "menus", "\n".join([*menu, f"{own[0]} {i}"])) for i in range(40)]
    story = [f"line {i} of one long story" for i in range(30)]
    copies = [(100 + i, "stories", "\n".join([*story[:i], f"edited {i}", *story[i + 1 :]])) for i in range(10)]
    others = [(200 + i, "stories", f"other text {i}\nand more of it {i}") for i in range(90)]
    kept = {r["doc_id"]: r["text"] for r in line_dedup.drop_site_lines(spark.createDataFrame([*pages, *copies, *others], "doc_id int, source string, text string")).collect()}
    assert all(kept[i] == f"{own[0]} {i}" for i in range(40))
    assert all(kept[i] == text for i, _, text in [*copies, *others])


@pytest.mark.parametrize(("text", "word"), [
    ("$tupid", "stupid"), ("you !diot!", "idiot"), ("($tup1d)", "stupid"), ("idio+", "idiot"), ("stuuupid", "stupid"),
    ("a m o r o n", "moron"), ("m  o  r  o  n", "moron"), ("m.o.r.o.n", "moron"),
])
def test_disguised_words_are_restored(text, word):
    letters = np.full((toxicity.LETTERS, toxicity.LETTERS), -6.0, np.float32)
    for plain in ("stupid", "idiot", "moron"):
        path = [0, *map(ord, plain), 0]
        letters[path[:-1], path[1:]] = -1
    assert word in toxicity.plain_words(text, letters, {})
