"""The record log, prepared files, equal bins and word discovery. All rows are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from enrolflow.operators.profile import equal_width_histogram
from enrolflow.operators.segmentation import split_texts
from enrolflow.plans import preparation
from enrolflow.streaming.events import parse_events, read_lines
from enrolflow.streaming.records import append_records, relay_records

RECORD = "topic string, key binary, value binary"


def test_relay_goes_on_where_it_stopped(spark, tmp_path):
    log, target = str(tmp_path / "log"), str(tmp_path / "relay")
    good = [("t", f"U_{i % 7}".encode(), f"C_{i % 3}".encode()) for i in range(40)] + [("t", b" ", b" C_1")]
    bad = [("t", None, b"C_1"), ("t", b"", b"C_1"), ("t", b"U_1", None), ("t", b"U_1", b"")]
    want = []
    for portion in (good[:25], good[25:], []):
        append_records(spark.createDataFrame([*portion, *bad], RECORD), log, partitions=3)
        want += [(k.decode(), v.decode()) for _, k, v in portion]
        kept, dropped = relay_records(spark, log, target, max_files_per_trigger=2)
        assert sorted(map(tuple, kept.collect())) == sorted(want)
    assert dropped.count() == 3 * len(bad)
    stored = spark.read.parquet(log)
    assert stored.select("offset").distinct().count() == stored.count()
    assert stored.groupBy("key").agg(F.count_distinct("partition").alias("n")).where("length(key) > 0 and n > 1").count() == 0
    query = parse_events(read_lines(spark, f"{target}/lines")).writeStream.format("memory").queryName("relayed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted((r["user_id"], r["course_id"]) for r in spark.table("relayed").collect()) == sorted(p for p in want if p[0].strip())


def test_prepared_files_hold_all_splits(spark, tiny_dir):
    splits = {r["user_index"]: r for r in preparation.split_sequences(spark, tiny_dir).collect()}
    learners = {r["user_index"]: r for r in preparation.users_with_gender(spark, tiny_dir).collect()}
    got = preparation.load_prepared_files(spark, tiny_dir).collect()
    assert len(got) == len(splits)
    for r in got:
        split, learner = splits[r["user_index"]], learners[r["user_index"]]
        assert (r["train"], r["val_label"], r["test_label"]) == (split["train"], split["val_label"], split["test_label"])
        assert (r["user_id"], r["gender"]) == (learner["user_id"], learner["gender"])


def test_equal_bins(spark):
    def bins(values, n):
        return [tuple(r) for r in equal_width_histogram(spark.createDataFrame([(v,) for v in values], "n bigint"), "n", n).orderBy("bin").collect()]

    assert bins([0, 1, 2, 5, 10, None], 5) == [(1, 0.0, 2.0, 2), (2, 2.0, 4.0, 1), (3, 4.0, 6.0, 1), (4, 6.0, 8.0, 0), (5, 8.0, 10.0, 1)]
    assert bins([3, 3], 2) == [(1, 2.5, 3.0, 0), (2, 3.0, 3.5, 2)]
    assert bins([None], 2) == []


def test_planted_words_are_found(spark):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choice("的一是不了人我在有他这中大来上国") for _ in range(rng.randint(2, 4))) for _ in range(60)]
    texts = [[rng.choice(vocabulary) for _ in range(60)] for _ in range(60)]
    rows = [(str(i), "".join(t)) for i, t in enumerate(texts)] + [("none", None), ("empty", ""), ("new", "X")]
    got = dict(map(tuple, split_texts(spark.createDataFrame(rows, "course_id string, about string").repartition(5), "course_id", "about").collect()))
    assert all("".join(got[k]) == (t or "") for k, t in rows)

    def spans(words):
        ends = [0]
        for w in words:
            ends.append(ends[-1] + len(w))
        return set(zip(ends, ends[1:], strict=False))

    found = sum(len(spans(t) & spans(got[str(i)])) for i, t in enumerate(texts))
    assert found > 0.9 * 60 * 60
