"""Keyed tables: the newest load wins, and only touched buckets are rewritten. All rows are made up."""

from __future__ import annotations

from enrolflow.sources.keyed import latest_by, read_keyed, read_manifest, superseded, upsert

SCHOOLS = "school_id string, name string, motto string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_newest_load_wins_and_other_keys_stay(spark, tmp_path):
    target = str(tmp_path / "schools")
    first = [("S_1", "Zoo", "z"), ("S_1", "Ape", "a"), ("S_2", "Bay", None), (None, "lost", "l")]
    assert _rows(upsert(spark, target, spark.createDataFrame(first, SCHOOLS), ["school_id"])) == [("S_1", "Zoo", "z"), ("S_2", "Bay", None)]
    renamed = spark.createDataFrame([("S_1", "Art", None), ("S_3", "New", "n")], SCHOOLS)
    for _ in range(2):  # the second time changes nothing
        assert _rows(upsert(spark, target, renamed, ["school_id"])) == [("S_1", "Art", None), ("S_3", "New", "n")]
        assert _rows(read_keyed(spark, target)) == [("S_1", "Art", None), ("S_2", "Bay", None), ("S_3", "New", "n")]


def test_one_row_rewrites_one_bucket(spark, tmp_path):
    target = str(tmp_path / "schools")
    rows = [(f"S_{i}", f"name {i}", None) for i in range(100)]
    upsert(spark, target, spark.createDataFrame(rows, SCHOOLS), ["school_id"], bucket_rows=10)
    before = read_manifest(spark, target)
    assert before.buckets == 10 and not superseded(spark, target)
    upsert(spark, target, spark.createDataFrame([("S_7", "changed", None)], SCHOOLS), ["school_id"])
    after = read_manifest(spark, target)
    changed = [b for b, folder in after.folders.items() if before.folders.get(b) != folder]
    assert len(changed) == 1 and superseded(spark, target) == [before.folders[changed[0]]]
    rows[7] = ("S_7", "changed", None)
    assert _rows(read_keyed(spark, target)) == sorted(rows)


def test_empty_load_and_rule_within_a_load(spark, tmp_path):
    target = str(tmp_path / "lists")
    schema = "user_id string, at int, list string"
    assert _rows(upsert(spark, target, spark.createDataFrame([], schema), ["user_id"], latest_by("at"))) == []
    assert read_keyed(spark, target) is None
    rows = spark.createDataFrame([("U_1", 1, "old"), ("U_1", 2, "new"), ("U_2", None, "x")], schema)
    assert _rows(upsert(spark, target, rows, ["user_id"], latest_by("at"))) == [("U_1", 2, "new"), ("U_2", None, "x")]
    assert _rows(upsert(spark, target, spark.createDataFrame([], schema), ["user_id"], latest_by("at"))) == []
    assert read_keyed(spark, target).count() == 2
