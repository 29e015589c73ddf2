"""The corpus pipeline keeps the columns of documents and ends in gapless sequences."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def _check_packed(packed) -> None:
    ordered = packed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()


def test_pipeline_runs_over_all_documents(spark, tiny_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    packed = corpus_pipeline.run(spark, tiny_dir).toPandas()
    assert 0.6 * docs.count() < packed.doc_id.nunique() <= docs.count()
    _check_packed(packed)


def test_stages_keep_odd_rows_and_columns_of_any_name(spark, tmp_path):
    """Rows made up for the test: nulls, empty and repeated texts, and columns named like those that stages add."""
    names = ["rate", "size", "score", "predicted", "n_lines", "n_dropped", "target", "source_size", "copies", "row_hash", "copy", "node", "site", "line"]
    texts = [None, "", " ", "one", "one", *(f"text number {i} with words {i * 7} and {i * 13}" for i in range(20))]
    rows = [(i, t, None if i % 3 == 0 else "web", 1) for i, t in enumerate([*texts, texts[9]])] + [(None, None, None, None), (9, texts[9], "web", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint")
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))) for c in names})
    spark.createDataFrame([(5, 0, 1), (6, 1, 0)], "doc_id bigint, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for given in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, given, str(tmp_path))
            assert kept.columns == docs.columns, name
            found = kept.collect()
            assert bool(found) == bool(given.take(1)), name
            for row in found:
                assert all(row[c] == f"{c} {'-' if row['doc_id'] is None else row['doc_id']}" for c in names), name
    if os.environ.get("TOKENIZER_DIR"):
        _check_packed(corpus_pipeline.pack(spark, docs, "").toPandas())
        assert corpus_pipeline.pack(spark, docs.limit(0), "").count() == 0
