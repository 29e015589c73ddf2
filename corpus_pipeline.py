"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, written out and read again, and returns
documents with the same columns; the last returns the packed pieces. A stage can thus be rerun alone.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolflow.llm import line_dedup, near_dedup, packing, source_mix, toxicity
from enrolflow.llm.common import cut, read_table
from enrolflow.session import fresh_path


#: Columns that stages read. All others pass through under names that no operator uses.
READ = ("doc_id", "text", "source")


def _shielded(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage(docs)`` with the columns of ``docs``, whatever columns the stage adds or replaces on its way."""
    shields = {c: f"__passed_{i}" for i, c in enumerate(docs.columns) if c not in READ}
    kept = stage(docs.withColumnsRenamed(shields))
    return kept.select([F.col(shields.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject. Null and empty texts are never rejected."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return _shielded(docs, lambda d: toxicity.score_toxicity(d, model).where("predicted = 0"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats, ``n_chars`` counted anew. Null texts stay null."""
    cleaned = _shielded(docs, line_dedup.drop_site_lines)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates. All texts without words are one class, null ones included."""
    return _shielded(docs, near_dedup.drop_near_duplicates)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them. Documents without words are taken once."""

    def taken(plain: DataFrame) -> DataFrame:
        sized = cut(plain.withColumns({"size": source_mix.word_count(F.col("text")), "row_hash": F.xxhash64("doc_id", "text")}))
        return source_mix.mix_sources(sized).withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))

    return _shielded(docs, taken)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens. A null or empty text is one end token."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is a Parquet table in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
