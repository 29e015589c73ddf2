"""The corpus operators applied to whole tables of a folder, each a job of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolflow.llm import fingerprints, line_dedup, near_dedup, ngram_join, packing, quality, repeated_bytes, source_mix, top_k, toxicity, url_filters
from enrolflow.llm.common import cut, read_table

#: Host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path, the longest rule that covers it and the verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_filters.judge_urls(pages, url_filters.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives the sources weights 5, 2, 1 in turn."""
    docs = read_table(spark, data_dir, "documents")
    sized = cut(docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("row_hash")))
    return source_mix.mix_sources(sized).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def drop_repeated_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats across its pages."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_site_lines(docs)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces in training sequences of at most 1024 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit(docs, read_table(spark, data_dir, "labels")))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike neighbours are."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best inner products of every 50th vector among all others."""
    return top_k.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "class_id")


def drop_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without 100-byte strings that the corpus has shown before."""
    docs = read_table(spark, data_dir, "documents")
    return repeated_bytes.drop_repeated_bytes(docs).drop("kept")


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by sharing at least 85% of their runs of four words."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents"))
