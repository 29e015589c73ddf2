"""Model-ready training data: token histories, examples, negatives, candidates, batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolflow.operators import sampling, sequences
from enrolflow.plans.common import BATCH_TABLES, Dataset

NEGATIVE_SEED = 98765
EXAMPLE_SEED = 2024
CLOZE_SEED = 2025
SHUFFLE_SEED = 1601


def token_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course indexes shifted by one (0 pads); validation and test appended in product mode."""
    return Dataset(spark, data_dir).tokens


def interaction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, course) pairs of the train lists plus the held-out pairs."""
    return Dataset(spark, data_dir).pairs


def next_item_examples(spark: SparkSession, data_dir: str, length: int = 10, seed: int = EXAMPLE_SEED) -> DataFrame:
    """Input window, next-course targets and one unseen negative per real position."""
    ds = Dataset(spark, data_dir)
    return sequences.next_item_examples(ds.tokens, ds.n_courses, length=length, seed=seed)


def cloze_examples(spark: SparkSession, data_dir: str, max_len: int = 15, mask_prob: float = 0.15,
                   seed: int = CLOZE_SEED) -> DataFrame:
    """Masked-course examples over the training tokens."""
    ds = Dataset(spark, data_dir)
    return sequences.cloze_examples(ds.tokens, ds.n_courses, max_len=max_len, mask_prob=mask_prob, seed=seed)


def context_windows(spark: SparkSession, data_dir: str, length: int = 15) -> DataFrame:
    """Validation, test and recommendation input windows, left-padded to ``length``."""
    ds = Dataset(spark, data_dir)
    return sequences.context_windows(ds.tokens, ds.n_courses, length=length)


def negatives(ds: Dataset, n: int = 100, seed: int = NEGATIVE_SEED) -> DataFrame:
    """The seeded negatives of a data set, saved once per (size, seed) and reused."""
    cache = ds.__dict__.setdefault("_negatives", {})
    if (n, seed) not in cache:
        # The draws cost CPU per learner, not bytes: spread the (small) seen lists over all
        # shuffle partitions instead of the few a byte-sized coalescing would leave.
        parts = int(ds.spark.conf.get("spark.sql.shuffle.partitions"))
        seen = sampling.seen_items(ds.splits).repartition(parts, "user_index")
        drawn = sampling.sample_negatives(seen, ds.n_courses, n=n, seed=seed)
        cache[(n, seed)] = ds.materialize(drawn, f"negatives/n={n}/seed={seed}", BATCH_TABLES)
    return cache[(n, seed)]


def sample_negatives(spark: SparkSession, data_dir: str, n: int = 100, seed: int = NEGATIVE_SEED) -> DataFrame:
    """Per split learner, min(100, N - seen) distinct never-seen courses; saved by size and seed."""
    return negatives(Dataset(spark, data_dir), n, seed)


def eval_candidates(spark: SparkSession, data_dir: str, target: str = "test") -> DataFrame:
    """The held-out course (label 1) and the sampled negatives (label 0) per split learner."""
    ds = Dataset(spark, data_dir)
    return sampling.eval_candidates(ds.splits, negatives(ds), target)


def bpr_triples(spark: SparkSession, data_dir: str, seed: int = SHUFFLE_SEED, step: int = 0) -> DataFrame:
    """One (user, training course, unseen course) triple per learner for one step."""
    ds = Dataset(spark, data_dir)
    train = ds.pairs.where(F.col("split") == "train")
    return sampling.bpr_triples(train, ds.n_courses, seed=seed, step=step)


def epoch_batches(spark: SparkSession, data_dir: str, shards: int = 2, batch_size: int = 128,
                  seed: int = SHUFFLE_SEED, epoch: int = 0) -> DataFrame:
    """Split learners reshuffled into disjoint shards and fixed-size batches for one epoch."""
    ds = Dataset(spark, data_dir)
    return sampling.epoch_batches(ds.splits, shards=shards, batch_size=batch_size, seed=seed, epoch=epoch)


def unseen_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (learner, course) pair the learner has not taken: the full-ranking candidates."""
    ds = Dataset(spark, data_dir)
    return sampling.unseen_items(ds.sequences, ds.n_courses)


def one(df: DataFrame, expr, name: str) -> DataFrame:
    """A one-row, one-column aggregate."""
    return df.agg(expr.cast("bigint").alias(name))


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, courses, entities, relations, pruned triples, train pairs and test users."""
    ds = Dataset(spark, data_dir)
    parts = [
        one(ds.user_dictionary, F.coalesce(F.max("remap_id") + 1, F.lit(0)), "n_users"),
        one(ds.course_dictionary, F.coalesce(F.max("remap_id") + 1, F.lit(0)), "n_courses"),
        one(ds.entity_dictionary, F.coalesce(F.max("remap_id") + 1, F.lit(0)), "n_entities"),
        one(ds.relation_dictionary, F.count(F.lit(1)), "n_relations"),
        one(ds.pruned_kg(), F.count(F.lit(1)), "n_triples"),
        one(ds.pairs.where(F.col("split") == "train"), F.count(F.lit(1)), "n_train"),
        one(ds.splits, F.count(F.lit(1)), "n_test"),
    ]
    values = {}
    for part in parts:
        values.update(part.first().asDict())
    names = ["n_users", "n_courses", "n_entities", "n_relations", "n_triples", "n_train", "n_test"]
    return spark.createDataFrame(
        [tuple(int(values[n]) for n in names)], ", ".join(f"{n} bigint" for n in names)
    )
