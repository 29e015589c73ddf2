"""Course knowledge graph: triples, pruning to a fixpoint, summaries, dictionaries."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolflow.operators.ids import dense_ids, encode
from enrolflow.operators.joins import keep_known

# Relation names of the course graph; the head of every triple is a course.
CONCEPT = "course.concept"
SCHOOL = "course.school"
TEACHER = "course.teacher"
FIELD = "course.field"
TOPIC = "course.topic"


def to_triples(links: DataFrame, head: str, tail: str, relation: str) -> DataFrame:
    """A link table as ``(h, r, t)`` string triples."""
    return links.select(
        F.col(head).cast("string").alias("h"),
        F.lit(relation).alias("r"),
        F.col(tail).cast("string").alias("t"),
    )


def build_kg(triples: Sequence[DataFrame], heads_with_interactions: DataFrame, head_col: str = "course_id") -> DataFrame:
    """Union the relations, keep heads that have an interaction, drop repeats."""
    first, *rest = triples
    kg = first
    for t in rest:
        kg = kg.unionByName(t)
    kg = kg.where(F.col("h").isNotNull() & F.col("t").isNotNull())
    return keep_known(kg, "h", heads_with_interactions, head_col).distinct()


def prune_kg(kg: DataFrame, min_entities: int = 5, min_rel: int = 25) -> tuple[DataFrame, int]:
    """Repeat until stable: drop tails in fewer than ``min_entities`` triples, then rare relations.

    Tail counts are a grouped count joined back as a semi-join (adaptive
    execution splits a hub tail's partition); relation counts have one row per
    relation.  Each round is checkpointed.
    Returns the pruned triples and the number of rounds (the last removed nothing).
    """
    current = kg.select("h", "r", "t").distinct().checkpoint()
    size = current.count()
    for rounds in count(1):
        good_tails = current.groupBy("t").count().where(F.col("count") >= min_entities).select("t")
        step = current.join(good_tails, "t", "left_semi").select("h", "r", "t")
        good_rels = step.groupBy("r").count().where(F.col("count") >= min_rel).select("r")
        step = step.join(good_rels, "r", "left_semi").select("h", "r", "t")
        step = step.checkpoint()
        new_size = step.count()
        if new_size == size:
            return step, rounds
        current, size = step, new_size


def kg_summary(kg: DataFrame) -> DataFrame:
    """Triples, distinct tails and distinct heads per relation."""
    return kg.groupBy("r").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_triples"),
        F.count_distinct("t").cast("bigint").alias("n_tails"),
        F.count_distinct("h").cast("bigint").alias("n_heads"),
    )


def relation_ids(kg: DataFrame) -> DataFrame:
    """``(org_id, remap_id)`` for relations, in name order."""
    return dense_ids(kg, "r")


def extend_ids(item_map: DataFrame, kg: DataFrame) -> DataFrame:
    """One entity space: items keep their ids, other tails follow from N in string order."""
    n_items = item_map.agg(F.coalesce(F.max("remap_id") + 1, F.lit(0))).first()[0]
    tails = kg.select(F.col("t").alias("org_id")).distinct()
    others = tails.join(item_map.select("org_id"), "org_id", "left_anti")
    numbered = dense_ids(others, "org_id", start=int(n_items))
    return item_map.select("org_id", "remap_id").unionByName(numbered)


def encode_kg(kg: DataFrame, entities: DataFrame, relations: DataFrame) -> DataFrame:
    """Integer triples; -1 where a name has no id."""
    out = encode(kg, "h", entities, "h_id")
    out = encode(out, "t", entities, "t_id")
    out = encode(out, "r", relations, "r_id")
    return out.select("h", "r", "t", "h_id", "r_id", "t_id")
