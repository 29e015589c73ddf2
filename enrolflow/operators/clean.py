"""Cleaning link tables and interactions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolflow.functions.text import field_list, prefixed
from enrolflow.operators.joins import keep_known


def prefix_key(df: DataFrame, col: str, prefix: str, trim: bool = True) -> DataFrame:
    """Bring bare ids (optionally trimmed) into the catalog's prefixed key space."""
    c = F.trim(F.col(col)) if trim else F.col(col)
    return df.withColumn(col, prefixed(c, prefix))


def explode_json_list(df: DataFrame, key: str, col: str, out: str | None = None) -> DataFrame:
    """One row per cleaned element of a JSON list column; bad lists give no rows."""
    out = out or col
    return df.select(F.col(key), F.explode(field_list(col)).alias(out))


def merge_links(*dfs: DataFrame) -> DataFrame:
    """Union link sources by name, then drop rows with a NULL and repeats."""
    first, *rest = dfs
    merged = first
    for d in rest:
        merged = merged.unionByName(d)
    return merged.dropna().distinct()


def clean_links(links: DataFrame, parents: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Drop NULLs and repeats, then keep rows whose keys exist in each parent.

    ``parents`` holds ``(column, parent_table, parent_column)`` triples; each
    is applied as a semi-join against the parent's distinct keys.
    """
    out = links.dropna().distinct()
    for col, parent, parent_col in parents:
        out = keep_known(out, col, parent, parent_col)
    return out


def attach_attribute_set(items: DataFrame, links: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """Add the sorted set of a link attribute per item; NULL for items without links."""
    sets = links.groupBy(key).agg(F.sort_array(F.collect_set(col)).alias(out))
    return items.join(sets, key, "left")


#: Enrolment rows that one task groups, about.
TASK_ROWS = 500_000


def first_enrolments(user_course: DataFrame) -> DataFrame:
    """Distinct (user_id, course_id) pairs with the earliest non-NULL time (NULL if none).

    Most pairs occur once, so grouping a large file where it is read would hold nearly all of its rows in one
    task. The rows are dealt by pair first, into enough parts for tasks of bounded size.
    """
    parts = max(int(user_course.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-user_course.count() // TASK_ROWS))
    dealt = user_course.select("user_id", "course_id", "enroll_time").repartition(parts, "user_id", "course_id")
    return dealt.groupBy("user_id", "course_id").agg(F.min("enroll_time").alias("enroll_time"))


def clean_enrolments(user_course: DataFrame, users: DataFrame, courses: DataFrame) -> DataFrame:
    """Pairs of known users and courses with at least one time, at their earliest time.

    Aggregating to pairs first means the semi-joins see one row per pair, so a
    learner or course with many repeated rows does not inflate the shuffle.
    """
    pairs = first_enrolments(user_course.where(F.col("enroll_time").isNotNull()))
    pairs = keep_known(pairs, "course_id", courses)
    return keep_known(pairs, "user_id", users)


def n_core(
    pairs: DataFrame,
    min_user: int = 5,
    min_item: int = 5,
    user: str = "user_id",
    item: str = "course_id",
) -> tuple[DataFrame, int]:
    """Drop pairs of sparse users and items until a round removes nothing.

    Both counts are taken on the same current set each round.  Every round is
    checkpointed to the shared folder, so the plan stays short and a lost
    executor only recomputes one round.  Returns the surviving pairs and the
    number of rounds run (the last one removed nothing).
    """
    current = pairs.checkpoint()
    size = current.count()
    for rounds in count(1):
        good_users = current.groupBy(user).count().where(F.col("count") >= min_user).select(user)
        good_items = current.groupBy(item).count().where(F.col("count") >= min_item).select(item)
        nxt = current.join(good_users, user, "left_semi").join(good_items, item, "left_semi")
        nxt = nxt.checkpoint()
        new_size = nxt.count()
        if new_size == size:
            return nxt, rounds
        current, size = nxt, new_size
