"""Ordered per-learner sequences, leave-last-two splits and model windows.

A learner's sequence holds each course once, so its length is bounded by the
catalog size however many enrolment rows the learner has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolflow.functions import arrays as A
from enrolflow.functions.draws import draw_below, uniform


def user_sequences(df: DataFrame, user: str = "user_index", item: str = "course_index", ts: str = "enroll_time") -> DataFrame:
    """Time-ordered item list per user, ties in time broken by item."""
    seq = F.sort_array(F.collect_list(F.struct(F.col(ts).alias("ts"), F.col(item).alias("item"))))
    return (
        df.groupBy(user)
        .agg(seq.alias("_s"))
        .select(user, F.transform("_s", lambda s: s["item"]).alias("courses"))
        .withColumn("n", F.size("courses").cast("bigint"))
    )


def leave_last_two(seqs: DataFrame, user: str = "user_index", col: str = "courses") -> DataFrame:
    """Last item is test, the one before validation, the rest train; shorter than 3 dropped."""
    n = F.size(col)
    return seqs.where(n >= 3).select(
        user,
        F.slice(col, 1, n - 2).alias("train"),
        F.element_at(col, n - 1).alias("val_label"),
        F.element_at(col, n).alias("test_label"),
    )


def token_history(splits: DataFrame, user: str = "user_index") -> DataFrame:
    """Tokens = index + 1 (0 pads); product mode appends validation and test."""
    train_tokens = A.shift(F.col("train"))
    return splits.select(
        user,
        train_tokens.alias("train_tokens"),
        F.concat(train_tokens, F.array(F.col("val_label") + 1, F.col("test_label") + 1)).alias("full_tokens"),
    )


def kth_unseen(sorted_seen, k):
    """The k-th value (counting from ``k``'s base) skipping the sorted, distinct ``seen`` values.

    Walking ``seen`` in ascending order and stepping past every value at or
    below the candidate maps a rank among the unseen values to the value
    itself, so uniform draws over the complement need no rejection loop.
    """
    return F.aggregate(sorted_seen, k.cast("bigint"), lambda acc, s: F.when(s <= acc, acc + 1).otherwise(acc))


def next_item_examples(history: DataFrame, n_items: int, length: int = 10, seed: int = 2024,
                       user: str = "user_index", col: str = "train_tokens", carry: tuple[str, ...] = ()) -> DataFrame:
    """Next-item examples: ``seq``/``pos`` windows and one unseen negative per real position.

    Negatives are tokens in 1..N outside the history, drawn uniformly from the
    complement (repeats allowed); 0 where ``pos`` pads.  ``user`` keys the
    draws; ``carry`` columns are passed through.
    """
    h = F.col(col)
    seen = F.array_sort(F.array_distinct(h))
    free = F.lit(n_items) - F.size(seen)
    base = history.where(F.size(h) >= 2).select(
        user,
        *carry,
        A.window(A.drop_last(h), length).alias("seq"),
        A.window(A.drop_first(h), length).alias("pos"),
        seen.alias("_seen"),
        free.alias("_free"),
    )
    neg = F.transform(
        "pos",
        lambda p, i: F.when(p == 0, F.lit(0).cast("bigint")).when(
            F.col("_free") > 0,
            kth_unseen(F.col("_seen"), F.lit(1) + draw_below(seed, F.col(user), i, F.col("_free"))),
        ),
    )
    return base.select(user, *carry, "seq", "pos", neg.alias("neg"))


def cloze_examples(history: DataFrame, n_items: int, max_len: int = 15, mask_prob: float = 0.15,
                   seed: int = 2025, user: str = "user_index", col: str = "train_tokens") -> DataFrame:
    """Masked-item examples: each position is selected with ``mask_prob``; a selected one
    becomes the mask token N+1 (80%), a random item (10%) or stays (10%).  The label is
    the original token where selected, else 0.  Last ``max_len`` positions, left-padded.
    """
    mask = n_items + 1
    h = F.col(col)

    def masked(x, i):
        pos = i + 1
        sel = uniform(seed, F.col(user), pos) < F.lit(mask_prob)
        how = uniform(seed + 1, F.col(user), pos)
        replaced = F.when(how < 0.8, F.lit(mask).cast("bigint")).when(
            how < 0.9, (F.lit(1) + draw_below(seed + 2, F.col(user), pos, n_items)).cast("bigint")
        ).otherwise(x)
        return F.struct(F.when(sel, replaced).otherwise(x).alias("tok"), F.when(sel, x).otherwise(F.lit(0)).cast("bigint").alias("lab"))

    pairs = F.transform(h, masked)
    out = history.select(user, pairs.alias("_p"))
    return out.select(
        user,
        A.window(F.transform("_p", lambda p: p["tok"]), max_len).alias("tokens"),
        A.window(F.transform("_p", lambda p: p["lab"]), max_len).alias("labels"),
    )


def context_windows(tokens: DataFrame, n_items: int, length: int = 15, user: str = "user_index") -> DataFrame:
    """Inputs for validation (train), test (train + validation) and recommendation
    (full history + the mask token N+1) runs, each the last L left-padded."""
    train = F.col("train_tokens")
    val_tok = F.element_at(F.col("full_tokens"), -2)
    return tokens.select(
        user,
        A.window(train, length).alias("val_context"),
        A.window(F.concat(train, F.array(val_tok)), length).alias("test_context"),
        A.window(F.concat(F.col("full_tokens"), F.array(F.lit(n_items + 1).cast("bigint"))), length).alias(
            "predict_context"
        ),
    )


def interaction_pairs(splits: DataFrame, user: str = "user_index") -> DataFrame:
    """Distinct (user, item, split) rows for train, validation and test."""
    train = splits.select(user, F.explode(F.array_distinct("train")).alias("course_index"), F.lit("train").alias("split"))
    val = splits.select(user, F.col("val_label").alias("course_index"), F.lit("validation").alias("split"))
    test = splits.select(user, F.col("test_label").alias("course_index"), F.lit("test").alias("split"))
    return train.unionByName(val).unionByName(test).distinct()
