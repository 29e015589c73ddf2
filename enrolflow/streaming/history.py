"""Per-learner running history over the view stream.

The events of each known learner are state of the streaming query, so they are
checkpointed with its offsets and survive restarts and lost executors.  A
learner's history starts from the batch data: the batch sequence as tokens, which
is joined to the events and need not be kept as state.  An event of an unknown
learner changes nothing; so does an event whose course has no token.

A learner's events count in ``line_id`` order, in whatever files and micro-batches
they arrive.  When an event arrives after later ones, the rows from it on are
emitted again with a higher ``version``, and readers take the newest row of each
line (:func:`newest_rows`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Session setting for state of any size (a RocksDB-backed state store).
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def history_seeds(user_dictionary: DataFrame, sequences: DataFrame) -> DataFrame:
    """``(user_id, user_index, seed)``: each dictionary learner's batch sequence as tokens."""
    ids = user_dictionary.select(F.col("org_id").alias("user_id"), F.col("remap_id").alias("user_index"))
    seqs = sequences.select("user_index", F.transform("courses", lambda c: c + 1).alias("seed"))
    return ids.join(seqs, "user_index", "left").select(
        "user_id", "user_index", F.coalesce("seed", F.array().cast("array<bigint>")).alias("seed")
    )


def newest_rows(table: DataFrame) -> DataFrame:
    """The row of the highest ``version`` for each ``line_id``, without the version. Replayed equal rows count once."""
    others = [c for c in table.columns if c not in ("line_id", "version")]
    newest = table.groupBy("line_id").agg(F.max_by(F.struct(*others), "version").alias("row"))
    return newest.select("line_id", "row.*").select(*[c for c in table.columns if c != "version"])


def ensure_state_store(spark) -> None:
    """Select the state store for the learners' events (a session setting)."""
    for key, value in STATE_STORE_CONF.items():
        spark.conf.set(key, value)


def running_history(events: DataFrame, seeds: DataFrame, keep_repeats: bool = True) -> DataFrame:
    """Rows per known event: ``(line_id, user_id, user_index, history, n_events, version)``.

    ``events`` carries ``line_id``, ``user_id`` and ``token`` (NULL when the
    course is unknown); ``seeds`` is :func:`history_seeds`.  ``n_events``
    counts the learner's known events up to this one, ``version`` all those known so far.
    With ``keep_repeats=False`` ``history`` is the sorted set of tokens seen instead of the full list.
    The stream is to be written in update mode.
    """
    ensure_state_store(events.sparkSession)
    # All events of a micro-batch carry its time, also when it is repeated after a stop.
    now = F.current_timestamp()
    known = events.where(F.col("token").isNotNull()).join(seeds.select("user_id", "user_index"), "user_id").withColumn("at", now)
    events_so_far = F.sort_array(F.collect_list(F.struct("line_id", "token", "at")))
    views = known.groupBy("user_id", "user_index").agg(events_so_far.alias("_events"))
    first_new = F.array_position(F.transform("_events", lambda e: e["at"] == now), True)
    rows = views.join(seeds.select("user_id", "seed"), "user_id").select(
        "user_id", "user_index", "seed", "_events", F.transform("_events", lambda e: e["token"]).alias("_tokens"),
        F.explode(F.sequence(first_new, F.size("_events").cast("bigint"))).alias("n_events"),
    )
    history = F.concat("seed", F.slice("_tokens", F.lit(1), F.col("n_events").cast("int")))
    return rows.select(
        F.col("_events")[F.col("n_events").cast("int") - 1]["line_id"].alias("line_id"), "user_id", "user_index",
        (history if keep_repeats else F.sort_array(F.array_distinct(history))).alias("history"),
        "n_events", F.size("_events").cast("bigint").alias("version"),
    )
