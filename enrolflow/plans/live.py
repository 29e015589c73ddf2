"""Live jobs over the page-view stream.

Every job reads ``interact_lines`` as a stream (file source, explicit schema)
and runs it with ``trigger(availableNow=True)`` against a checkpoint in the
shared folder, so a rerun resumes from the stored offsets and state instead of
reprocessing.  The returned DataFrame is the table the query wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolflow.operators import fm, sequences
from enrolflow.plans.common import BATCH_TABLES, Dataset
from enrolflow.plans.samples import EXAMPLE_SEED
from enrolflow.sources.tables import table_path
from enrolflow.streaming import run_log
from enrolflow.streaming.events import encode_events, file_edition, parse_events, read_lines, with_tokens
from enrolflow.streaming.history import history_seeds, newest_rows, running_history as history_stream

# Bumped whenever a stream job's plan changes, so old checkpoints are not reused.
STREAM_VERSION = "v5"
ONLINE_LENGTH = 15
ONLINE_TOP = 5
# Files of lines in a micro-batch unless a job says otherwise, so that a long backlog is worked off in parts.
MAX_FILES = 256
LISTS = "user_id string, line_id bigint, top5_courses array<string>, n_events bigint"


def _stream_path(ds: Dataset, name: str, *parts: str) -> str:
    return ds.store_path("streams", STREAM_VERSION, name, *parts)


def _seeded(ds: Dataset, name: str, *more: str) -> str:
    """Name of a stream whose state starts from batch tables: when those change, a new stream starts."""
    return f"{name}-{ds.content_tag(*BATCH_TABLES, *more)}/{_edition(ds)}"


def _edition(ds: Dataset) -> str:
    """Name of the present edition of the line files. When a file that was there before has changed, a new
    edition begins and its streams read everything anew; files that are merely added belong to the old one."""
    return f"edition={file_edition(ds.spark, table_path(ds.data_dir, 'interact_lines'), ds.store_path('streams', 'files'))}"


def run_available(stream: DataFrame, ds: Dataset, name: str) -> DataFrame:
    """Process everything available into a table (each micro-batch exactly once) and read it back."""
    query, path = _start_batches(stream, ds, name, run_log.write_batch)
    query.awaitTermination()
    return run_log.read_batches(ds.spark, path, stream.schema)


def _lines(ds: Dataset, max_files_per_trigger: int | None = MAX_FILES) -> DataFrame:
    return read_lines(ds.spark, table_path(ds.data_dir, "interact_lines"), max_files_per_trigger=max_files_per_trigger)


def read_interaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable view events ``(line_id, user_id, course_id)``: envelope unwrapped, bad lines dropped."""
    ds = Dataset(spark, data_dir)
    return run_available(parse_events(_lines(ds)), ds, f"events/{_edition(ds)}")


def encode_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events with the batch user index and course token; ``known`` when both exist."""
    ds = Dataset(spark, data_dir)
    encoded = encode_events(parse_events(_lines(ds)), ds.user_dictionary, ds.course_dictionary)
    return run_available(encoded, ds, _seeded(ds, "encoded_events"))


def histories(ds: Dataset, keep_repeats: bool = True, max_files_per_trigger: int | None = MAX_FILES,
              lines: DataFrame | None = None) -> DataFrame:
    """The running-history stream of a data set (not yet started)."""
    events = with_tokens(parse_events(lines if lines is not None else _lines(ds, max_files_per_trigger)),
                         ds.course_dictionary)
    seeds = history_seeds(ds.user_dictionary, ds.sequences)
    return history_stream(events, seeds, keep_repeats=keep_repeats)


def running_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known event, the learner's history so far: batch sequence, then every event's token."""
    ds = Dataset(spark, data_dir)
    table = newest_rows(run_available(histories(ds), ds, _seeded(ds, "running_history")))
    return table.select("line_id", "user_index", "history")


def online_examples(spark: SparkSession, data_dir: str, length: int = ONLINE_LENGTH,
                    seed: int = EXAMPLE_SEED) -> DataFrame:
    """One next-course example per event once the history has two courses."""
    ds = Dataset(spark, data_dir)
    hist = newest_rows(run_available(histories(ds), ds, _seeded(ds, "online_examples")))
    ex = sequences.next_item_examples(
        hist, ds.n_courses, length=length, seed=seed, user="line_id", col="history", carry=("user_index",)
    )
    return ex.select("line_id", "user_index", "seq", "pos", "neg")


def recommend_for_events(events: DataFrame, m: fm.ItemMatrix, weights: DataFrame, n: int = ONLINE_TOP,
                         seen_col: str = "history", keys: tuple[str, ...] = ("line_id", "user_id")) -> DataFrame:
    """Top ``n`` course ids per row outside its token list ``seen_col``, under the weights.

    ``events`` is read once, as making it may be costly.  A learner's rows are
    brought together, so that courses are scored once for all of them.
    """
    rows = fm.with_user_weights(events, weights).sortWithinPartitions("user_id")
    out = fm.top_n_unseen(rows, m, n, seen_col, list(keys), seen_shift=1, as_list=True, learner="user_id")
    return out.withColumnRenamed("top_courses", f"top{n}_courses")


def online_recommend(spark: SparkSession, data_dir: str, n: int = ONLINE_TOP) -> DataFrame:
    """After each known event, the learner's top courses not yet taken (newest event included)."""
    ds = Dataset(spark, data_dir)
    return recommend_lines(ds, _lines(ds), _seeded(ds, f"online_recommend/n={n}", "fm_weights"), n)


def recommend_lines(ds: Dataset, lines: DataFrame, name: str, n: int = ONLINE_TOP) -> DataFrame:
    """Recommend after each known event of the stream ``lines``; the table of all runs under ``name`` so far.

    A run goes on from the offsets and histories that the one before it stored. A micro-batch that was
    written but not committed before a stop is written again, with equal rows, which count once here. So
    does an event whose list was made again because an earlier event came late; its newest list counts.
    """
    weights = ds.raw("fm_weights")
    m = fm.item_matrix(ds.course_dictionary, weights)

    def rows(batch: DataFrame) -> DataFrame:
        return recommend_for_events(batch.select("line_id", "user_id", "history", "version"), m, weights, n, keys=("line_id", "user_id", "version"))

    def append(batch: DataFrame, path: str, batch_id: int) -> None:
        run_log.write_batch(rows(batch), path, batch_id)

    query, path = _start_batches(histories(ds, keep_repeats=False, lines=lines), ds, name, _kept(append, m))
    query.awaitTermination()
    m.release()
    return newest_rows(run_log.read_batches(ds.spark, path, f"line_id bigint, user_id string, version bigint, top{n}_courses array<string>"))


def _kept(write: Callable[[DataFrame, str, int], None], side: fm.CourseSide) -> Callable[[DataFrame, str, int], None]:
    """``write`` for micro-batches that it scores against ``side``. A catalog of several slices reads them once for
    each; they are kept meanwhile, so the stateful step runs once."""
    if side.n_chunks == 1:
        return write

    def write_kept(batch: DataFrame, path: str, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(batch, path, batch_id)
        finally:
            batch.unpersist()

    return write_kept


def _start_batches(stream: DataFrame, ds: Dataset, name: str, write: Callable[[DataFrame, str, int], None]):
    """Start a query that calls ``write(micro-batch, path, batch id)``; returns it and the path of its table."""
    path = _stream_path(ds, name, "table")
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: write(batch, path, batch_id))
        .outputMode("update")
        .option("checkpointLocation", _stream_path(ds, name, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    return query, path


def stream_batch_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch replay of the whole stream: per learner, seed length, known events and final length."""
    ds = Dataset(spark, data_dir)
    lines = ds.raw("interact_lines")
    encoded = encode_events(parse_events(lines), ds.user_dictionary, ds.course_dictionary)
    counts = encoded.where("known").groupBy("user_index").agg(F.count(F.lit(1)).cast("bigint").alias("n_events"))
    seeds = ds.sequences.select("user_index", F.size("courses").cast("bigint").alias("seed_len"))
    out = counts.join(seeds, "user_index", "left").select(
        "user_index", F.coalesce("seed_len", F.lit(0).cast("bigint")).alias("seed_len"), "n_events"
    )
    return out.withColumn("final_len", F.col("seed_len") + F.col("n_events"))


def newest_lists(lists: DataFrame) -> DataFrame:
    """Each learner's newest list: the one made after most events."""
    best = F.max_by(F.struct("line_id", "top5_courses", "n_events"), "n_events")
    return lists.groupBy("user_id").agg(best.alias("newest")).select("user_id", "newest.*")


def latest_lists_table(spark: SparkSession, log_path: str) -> DataFrame:
    """Each learner's newest list from the log of the live job."""
    runs = run_log.current_runs(spark, log_path)
    lists = spark.read.schema(LISTS).parquet(*runs) if runs else spark.createDataFrame([], LISTS)
    return newest_lists(lists).select("user_id", "top5_courses", "n_events")


def live_recommendation_stream(ds: Dataset, max_files_per_trigger: int | None = MAX_FILES,
                               lines: DataFrame | None = None, name: str | None = None):
    """Start the live job: histories, top 5 after each event, per-batch latest list per learner.

    Each micro-batch appends its learners' newest lists to a log, which merges them as it grows. Returns the started query, the log folder and the course side
    of the model, which all micro-batches share and the caller releases.
    """
    weights = ds.raw("fm_weights")
    m = fm.item_matrix(ds.course_dictionary, weights)
    hist = histories(ds, keep_repeats=False, max_files_per_trigger=max_files_per_trigger, lines=lines)

    def append(batch: DataFrame, path: str, batch_id: int) -> None:
        # Lists are needed only after each learner's last event of the micro-batch.
        last = batch.groupBy("user_id").agg(F.max_by(F.struct("line_id", "history", "n_events"), "line_id").alias("e"))
        recs = recommend_for_events(last.select("user_id", "e.*"), m, weights, ONLINE_TOP, keys=("line_id", "user_id", "n_events"))
        run_log.append(recs.select("user_id", "line_id", "top5_courses", "n_events"), path, batch_id, newest_lists)

    query, log_path = _start_batches(hist, ds, name or _seeded(ds, "live_job", "fm_weights"), _kept(append, m))
    return query, log_path, m


def streaming_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job over everything available; each learner's latest top 5 and event count."""
    ds = Dataset(spark, data_dir)
    query, log_path, m = live_recommendation_stream(ds)
    query.awaitTermination()
    m.release()
    return latest_lists_table(spark, log_path)
