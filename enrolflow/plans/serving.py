"""Scoring, evaluation and serving jobs over a trained factorization model.

The model is the ``fm_weights`` table of the data folder (bias, course and
user rows).  Course weights are bounded by the catalog size and broadcast
after a size check; user weights stay a DataFrame and are joined by user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolflow.functions.text import contains_ci, gender_code
from enrolflow.operators import clean, fm, metrics
from enrolflow.operators.joins import keep_known
from enrolflow.plans.common import Dataset
from enrolflow.plans.samples import eval_candidates
from enrolflow.sources.files import write_delimited
from enrolflow.sources.keyed import latest_by, upsert

TOPIC = "user_course_interact"


def _weights(ds: Dataset) -> DataFrame:
    return ds.raw("fm_weights")


def _split_users(ds: Dataset) -> DataFrame:
    """Split learners with ids, the seen list (train, validation, test) and the test target."""
    ids = ds.user_dictionary.select(F.col("org_id").alias("user_id"), F.col("remap_id").alias("user_index"))
    splits = ds.splits.select(
        "user_index",
        F.concat("train", F.array("val_label", "test_label")).alias("seen"),
        F.col("test_label").alias("target"),
    )
    return splits.join(ids, "user_index", "inner")


def fm_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine score of every distinct enrolment pair under the given weights."""
    ds = Dataset(spark, data_dir)
    pairs = ds.user_course.select("user_id", "course_id").distinct()
    return fm.score_pairs(pairs, _weights(ds))


def full_rank_test_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each learner's test course among every course not taken (test included)."""
    ds = Dataset(spark, data_dir)
    m = fm.item_matrix(ds.course_dictionary, _weights(ds))
    users = fm.with_user_weights(_split_users(ds), _weights(ds))
    ranked = fm.full_rank(users, m, ["user_id", "user_index", "target"])
    names = ds.course_dictionary.select(F.col("remap_id").alias("target"), F.col("org_id").alias("test_course"))
    return ranked.join(names, "target").select(
        "user_id", "test_course", "score", "rank", "n_candidates"
    )


def ranking_metrics(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (1, 5, 10)) -> DataFrame:
    """Hit rate, precision, recall, NDCG, AP and F1 at each k from the full-rank evaluation."""
    ranks = full_rank_test_course(spark, data_dir)
    return metrics.single_target_metrics(ranks, ks)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled ROC AUC and mean log loss over all full-rank candidates of all learners."""
    ds = Dataset(spark, data_dir)
    m = fm.item_matrix(ds.course_dictionary, _weights(ds))
    users = fm.with_user_weights(_split_users(ds), _weights(ds))
    return fm.pooled_classification(users, m)


def recommend_with(ds: Dataset, weights: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` unseen courses per learner of the user dictionary under ``weights``."""
    m = fm.item_matrix(ds.course_dictionary, weights)
    ids = ds.user_dictionary.select(F.col("org_id").alias("user_id"), F.col("remap_id").alias("user_index"))
    seen = ds.sequences.select("user_index", F.col("courses").alias("seen"))
    users = fm.with_user_weights(ids.join(seen, "user_index", "left"), weights)
    return fm.top_n_unseen(users, m, n, "seen", ["user_id"])


def recommend(ds: Dataset, n: int = 10) -> DataFrame:
    """Top ``n`` unseen courses per learner under the given trained weights."""
    return recommend_with(ds, _weights(ds), n)


def recommend_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` best untaken courses per learner: rank, course id and score."""
    return recommend(Dataset(spark, data_dir), n)


def export_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Decoded top-n rows written as a header CSV and loaded into the keyed recommendation table."""
    ds = Dataset(spark, data_dir)
    recs = recommend(ds, n).select("user_id", "course_id", "score")
    recs = ds.write(recs, "recommendations_rows")
    write_delimited(recs, ds.new_path("recommendations_csv"), sep=",", header=True)
    upsert(spark, ds.store_path("keyed", "recommendations"), recs, ["user_id", "course_id"])
    return recs


def recommendations_with_details(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Batch recommendations with course name and description; unknown courses kept."""
    ds = Dataset(spark, data_dir)
    recs = recommend(ds, n)
    return recs.join(ds.course_names, "course_id", "left").select(
        "user_id", "rank", "course_id", "score", "name", "about"
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse user rows: one-hot user block, then a gender block (female, male, unknown)."""
    ds = Dataset(spark, data_dir)
    return user_feature_rows(ds)


def user_feature_rows(ds: Dataset) -> DataFrame:
    n_users = ds.n_users
    users = ds.user_dictionary.select(F.col("org_id").alias("user_id"), F.col("remap_id").alias("user_index"))
    g = users.join(ds.user_gender, "user_id", "left")
    one_hot = g.select("user_index", F.col("user_index").alias("feature"), F.lit(1.0).alias("value"))
    gender = g.select("user_index", (F.lit(n_users) + gender_code("gender")).alias("feature"), F.lit(1.0).alias("value"))
    return one_hot.unionByName(gender)


def course_feature_rows(ds: Dataset) -> DataFrame:
    base = ds.course_dictionary.select(
        F.col("remap_id").alias("course_index"), F.col("remap_id").alias("feature"), F.lit(1.0).alias("value")
    )
    tails = ds.encoded_kg.where(F.col("h_id") >= 0).select(
        F.col("h_id").alias("course_index"), F.col("t_id").alias("feature"), F.lit(1.0).alias("value")
    )
    return base.unionByName(tails).groupBy("course_index", "feature").agg(F.sum("value").alias("value"))


def course_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse course rows: one-hot course block plus its pruned graph tails (repeats add up)."""
    return course_feature_rows(Dataset(spark, data_dir))


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenated sparse rows per evaluation candidate: user rows, then course rows shifted by U + 3."""
    ds = Dataset(spark, data_dir)
    width = ds.n_users + 3
    cands = eval_candidates(spark, data_dir).select("user_index", "course_index")
    users = user_feature_rows(ds)
    courses = course_feature_rows(ds).select(
        "course_index", (F.col("feature") + F.lit(width)).alias("feature"), "value"
    )
    left = cands.join(users, "user_index").select("user_index", "course_index", "feature", "value")
    right = cands.join(courses, "course_index").select("user_index", "course_index", "feature", "value")
    return left.unionByName(right)


def course_embedding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token rows for sequence models: zeros (padding), each course's vector, their mean (mask)."""
    ds = Dataset(spark, data_dir)
    weights = _weights(ds)
    dim = weights.where(F.col("feature") != "bias").select(F.size("factors")).first()
    dim = int(dim[0]) if dim else 0
    zeros = F.array_repeat(F.lit(0.0).cast("double"), dim)
    vecs = fm.side_weights(weights, "course:", "org_id").select("org_id", "v")
    items = ds.course_dictionary.join(vecs, "org_id", "left").select(
        (F.col("remap_id") + 1).alias("token"), F.coalesce(F.col("v"), zeros).alias("vector")
    )
    n = ds.n_courses
    parts = items.select("token", F.posexplode("vector").alias("pos", "x"))
    mean = parts.groupBy("pos").agg(F.avg("x").alias("x")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("_s")
    )
    mask = mean.select(F.lit(n + 1).cast("bigint").alias("token"), F.transform("_s", lambda s: s["x"]).alias("vector"))
    pad = spark.range(1).select(F.lit(0).cast("bigint").alias("token"), zeros.alias("vector"))
    if n == 0:
        return pad
    return pad.unionByName(items).unionByName(mask)


def latest_lists(ds: Dataset) -> DataFrame:
    """Each learner's newest non-empty live list, kept in an idempotent keyed table."""
    results = ds.raw("live_results").where(F.size("top5_courses") > 0)
    results = results.select("user_id", "received_at", "result_id", "top5_courses")
    return upsert(ds.spark, ds.store_path("keyed", "latest_live"), results, ["user_id"], latest_by("received_at"))


def latest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per learner: the newest non-empty live top-5 list, or [] when none."""
    ds = Dataset(spark, data_dir)
    latest = latest_lists(ds).select("user_id", "top5_courses")
    users = ds.users.select("user_id").distinct()
    out = users.join(latest, "user_id", "left")
    return out.select("user_id", F.coalesce("top5_courses", F.array().cast("array<string>")).alias("top5_courses"))


def live_results_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest live lists expanded to rows with course names; unknown courses dropped, positions kept."""
    ds = Dataset(spark, data_dir)
    latest = keep_known(latest_lists(ds).select("user_id", "top5_courses"), "user_id", ds.users)
    rows = latest.select("user_id", F.posexplode("top5_courses").alias("pos", "course_id"))
    names = ds.course_names.select("course_id", "name")
    return rows.join(names, "course_id", "inner").select(
        "user_id", (F.col("pos") + 1).cast("int").alias("position"), "course_id", "name"
    )


def user_course_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of each learner's courses with the first enrolment time."""
    ds = Dataset(spark, data_dir)
    pairs = clean.first_enrolments(ds.user_course)
    pairs = keep_known(keep_known(pairs, "course_id", ds.courses), "user_id", ds.users)
    names = ds.course_names.select("course_id", "name")
    return pairs.join(names, "course_id").select(
        "user_id", "course_id", "name", F.col("enroll_time").alias("first_enrolled")
    )


def search_catalog(courses: DataFrame, term: str, cols: tuple[str, ...] = ("name", "name_vn")) -> DataFrame:
    """Rows whose columns contain ``term`` as a literal, case-insensitive substring."""
    rows = courses.select("course_id", *cols).distinct()
    if term == "":
        return rows
    cond = None
    for c in cols:
        hit = contains_ci(c, term)
        cond = hit if cond is None else (cond | hit)
    return rows.where(cond)


def search_courses(spark: SparkSession, data_dir: str, term: str = "lo") -> DataFrame:
    """Courses whose name or Vietnamese name contains ``term`` ignoring case; '' lists all."""
    return search_catalog(Dataset(spark, data_dir).courses, term)


def to_records(events: DataFrame, user: str = "user_id", item: str = "course_id", topic: str = TOPIC) -> DataFrame:
    """Message records: key = user id, value = course id, both UTF-8 bytes."""
    return events.select(
        F.lit(topic).alias("topic"), F.col(user).cast("binary").alias("key"), F.col(item).cast("binary").alias("value")
    )


def publish_enrolment_records(spark: SparkSession, data_dir: str, sink: str = "files",
                              options: dict[str, str] | None = None) -> DataFrame:
    """One record per enrolment row for the interaction topic, written to files or Kafka.

    ``sink='kafka'`` needs the Kafka connector on the classpath and
    ``options`` with ``kafka.bootstrap.servers``.
    """
    ds = Dataset(spark, data_dir)
    records = to_records(ds.user_course)
    if sink == "kafka":
        records.write.format("kafka").options(**(options or {})).save()
        return records
    return ds.write(records, f"records/{TOPIC}")
