"""Jobs over viewed course pages: what a page showed, which recommendations were opened, how well the
model's ranking foresees later views, and training data that take the views in."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrolflow.functions.text import id_number
from enrolflow.operators import fm, metrics, sequences
from enrolflow.operators.ids import dense_ids
from enrolflow.operators.joins import drop_known, keep_known
from enrolflow.plans.common import Dataset
from enrolflow.sources.files import write_splits
from enrolflow.streaming.events import encode_events, parse_events

# A page waits this long for its recommendations.
WAIT = timedelta(seconds=3)
# Line ids that are looked through together for a user's next view.
SPAN = 1_000_000


def _views(ds: Dataset) -> DataFrame:
    """Usable views with their line's arrival time."""
    lines = ds.raw("interact_lines")
    return parse_events(lines).join(lines.select("line_id", "received_at"), "line_id")


def _shown_lists(ds: Dataset) -> DataFrame:
    """Non-empty live lists without courses that the catalog lacks: user_id, received_at, result_id, shown."""
    results = ds.raw("live_results").where(F.size("top5_courses") > 0).dropDuplicates(["result_id"])
    items = results.select("result_id", F.posexplode("top5_courses").alias("pos", "course_id"))
    known = keep_known(items, "course_id", ds.courses).groupBy("result_id").agg(F.sort_array(F.collect_list(F.struct("pos", "course_id"))).alias("items"))
    return results.join(known, "result_id", "left").select(
        "user_id", "received_at", "result_id",
        F.coalesce(F.transform("items", lambda x: x["course_id"]), F.array().cast("array<string>")).alias("shown"))


def impressions(ds: Dataset) -> DataFrame:
    """Every view with its arrival time, the course's name and the list that the page showed.

    An as-of join: a user's lists and views are put in one order of time, and a view takes the last list
    before it. That happens day by day, each day starting from the last list of the days before, so a
    very busy user is spread over many tasks.
    """
    lists = _shown_lists(ds).select("user_id", F.col("received_at").alias("at"), F.struct("received_at", "result_id", "shown").alias("list"))
    views = _views(ds).select("user_id", (F.col("received_at") + F.lit(WAIT)).alias("at"), F.struct("line_id", "course_id", "received_at").alias("view"))
    both = lists.unionByName(views, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("user_id", "day").agg(F.max("list").alias("list")).select("user_id", "day", F.max("list").over(earlier).alias("before"))
    # At equal times lists come before views, by result id; a view has no list and so no result id.
    so_far = Window.partitionBy("user_id", "day").orderBy("at", F.col("list.result_id").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    last = both.withColumn("last", F.last("list", ignorenulls=True).over(so_far)).where("view is not null")
    joined = last.join(days, ["user_id", "day"]).select("user_id", "view.*", F.coalesce("last", "before")["shown"].alias("shown"))
    names = ds.course_names.select("course_id", "name", F.lit(True).alias("found"))
    return joined.join(names, "course_id", "left").select(
        "line_id", "user_id", "course_id", "received_at", F.coalesce("found", F.lit(False)).alias("found"), "name",
        F.coalesce(F.when(F.col("found"), F.col("shown")), F.array().cast("array<string>")).alias("shown_courses"))


def course_page_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each viewed course page showed: the course's name and the newest recommendations by then."""
    return impressions(Dataset(spark, data_dir)).drop("received_at")


def _with_next_course(views: DataFrame) -> DataFrame:
    """Add ``next_course``, that of the same user's next view by line id.

    Spans of line ids are looked through on their own; the last view of one takes the first view of the
    user's next span.
    """
    spans = views.withColumn("span", F.floor(F.col("line_id") / SPAN))
    firsts = spans.groupBy("user_id", "span").agg(F.min_by("course_id", "line_id").alias("first"))
    after = firsts.select("user_id", "span", F.lead("first").over(Window.partitionBy("user_id").orderBy("span")).alias("after"))
    following = F.lead("course_id").over(Window.partitionBy("user_id", "span").orderBy("line_id"))
    return spans.withColumn("following", following).join(after, ["user_id", "span"]).withColumn("next_course", F.coalesce("following", "after"))


def live_recommender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day the pages shown, those with recommendations, those whose next view was recommended, and the live losses."""
    ds = Dataset(spark, data_dir)
    pages = _with_next_course(impressions(ds)).where("found")
    clicked = F.coalesce(F.array_contains("shown_courses", F.col("next_course")), F.lit(False))
    by_day = pages.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_if(F.size("shown_courses") > 0).alias("n_with_list"), F.count_if(clicked).alias("n_clicked"))
    results = ds.raw("live_results").dropDuplicates(["result_id"])
    finite = F.when(~F.isnan("loss") & (F.abs("loss") < float("inf")), F.col("loss"))
    losses = results.groupBy(F.to_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("n_results"), F.avg(finite).alias("mean_loss"))
    counts = ["n_pages", "n_with_list", "n_clicked", "n_results"]
    return by_day.join(losses, "day", "full").fillna(0, subset=counts).select(
        "day", "n_pages", "n_with_list", "n_clicked", F.try_divide("n_clicked", "n_with_list").alias("click_rate"), "n_results", "mean_loss")


def evaluate_on_live_views(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (1, 5, 10)) -> DataFrame:
    """How high the model ranks the courses that learners open later and have not taken: metrics at each k."""
    ds = Dataset(spark, data_dir)
    weights = ds.raw("fm_weights")
    events = encode_events(parse_events(ds.raw("interact_lines")), ds.user_dictionary, ds.course_dictionary)
    viewed = events.where("known").select("user_id", "user_index", (F.col("token") - 1).alias("target")).distinct()
    taken = ds.sequences.select("user_index", F.col("courses").alias("seen"))
    opened = viewed.join(taken, "user_index", "left").where(~F.coalesce(F.array_contains("seen", F.col("target")), F.lit(False)))
    ranks = fm.full_rank(fm.with_user_weights(opened, weights), fm.item_matrix(ds.course_dictionary, weights), ["user_index", "target"])
    return metrics.relevant_rank_metrics(ranks, ks).select("k", "precision", "recall", "ndcg", "ap", "n_users")


def refresh_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits that count viewed courses as taken, with dictionaries that keep every old id.

    New learners and courses are numbered after the old ones, so a trained model stays usable. The
    extended dictionaries and the three split files are written.
    """
    ds = Dataset(spark, data_dir)
    views = keep_known(keep_known(parse_events(ds.raw("interact_lines")), "course_id", ds.courses), "user_id", ds.users)
    first = views.groupBy("user_id", "course_id").agg(F.min("line_id").alias("line_id")).checkpoint()
    new_users = drop_known(first.select("user_id"), "user_id", ds.user_dictionary, "org_id")
    new_courses = drop_known(first.select("course_id"), "course_id", ds.course_dictionary, "org_id")
    users = ds.write(ds.user_dictionary.unionByName(
        dense_ids(new_users, "user_id", order_by=[id_number("user_id", "U_"), "user_id"], start=ds.n_users)), "refreshed/user_dictionary")
    courses = ds.write(ds.course_dictionary.unionByName(dense_ids(new_courses, "course_id", start=ds.n_courses)), "refreshed/course_dictionary")
    viewed = (
        first.join(courses.select(F.col("org_id").alias("course_id"), F.col("remap_id").alias("course_index")), "course_id")
        .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("line_id", "course_index"))).alias("views"))
    )
    none = F.array().cast("array<bigint>")
    lists = (
        users.select(F.col("org_id").alias("user_id"), F.col("remap_id").alias("user_index"))
        .join(ds.sequences.select("user_index", "courses"), "user_index", "left").join(viewed, "user_id", "left")
        .withColumns({"taken": F.coalesce("courses", none), "viewed": F.coalesce(F.transform("views", lambda x: x["course_index"]), none)})
        .select("user_id", "user_index", F.concat("taken", F.array_except("viewed", "taken")).alias("courses"))
    )
    splits = ds.write(sequences.leave_last_two(lists.withColumn("user", F.struct("user_id", "user_index")), user="user").select("user.*", "train", "val_label", "test_label"), "refreshed/splits")
    write_splits(splits, ds.new_path("refreshed", "split_files"))
    return splits
