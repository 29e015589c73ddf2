"""Keyed loads of the raw tables and the profiling jobs over them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolflow.functions.text import birth_year
from enrolflow.operators import profile
from enrolflow.plans.common import Dataset
from enrolflow.sources import schemas
from enrolflow.sources.keyed import LOAD, greatest_row, read_keyed, upsert
from enrolflow.sources.tables import read_csv, read_delimited, read_jsonl, read_named


def _earliest_time(cols: list[str]) -> Column:
    """Keep a pair's earliest non-NULL enrolment time (NULL only if it has none)."""
    return F.struct(F.min("enroll_time").alias("enroll_time"))


def keyed_load(spark: SparkSession, data_dir: str, name: str, winner=greatest_row) -> DataFrame:
    """Load raw table ``name`` (explicit schema) into its keyed table and return it."""
    ds = Dataset(spark, data_dir)
    rows = read_named(spark, data_dir, name)
    return upsert(spark, ds.store_path("keyed", name), rows, schemas.KEYS[name], winner)


def load_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per course id, columns unchanged from one of its rows."""
    return keyed_load(spark, data_dir, "courses")


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user id, values as exported (not recoded)."""
    return keyed_load(spark, data_dir, "users")


def load_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user, course) pair at its earliest time; parents are not checked."""
    return keyed_load(spark, data_dir, "user_course", _earliest_time)


def load_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per teacher id."""
    return keyed_load(spark, data_dir, "teachers")


def load_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per school id."""
    return keyed_load(spark, data_dir, "schools")


def load_course_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL course-school pairs; orphans kept."""
    return keyed_load(spark, data_dir, "course_school")


def load_course_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL course-teacher pairs; orphans kept."""
    return keyed_load(spark, data_dir, "course_teacher")


def load_concept_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL concept-course pairs, into their own table."""
    return keyed_load(spark, data_dir, "concept_course")


def load_course_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bare course number as stored; the JSON text is kept as is."""
    return keyed_load(spark, data_dir, "course_field")


# The format that each table is exported in; the files lie in a folder of the table's name.
EXPORT_FORMATS = {
    "users": "csv", "courses": "csv", "user_course": "csv", "teachers": "jsonl", "schools": "jsonl",
    "course_school": "tsv", "course_teacher": "tsv", "course_field": "tsv", "concept_course": "tsv",
}


def load_raw_exports(spark: SparkSession, export_dir: str, target: str) -> DataFrame:
    """Load all exported files into the keyed tables of folder ``target`` and list their rows.

    Rows with a NULL or empty key part are left out. Broken JSON lines are skipped and kept as text under
    ``target/rejected``. Each row comes as table_name, id and partner_id (the key), enroll_time, and the
    other columns as attributes.
    """
    rows = None
    for name, fmt in EXPORT_FORMATS.items():
        path, schema, key = f"{export_dir.rstrip('/')}/{name}", schemas.TABLES[name], schemas.KEYS[name]
        if fmt == "jsonl":
            exported, broken = read_jsonl(spark, path, schema)
            broken.write.mode("append").text(f"{target.rstrip('/')}/rejected/{name}")
        else:
            exported = (read_csv if fmt == "csv" else read_delimited)(spark, path, schema)
        for part in key:
            exported = exported.where(F.col(part) != "")
        table = upsert(spark, f"{target.rstrip('/')}/{name}", exported, key, _earliest_time if name == "user_course" else greatest_row)
        one = _as_listed(table, name)
        rows = one if rows is None else rows.unionByName(one)
    return rows


def _as_listed(table: DataFrame, name: str, *more: Column) -> DataFrame:
    """Rows of any keyed table in one form: table_name, id, partner_id, ``more``, enroll_time, attributes."""
    key = schemas.KEYS[name]
    others = [F.col(f.name) for f in schemas.TABLES[name] if f.name not in (*key, "enroll_time")]
    time = F.col("enroll_time") if "enroll_time" in table.columns else F.lit(None)
    return table.select(
        F.lit(name).alias("table_name"), F.col(key[0]).alias("id"), (F.col(key[1]) if len(key) > 1 else F.lit("")).alias("partner_id"), *more,
        time.cast("timestamp_ntz").alias("enroll_time"), F.array(*others).cast("array<string>").alias("attributes"))


def apply_export(spark: SparkSession, export_dir: str, target: str, tables: Sequence[str]) -> None:
    """Load the Parquet ``tables`` of an export into the keyed tables of folder ``target``.

    A key that the export has takes its whole row from there, the greatest if there are several. Keys that it
    lacks stay as they are.
    """
    for name in tables:
        upsert(spark, f"{target.rstrip('/')}/{name}", read_named(spark, export_dir, name), schemas.KEYS[name])


def stored_rows(spark: SparkSession, target: str, tables: Sequence[str]) -> DataFrame:
    """All rows of the keyed tables of ``target`` in one form, with the number of the ``export`` each came from."""
    stored = {name: read_keyed(spark, f"{target.rstrip('/')}/{name}", with_load=True) for name in tables}
    listed = [_as_listed(table, name, (F.col(LOAD) + 1).alias("export")) for name, table in stored.items() if table is not None]
    return reduce(DataFrame.unionByName, listed)


def course_popularity_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """How many courses have how many learners, in equally wide bins."""
    learners = profile.degree(Dataset(spark, data_dir).user_course, "course_id", "user_id", "n")
    return profile.equal_width_histogram(learners, "n", bins).withColumnRenamed("n", "n_courses")


def trained_course_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog courses that have a weight row in the trained model (the allow-list)."""
    ds = Dataset(spark, data_dir)
    weights = ds.raw("fm_weights").select("feature")
    allow = (
        weights.where(F.col("feature").startswith("course:"))
        .select(F.substring(F.col("feature"), len("course:") + 1, 1 << 30).alias("course_id"))
        .distinct()
    )
    allow = ds.write(allow, "trained_courses")
    names = ds.courses.groupBy("course_id").agg(F.max("name").alias("name"))
    return names.join(allow, "course_id", "left_semi")


def course_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and sentinel ('' or '[]') counts per column of the raw course table."""
    return profile.missing_counts(Dataset(spark, data_dir).courses)


def duplicate_enrolment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole enrolment rows that occur at least twice, with their count."""
    return profile.duplicate_rows(Dataset(spark, data_dir).user_course)


def birth_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of valid birth years, one per user."""
    users = Dataset(spark, data_dir).users
    years = users.groupBy("user_id").agg(F.max(birth_year("year_of_birth")).alias("year"))
    d = profile.describe(years, "year")
    return d.select(
        F.col("n"), F.col("mean").alias("mean_year"), F.col("stddev").alias("stddev_year"),
        F.col("min").alias("min_year"), F.col("max").alias("max_year"),
    )


LINK_SIDES = (
    ("course_school", "course_id", "school_id"),
    ("course_teacher", "course_id", "teacher_id"),
    ("concept_course", "concept_id", "course_id"),
    ("course_field", "course_id", "field"),
)


def _cardinality(ds: Dataset, tables, exact: bool) -> DataFrame:
    out = None
    for name, left, right in tables:
        one = profile.relation_cardinality(ds.raw(name), left, right, exact=exact).select(
            F.lit(name).alias("link_table"), "*"
        )
        out = one if out is None else out.unionByName(one)
    return out


def link_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact distinct non-NULL values of each side of the four link tables."""
    return _cardinality(Dataset(spark, data_dir), LINK_SIDES, exact=True)


def link_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link profile with HyperLogLog++ distinct estimates (1% relative deviation),
    including the enrolment table, for link tables too large for exact distincts."""
    tables = LINK_SIDES + (("user_course", "user_id", "course_id"),)
    return _cardinality(Dataset(spark, data_dir), tables, exact=False)


def course_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct concepts, schools, teachers and learners per catalog course."""
    ds = Dataset(spark, data_dir)
    base = ds.courses.select("course_id").distinct()
    parts = (
        ("concept_course", "concept_id", "n_concepts"),
        ("course_school", "school_id", "n_schools"),
        ("course_teacher", "teacher_id", "n_teachers"),
        ("user_course", "user_id", "n_users"),
    )
    out = base
    for table, partner, name in parts:
        counts = (
            ds.raw(table)
            .where(F.col("course_id").isNotNull())
            .groupBy("course_id")
            .agg(F.count_distinct(partner).cast("bigint").alias(name))
        )
        out = out.join(counts, "course_id", "left")
    out = out.fillna(0, subset=[p[2] for p in parts])
    return out.orderBy(F.col("n_users").desc(), F.col("course_id").asc())


def partner_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct courses per concept, school and teacher, most linked first."""
    ds = Dataset(spark, data_dir)
    out = None
    for kind, table, partner in (
        ("concept", "concept_course", "concept_id"),
        ("school", "course_school", "school_id"),
        ("teacher", "course_teacher", "teacher_id"),
    ):
        one = (
            ds.raw(table)
            .where(F.col(partner).isNotNull())
            .groupBy(F.col(partner).alias("partner_id"))
            .agg(F.count_distinct("course_id").cast("bigint").alias("n_courses"))
            .select(F.lit(kind).alias("kind"), "partner_id", "n_courses")
        )
        out = one if out is None else out.unionByName(one)
    return out.orderBy("kind", F.col("n_courses").desc(), F.col("partner_id").asc())


def enrolment_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many learners took exactly k distinct courses, for every k that occurs."""
    uc = Dataset(spark, data_dir).user_course
    per_user = uc.groupBy("user_id").agg(F.count_distinct("course_id").cast("bigint").alias("k"))
    return profile.unit_histogram(per_user, "k")


def course_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields per course (0 included) and courses per field, from the course table."""
    fields = Dataset(spark, data_dir).fields_per_course
    per_course = profile.array_lengths(fields, "course_id", "fields").select(
        F.lit("course").alias("kind"), F.col("course_id").alias("name"), "n"
    )
    per_field = profile.element_counts(fields, "course_id", "fields", elem="name").select(
        F.lit("field").alias("kind"), "name", "n"
    )
    return per_course.unionByName(per_field)


def enrolments_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct enrolment pairs and learners per normalized gender (known learners only).

    Pairs are counted per learner first, so the join with the profiles is one
    row per learner on both sides whatever a learner's activity.
    """
    ds = Dataset(spark, data_dir)
    per_user = ds.user_course.groupBy("user_id").agg(F.count_distinct("course_id").alias("_pairs"))
    joined = per_user.join(ds.user_gender, "user_id", "inner")
    return joined.groupBy("gender").agg(
        F.sum("_pairs").cast("bigint").alias("n_enrolments"),
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
    )

