"""Preparation jobs: clean links, knowledge graph, dictionaries, sequences and splits.

Each public function takes ``(spark, data_dir)`` and returns the job's result
as a DataFrame; jobs whose output is a hand-over artifact also write it to the
data set's folder under the shared checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolflow.functions.text import id_number
from enrolflow.operators import clean
from enrolflow.operators.ids import dense_ids, encode
from enrolflow.operators.joins import keep_known
from enrolflow.operators.kg import kg_summary as summarize_kg
from enrolflow.plans.common import Dataset
from enrolflow.session import fresh_path, shared_dir
from enrolflow.sources.files import read_splits, write_delimited, write_splits
from enrolflow.sources.tables import read_text_fields


def clean_course_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course fields from the course table and the bare-number export, merged and cleaned."""
    ds = Dataset(spark, data_dir)
    return ds.write(ds.clean_course_fields, "clean_course_field")


def clean_course_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course-school links without NULLs, repeats or unknown courses and schools."""
    ds = Dataset(spark, data_dir)
    return ds.write(ds.clean_course_school, "clean_course_school")


def clean_course_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course-teacher links without NULLs, repeats or unknown courses and teachers."""
    ds = Dataset(spark, data_dir)
    return ds.write(ds.clean_course_teacher, "clean_course_teacher")


def clean_concept_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept-course links without NULLs, repeats or unknown courses."""
    ds = Dataset(spark, data_dir)
    return ds.write(ds.clean_concept_course, "clean_concept_course")


def courses_with_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with its field column replaced by the sorted set of clean fields."""
    ds = Dataset(spark, data_dir)
    names = ds.courses.groupBy("course_id").agg(F.max("name").alias("name"))
    return clean.attach_attribute_set(names, ds.clean_course_fields, "course_id", "field", "fields")


def n_core_enrolments(spark: SparkSession, data_dir: str, min_user: int = 5, min_course: int = 5) -> DataFrame:
    """Enrolments of users and courses with at least the minimum counts, to a fixpoint."""
    ds = Dataset(spark, data_dir)
    kept, _ = clean.n_core(ds.enrolments, min_user, min_course)
    return ds.write(kept.select("user_id", "course_id", "enroll_time"), f"n_core_{min_user}_{min_course}")


def build_knowledge_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """(head, relation, tail) triples of enrolled courses from the clean links."""
    ds = Dataset(spark, data_dir)
    return ds.write(ds.kg, "triples")


def prune_knowledge_graph(spark: SparkSession, data_dir: str, min_entities: int = 5, min_rel: int = 25) -> DataFrame:
    """The graph after dropping rare tails, then rare relations, until stable."""
    ds = Dataset(spark, data_dir)
    return ds.write(ds.pruned_kg(min_entities, min_rel), f"pruned_triples_{min_entities}_{min_rel}")


def kg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples, distinct tails and distinct heads per relation of the pruned graph."""
    return summarize_kg(Dataset(spark, data_dir).pruned_kg())


def users_with_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners of dated enrolments in known courses, ranked by id number, with gender.

    Learners without a profile row are kept with a NULL gender.
    """
    ds = Dataset(spark, data_dir)
    dated = ds.user_course.where(F.col("enroll_time").isNotNull()).select("user_id", "course_id")
    known = keep_known(dated, "course_id", ds.courses).select("user_id").distinct()
    ids = dense_ids(known, "user_id", order_by=[id_number("user_id", "U_"), "user_id"])
    out = ids.select(F.col("org_id").alias("user_id"), F.col("remap_id").alias("user_index"))
    return out.join(ds.user_gender, "user_id", "left")


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free learner ids in order of the number in the id."""
    ds = Dataset(spark, data_dir)
    out = ds.user_dictionary
    write_delimited(out, ds.new_path("user_map"), sep=",", header=False)
    return out


def course_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free course ids in course-id order."""
    ds = Dataset(spark, data_dir)
    out = ds.course_dictionary
    write_delimited(out, ds.new_path("course_map"), sep=",", header=False)
    return out


def relation_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relation ids of the pruned graph in name order."""
    ds = Dataset(spark, data_dir)
    out = ds.relation_dictionary
    write_delimited(out, ds.new_path("relation_map"), sep=",", header=False)
    return out


def entity_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses keep their ids; other graph tails are numbered after them."""
    ds = Dataset(spark, data_dir)
    out = ds.entity_dictionary
    write_delimited(out, ds.new_path("entity_map"), sep=",", header=False)
    return out


def encode_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer pruned triples, -1 where a name has no id; also written as a TSV."""
    ds = Dataset(spark, data_dir)
    out = ds.encoded_kg
    write_delimited(out.select("h_id", "r_id", "t_id"), ds.new_path("kg_final"), sep="\t", header=False)
    return out


def encode_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct enrolment pair with its earliest time and integer ids (-1 unknown)."""
    return _encoded_enrolments(Dataset(spark, data_dir))


def _encoded_enrolments(ds: Dataset) -> DataFrame:
    pairs = clean.first_enrolments(ds.user_course)
    out = encode(pairs, "user_id", ds.user_dictionary, "user_index")
    out = encode(out, "course_id", ds.course_dictionary, "course_index")
    out = out.select("user_id", "course_id", "enroll_time", "user_index", "course_index")
    return ds.write(out, "mapped_enrolments")


def user_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's course indexes in time order (ties by course index)."""
    return Dataset(spark, data_dir).sequences


def split_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-last-two split; also written as train, validation and test files."""
    ds = Dataset(spark, data_dir)
    splits = ds.splits
    write_splits(splits, ds.new_path("splits"))
    return splits


def write_prepared_files(ds: Dataset, folder: str) -> None:
    """Write the three split files and ``learners``: lines of user id, user index and gender, parted by tabs."""
    write_splits(ds.splits, folder)
    learners = ds.user_dictionary.select(F.col("org_id").alias("user_id"), F.col("remap_id").cast("string").alias("user_index")).join(ds.user_gender, "user_id", "left")
    learners.select(F.concat_ws("\t", "user_id", "user_index", F.coalesce("gender", F.lit("")))).write.text(f"{folder.rstrip('/')}/learners")


def read_prepared_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per learner with splits: user_id, user_index, gender, train, val_label, test_label."""
    learners = read_text_fields(spark, f"{folder.rstrip('/')}/learners", {"user_id": 0, "user_index": 1, "gender": 2})
    typed = learners.select("user_id", F.col("user_index").cast("bigint").alias("user_index"), F.nullif("gender", F.lit("")).alias("gender"))
    return typed.join(read_splits(spark, folder), "user_index").select("user_id", "user_index", "gender", "train", "val_label", "test_label")


def load_prepared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared files of a training session, then start from them alone."""
    folder = fresh_path(spark, "prepared", "files")
    write_prepared_files(Dataset(spark, data_dir), folder)
    return read_prepared_files(spark, folder)


def _concurrently(steps: dict[str, Callable[[], object]], workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions from a small thread pool and return their results by name.

    Each step here is a small job over a catalog table or a dictionary; run
    one after another they leave most task slots idle, while the scheduler
    happily interleaves independent jobs submitted from several threads.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(steps)))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation: keyed loads, clean links, pruned graph, dictionaries,
    integer triples, mapped enrolments and the split files; returns row counts per artifact.

    Every artifact is written from deterministic inputs to a folder of its run, so
    a rerun after a stop writes the same files again.  Independent steps are
    submitted together: the keyed loads and clean links first, then the
    learner and course dictionaries with the pruned graph, then the entity and
    relation dictionaries, mapped enrolments and splits, last the integer graph.
    """
    from enrolflow.plans import catalog

    shared_dir(spark)
    ds = Dataset(spark, data_dir)
    loads = (
        catalog.load_courses, catalog.load_users, catalog.load_enrolments, catalog.load_teachers,
        catalog.load_schools, catalog.load_course_school, catalog.load_course_teacher,
        catalog.load_concept_course, catalog.load_course_field,
    )
    first: dict[str, Callable[[], object]] = {load.__name__: partial(load, spark, data_dir) for load in loads}
    for name in ("clean_course_school", "clean_course_teacher", "clean_concept_course"):
        first[name] = partial(lambda n: ds.write(getattr(ds, n), n), name)
    first["clean_course_field"] = lambda: ds.write(ds.clean_course_fields, "clean_course_field")
    _concurrently(first)

    counts: dict[str, int] = {}
    _ = ds.enrolments  # defined once here, then shared by both dictionaries
    second = {
        "user_dictionary": lambda: ds.write(ds.user_dictionary, "user_dictionary").count(),
        "course_dictionary": lambda: ds.write(ds.course_dictionary, "course_dictionary").count(),
        "pruned_graph": lambda: ds.pruned_kg().count(),
    }
    done = _concurrently(second)
    counts["user_dictionary"] = done["user_dictionary"]
    counts["course_dictionary"] = done["course_dictionary"]

    third = {
        "entity_dictionary": lambda: ds.write(ds.entity_dictionary, "entity_dictionary").count(),
        "relation_dictionary": lambda: ds.write(ds.relation_dictionary, "relation_dictionary").count(),
        "enrolments": lambda: _encoded_enrolments(ds).count(),
        "splits": lambda: write_splits(ds.splits, ds.new_path("splits")),
    }
    done = _concurrently(third)
    for name in ("entity_dictionary", "relation_dictionary", "enrolments"):
        counts[name] = done[name]
    for part in ("train", "validation", "test"):
        counts[part] = done["splits"][part]
    counts["kg_final"] = ds.write(ds.encoded_kg, "kg_final").count()
    order = ["user_dictionary", "course_dictionary", "entity_dictionary", "relation_dictionary", "kg_final",
             "enrolments", "train", "validation", "test"]
    return spark.createDataFrame(
        [(k, int(counts[k])) for k in order], "artifact string, row_count bigint"
    )
