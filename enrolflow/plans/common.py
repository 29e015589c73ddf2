"""Shared inputs of the jobs: raw tables, clean links, dictionaries, sequences, splits.

A :class:`Dataset` wraps one folder of input tables.  Every derived table is
built lazily, once per ``Dataset``, from the same definitions, so each job
sees exactly the preparation the others see.  Dictionaries and pruned graphs
are materialised in the shared checkpoint folder when first built.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolflow.functions.text import field_list, id_number, normalized_gender, prefixed
from enrolflow.operators import clean, kg, sequences
from enrolflow.operators.ids import dense_ids, encode
from enrolflow.operators.joins import keep_known
from enrolflow.session import shuffle_parts, store_dir, work_path
from enrolflow.sources.tables import read_named, table_path


def _short(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def content_tag(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> str:
    """Short key of some tables' files, nested ones included: their paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    found = []
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files is not None and files.hasNext():
            st = files.next()
            found.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return _short(",".join(sorted(found)))


#: The tables that learners' sequences and dictionaries come from, and those of the course graph.
BATCH_TABLES = ("user_course", "users", "courses")
GRAPH_TABLES = (*BATCH_TABLES, "course_field", "course_school", "course_teacher", "concept_course", "schools", "teachers")


class Dataset:
    """Lazily derived tables of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tag = _short(data_dir.rstrip("/"))

    # -- locations -----------------------------------------------------
    def out_path(self, *parts: str) -> str:
        """Where this session writes its results for this data set (shared folder)."""
        return work_path(self.spark, "enrolflow", self.tag, *parts)

    def new_path(self, *parts: str) -> str:
        """A folder for one result of this run; a later call leaves it alone."""
        return self.out_path(*parts, f"run={uuid.uuid4().hex[:12]}")

    def store_path(self, *parts: str) -> str:
        """Where this data set's keyed tables, models and streams live; later sessions find them there."""
        return "/".join([store_dir(self.spark), self.tag, *parts])

    def content_tag(self, *tables: str) -> str:
        return content_tag(self.spark, self.data_dir, tables)

    def write(self, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
        """Write ``df`` under ``name`` in a folder of its own and return it read back.

        A later call leaves earlier results readable.
        """
        path = self.new_path(name)
        df.write.format(fmt).save(path)
        return self.spark.read.format(fmt).load(path)

    def materialize(self, df: DataFrame, name: str, tables: tuple[str, ...]) -> DataFrame:
        """A deterministic artifact of ``tables``, written once: reused while their files stay the same,
        else written to a private folder and renamed into place, so readers never see it half-written
        or replaced."""
        path = self.store_path("derived", self.content_tag(*tables), name)
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        fs = target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
            staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
            df.write.mode("errorifexists").parquet(staging)
            fs.mkdirs(target.getParent())
            mine = jvm.org.apache.hadoop.fs.Path(staging)
            # When another writer finished first, keep theirs and drop our own copy.
            if fs.exists(target) or not fs.rename(mine, target):
                fs.delete(mine, True)
        return self.spark.read.parquet(path)

    # -- raw tables ----------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_named(self.spark, self.data_dir, name)

    @cached_property
    def courses(self) -> DataFrame:
        return self.raw("courses")

    @cached_property
    def users(self) -> DataFrame:
        return self.raw("users")

    @cached_property
    def user_course(self) -> DataFrame:
        return self.raw("user_course")

    @cached_property
    def course_names(self) -> DataFrame:
        """One row per course id: the greatest name, then the greatest description."""
        best = F.max(F.struct(F.col("name"), F.col("about")))
        return self.courses.groupBy("course_id").agg(best.alias("_b")).select(
            "course_id", F.col("_b.name").alias("name"), F.col("_b.about").alias("about")
        )

    @cached_property
    def user_gender(self) -> DataFrame:
        """One normalized gender per user id (the smallest of its rows)."""
        return self.users.groupBy("user_id").agg(F.min(normalized_gender("gender")).alias("gender"))

    # -- clean links ---------------------------------------------------
    @cached_property
    def clean_course_school(self) -> DataFrame:
        links = self.raw("course_school").select("course_id", "school_id")
        return clean.clean_links(
            links,
            [("course_id", self.courses, "course_id"), ("school_id", self.raw("schools"), "school_id")],
        )

    @cached_property
    def clean_course_teacher(self) -> DataFrame:
        links = self.raw("course_teacher").select("course_id", "teacher_id")
        return clean.clean_links(
            links,
            [("course_id", self.courses, "course_id"), ("teacher_id", self.raw("teachers"), "teacher_id")],
        )

    @cached_property
    def clean_concept_course(self) -> DataFrame:
        links = self.raw("concept_course").select("course_id", "concept_id")
        return clean.clean_links(links, [("course_id", self.courses, "course_id")])

    @cached_property
    def clean_course_fields(self) -> DataFrame:
        from_courses = clean.explode_json_list(self.courses, "course_id", "field")
        export = self.raw("course_field").select(
            prefixed(F.trim(F.col("course_id")), "C_").alias("course_id"), F.col("field")
        )
        from_export = clean.explode_json_list(export, "course_id", "field")
        merged = clean.merge_links(from_courses, from_export)
        return clean.clean_links(merged, [("course_id", self.courses, "course_id")])

    # -- enrolments and dictionaries ----------------------------------
    @cached_property
    def enrolments(self) -> DataFrame:
        """Clean enrolments E: known user, known course, earliest non-NULL time."""
        return clean.clean_enrolments(self.user_course, self.users, self.courses)

    @cached_property
    def user_dictionary(self) -> DataFrame:
        keys = self.enrolments.select("user_id").distinct()
        return dense_ids(keys, "user_id", order_by=[id_number("user_id", "U_"), "user_id"])

    @cached_property
    def course_dictionary(self) -> DataFrame:
        keys = self.enrolments.select("course_id").distinct()
        return dense_ids(keys, "course_id")

    @cached_property
    def n_courses(self) -> int:
        return int(self.course_dictionary.count())

    @cached_property
    def n_users(self) -> int:
        return int(self.user_dictionary.count())

    @cached_property
    def indexed_enrolments(self) -> DataFrame:
        e = encode(self.enrolments, "user_id", self.user_dictionary, "user_index")
        return encode(e, "course_id", self.course_dictionary, "course_index")

    @cached_property
    def sequences(self) -> DataFrame:
        """Per-learner ordered course lists; checkpointed, since most jobs start from them."""
        enrolments = self.indexed_enrolments
        with shuffle_parts(self.spark, -(-self.user_course.count() // clean.TASK_ROWS)):
            return sequences.user_sequences(enrolments).checkpoint()

    @cached_property
    def splits(self) -> DataFrame:
        return sequences.leave_last_two(self.sequences)

    @cached_property
    def tokens(self) -> DataFrame:
        return sequences.token_history(self.splits)

    @cached_property
    def pairs(self) -> DataFrame:
        return sequences.interaction_pairs(self.splits)

    # -- knowledge graph ----------------------------------------------
    @cached_property
    def kg(self) -> DataFrame:
        return self.course_graph()

    def course_graph(self, *more: DataFrame) -> DataFrame:
        """The triples of all link tables, and those of ``more`` relations."""
        # Heads with at least one enrolment row of a known learner.
        enrolled = keep_known(self.user_course.select("user_id", "course_id"), "user_id", self.users)
        keep_users = enrolled.select("course_id").distinct()
        triples = [
            kg.to_triples(self.clean_concept_course, "course_id", "concept_id", kg.CONCEPT),
            kg.to_triples(self.clean_course_school, "course_id", "school_id", kg.SCHOOL),
            kg.to_triples(self.clean_course_teacher, "course_id", "teacher_id", kg.TEACHER),
            kg.to_triples(self.clean_course_fields, "course_id", "field", kg.FIELD),
            *more,
        ]
        return kg.build_kg(triples, keep_users)

    def pruned_kg(self, min_entities: int = 5, min_rel: int = 25) -> DataFrame:
        key = (min_entities, min_rel)
        cache = self.__dict__.setdefault("_pruned", {})
        if key not in cache:
            cache[key] = kg.prune_kg(self.kg, min_entities, min_rel)[0]
        return cache[key]

    @cached_property
    def relation_dictionary(self) -> DataFrame:
        return kg.relation_ids(self.pruned_kg())

    @cached_property
    def entity_dictionary(self) -> DataFrame:
        return kg.extend_ids(self.course_dictionary, self.pruned_kg())

    @cached_property
    def encoded_kg(self) -> DataFrame:
        return kg.encode_kg(self.pruned_kg(), self.entity_dictionary, self.relation_dictionary)

    @cached_property
    def fields_per_course(self) -> DataFrame:
        """One parsed field list per course id (the greatest field text among its rows)."""
        one = self.courses.groupBy("course_id").agg(F.max("field").alias("field"))
        return one.select("course_id", F.array_distinct(field_list("field")).alias("fields"))
