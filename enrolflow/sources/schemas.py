"""Explicit schemas of every input table; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in names])


COURSES = _strings("course_id", "name", "field", "prerequisites", "about", "name_vn", "about_vn")
USERS = _strings("user_id", "name", "gender", "year_of_birth", "school")
USER_COURSE = T.StructType(
    [
        T.StructField("user_id", S, True),
        T.StructField("course_id", S, True),
        T.StructField("enroll_time", T.TimestampNTZType(), True),
    ]
)
TEACHERS = _strings("teacher_id", "name", "name_en", "about", "job_title", "org_name")
SCHOOLS = _strings("school_id", "name", "name_en", "sign", "about", "motto")
COURSE_SCHOOL = _strings("course_id", "school_id")
COURSE_TEACHER = _strings("course_id", "teacher_id")
COURSE_FIELD = _strings("course_id", "field")
CONCEPT_COURSE = _strings("concept_id", "course_id")
INTERACT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("line", S, True),
    ]
)
LIVE_RESULTS = T.StructType(
    [
        T.StructField("result_id", T.LongType(), True),
        T.StructField("user_id", S, True),
        T.StructField("top5_courses", T.ArrayType(S, True), True),
        T.StructField("loss", T.DoubleType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)
FM_WEIGHTS = T.StructType(
    [
        T.StructField("feature", S, True),
        T.StructField("weight", T.DoubleType(), True),
        T.StructField("factors", T.ArrayType(T.FloatType(), True), True),
    ]
)

# The stream envelope: {"result": {"user_id": ..., "course_id": ...}}.
ENVELOPE = T.StructType(
    [
        T.StructField(
            "result",
            T.StructType([T.StructField("user_id", S, True), T.StructField("course_id", S, True)]),
            True,
        )
    ]
)

TABLES: dict[str, T.StructType] = {
    "courses": COURSES,
    "users": USERS,
    "user_course": USER_COURSE,
    "teachers": TEACHERS,
    "schools": SCHOOLS,
    "course_school": COURSE_SCHOOL,
    "course_teacher": COURSE_TEACHER,
    "course_field": COURSE_FIELD,
    "concept_course": CONCEPT_COURSE,
    "interact_lines": INTERACT_LINES,
    "live_results": LIVE_RESULTS,
    "fm_weights": FM_WEIGHTS,
}

# Key columns of the keyed tables.
KEYS: dict[str, tuple[str, ...]] = {
    "courses": ("course_id",),
    "users": ("user_id",),
    "user_course": ("user_id", "course_id"),
    "teachers": ("teacher_id",),
    "schools": ("school_id",),
    "course_school": ("course_id", "school_id"),
    "course_teacher": ("course_id", "teacher_id"),
    "course_field": ("course_id",),
    "concept_course": ("concept_id", "course_id"),
}
