"""Reference SQL (DuckDB dialect) stating what the catalog jobs return.

Each constant is one statement over the input tables registered as views
under their own names.  The tests run it next to the Spark job and compare.
Where a job may pick any one row of a key, the statement fixes the choice the
job makes: the greatest row, with NULL below every value.
"""


def _greatest_row(table: str, key: str, cols: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in cols)
    select = ", ".join([key, *cols])
    return f"""
SELECT {select} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
  FROM {table} WHERE {key} IS NOT NULL
) WHERE rn = 1
"""


def _distinct_pairs(table: str, a: str, b: str) -> str:
    return f"SELECT DISTINCT {a}, {b} FROM {table} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"


LOAD_COURSES_SQL = _greatest_row(
    "courses", "course_id", ["name", "field", "prerequisites", "about", "name_vn", "about_vn"]
)
LOAD_USERS_SQL = _greatest_row("users", "user_id", ["name", "gender", "year_of_birth", "school"])
LOAD_TEACHERS_SQL = _greatest_row("teachers", "teacher_id", ["name", "name_en", "about", "job_title", "org_name"])
LOAD_SCHOOLS_SQL = _greatest_row("schools", "school_id", ["name", "name_en", "sign", "about", "motto"])
LOAD_COURSE_FIELD_SQL = _greatest_row("course_field", "course_id", ["field"])
LOAD_ENROLMENTS_SQL = """
SELECT user_id, course_id, min(enroll_time) AS enroll_time
FROM user_course WHERE user_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY user_id, course_id
"""
LOAD_COURSE_SCHOOL_SQL = _distinct_pairs("course_school", "course_id", "school_id")
LOAD_COURSE_TEACHER_SQL = _distinct_pairs("course_teacher", "course_id", "teacher_id")
LOAD_CONCEPT_COURSE_SQL = _distinct_pairs("concept_course", "concept_id", "course_id")

TRAINED_COURSE_CATALOG_SQL = """
SELECT course_id, max(name) AS name FROM courses
WHERE course_id IN (SELECT substr(feature, 8) FROM fm_weights WHERE starts_with(feature, 'course:'))
GROUP BY course_id
"""

COURSE_MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_count, "
    f"count_if({c} IN ('', '[]'))::BIGINT AS sentinel_count, "
    f"(count_if({c} IS NULL) + count_if({c} IN ('', '[]')))::BIGINT AS missing_count FROM courses"
    for c in ["course_id", "name", "field", "prerequisites", "about", "name_vn", "about_vn"]
)

DUPLICATE_ENROLMENT_ROWS_SQL = """
SELECT user_id, course_id, enroll_time, count(*)::BIGINT AS occurrences
FROM user_course GROUP BY user_id, course_id, enroll_time HAVING count(*) > 1
"""

BIRTH_YEAR_SUMMARY_SQL = """
WITH y AS (
  SELECT user_id, max(CASE WHEN regexp_full_match(trim(year_of_birth), '[0-9]+')
                        AND TRY_CAST(trim(year_of_birth) AS INTEGER) BETWEEN 1900 AND 2025
                       THEN TRY_CAST(trim(year_of_birth) AS INTEGER) END) AS year
  FROM users GROUP BY user_id
)
SELECT count(year)::BIGINT AS n, avg(year)::DOUBLE AS mean_year, stddev_samp(year)::DOUBLE AS stddev_year,
       min(year)::INTEGER AS min_year, max(year)::INTEGER AS max_year
FROM y
"""

LINK_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS link_table, count(*)::BIGINT AS row_count, count(DISTINCT {a})::BIGINT AS left_distinct, "
    f"count(DISTINCT {b})::BIGINT AS right_distinct FROM {t}"
    for t, a, b in [
        ("course_school", "course_id", "school_id"),
        ("course_teacher", "course_id", "teacher_id"),
        ("concept_course", "concept_id", "course_id"),
        ("course_field", "course_id", "field"),
    ]
)

COURSE_DEGREES_SQL = """
WITH c AS (SELECT DISTINCT course_id FROM courses)
SELECT c.course_id,
  coalesce((SELECT count(DISTINCT concept_id) FROM concept_course x WHERE x.course_id = c.course_id), 0)::BIGINT AS n_concepts,
  coalesce((SELECT count(DISTINCT school_id) FROM course_school x WHERE x.course_id = c.course_id), 0)::BIGINT AS n_schools,
  coalesce((SELECT count(DISTINCT teacher_id) FROM course_teacher x WHERE x.course_id = c.course_id), 0)::BIGINT AS n_teachers,
  coalesce((SELECT count(DISTINCT user_id) FROM user_course x WHERE x.course_id = c.course_id), 0)::BIGINT AS n_users
FROM c ORDER BY n_users DESC, course_id
"""

PARTNER_DEGREES_SQL = """
SELECT * FROM (
  SELECT 'concept' AS kind, concept_id AS partner_id, count(DISTINCT course_id)::BIGINT AS n_courses
  FROM concept_course WHERE concept_id IS NOT NULL GROUP BY concept_id
  UNION ALL
  SELECT 'school', school_id, count(DISTINCT course_id)::BIGINT FROM course_school WHERE school_id IS NOT NULL GROUP BY school_id
  UNION ALL
  SELECT 'teacher', teacher_id, count(DISTINCT course_id)::BIGINT FROM course_teacher WHERE teacher_id IS NOT NULL GROUP BY teacher_id
) ORDER BY kind, n_courses DESC, partner_id
"""

ENROLMENT_COUNT_HISTOGRAM_SQL = """
SELECT k, count(*)::BIGINT AS n_users FROM (
  SELECT user_id, count(DISTINCT course_id)::BIGINT AS k FROM user_course GROUP BY user_id
) GROUP BY k
"""

# Parsed, trimmed, lower-cased, non-empty elements of a JSON list of strings.
JSON_FIELDS = (
    "list_filter(list_transform(CASE WHEN json_valid({c}) AND json_type({c}::JSON) = 'ARRAY' "
    "THEN from_json({c}::JSON, '[\"VARCHAR\"]') END, lambda x: lower(trim(x))), lambda x: x IS NOT NULL AND x <> '')"
)

COURSE_FIELD_COUNTS_SQL = f"""
WITH one AS (SELECT course_id, max(field) AS field FROM courses GROUP BY course_id),
f AS (SELECT course_id, list_distinct(coalesce({JSON_FIELDS.format(c='field')}, [])) AS fields FROM one)
SELECT 'course' AS kind, course_id AS name, len(fields)::BIGINT AS n FROM f
UNION ALL
SELECT 'field', fld, count(DISTINCT course_id)::BIGINT FROM (SELECT course_id, unnest(fields) AS fld FROM f) GROUP BY fld
"""

ENROLMENTS_BY_GENDER_SQL = """
WITH g AS (
  SELECT user_id, min(CASE WHEN lower(trim(gender)) IN ('male', 'female') THEN lower(trim(gender)) ELSE 'unknown' END) AS gender
  FROM users GROUP BY user_id
),
p AS (SELECT DISTINCT user_id, course_id FROM user_course)
SELECT g.gender, count(*)::BIGINT AS n_enrolments, count(DISTINCT p.user_id)::BIGINT AS n_users
FROM p JOIN g ON p.user_id = g.user_id GROUP BY g.gender
"""
