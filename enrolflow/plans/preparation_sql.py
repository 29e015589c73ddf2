"""Reference SQL (DuckDB dialect) stating what the preparation jobs return.

The statements share CTE fragments: clean enrolments, dictionaries, clean
links, the graph and its pruning.  Fixpoint loops are unrolled for a number
of rounds; rounds after convergence change nothing.
"""

from enrolflow.plans.catalog_sql import JSON_FIELDS

PRUNE_ROUNDS = 12

USER_NUMBER = "TRY_CAST(CASE WHEN regexp_full_match({c}, 'U_[0-9]+') THEN substr({c}, 3) END AS BIGINT)"

ENROLMENTS_CTE = """
E AS (
  SELECT user_id, course_id, min(enroll_time) AS enroll_time FROM user_course
  WHERE enroll_time IS NOT NULL
    AND user_id IN (SELECT user_id FROM users) AND course_id IN (SELECT course_id FROM courses)
  GROUP BY user_id, course_id
)"""

DICTIONARIES_CTE = ENROLMENTS_CTE + f""",
UD AS (
  SELECT user_id AS org_id,
         (row_number() OVER (ORDER BY {USER_NUMBER.format(c='user_id')} NULLS LAST, user_id) - 1)::BIGINT AS remap_id
  FROM (SELECT DISTINCT user_id FROM E)
),
CD AS (
  SELECT course_id AS org_id, (row_number() OVER (ORDER BY course_id) - 1)::BIGINT AS remap_id
  FROM (SELECT DISTINCT course_id FROM E)
)"""

SEQUENCES_CTE = DICTIONARIES_CTE + """,
IE AS (
  SELECT u.remap_id AS user_index, c.remap_id AS course_index, E.enroll_time
  FROM E JOIN UD u ON E.user_id = u.org_id JOIN CD c ON E.course_id = c.org_id
),
SEQ AS (
  SELECT user_index, list(course_index ORDER BY enroll_time, course_index) AS courses FROM IE GROUP BY user_index
),
SPLIT AS (
  SELECT user_index, courses[1:len(courses) - 2] AS train, courses[len(courses) - 1] AS val_label,
         courses[len(courses)] AS test_label
  FROM SEQ WHERE len(courses) >= 3
)"""

LINKS_CTE = f"""
CCS AS (
  SELECT DISTINCT course_id, school_id FROM course_school
  WHERE course_id IS NOT NULL AND school_id IS NOT NULL
    AND course_id IN (SELECT course_id FROM courses) AND school_id IN (SELECT school_id FROM schools)
),
CCT AS (
  SELECT DISTINCT course_id, teacher_id FROM course_teacher
  WHERE course_id IS NOT NULL AND teacher_id IS NOT NULL
    AND course_id IN (SELECT course_id FROM courses) AND teacher_id IN (SELECT teacher_id FROM teachers)
),
CCC AS (
  SELECT DISTINCT course_id, concept_id FROM concept_course
  WHERE course_id IS NOT NULL AND concept_id IS NOT NULL AND course_id IN (SELECT course_id FROM courses)
),
FSRC AS (
  SELECT course_id, field FROM courses
  UNION ALL SELECT 'C_' || trim(course_id), field FROM course_field
),
CCF AS (
  SELECT DISTINCT course_id, fld AS field FROM (
    SELECT course_id, unnest({JSON_FIELDS.format(c='field')}) AS fld FROM FSRC
  ) WHERE course_id IN (SELECT course_id FROM courses)
)"""

KG_CTE = LINKS_CTE + """,
KG AS (
  SELECT DISTINCT h, r, t FROM (
    SELECT course_id AS h, 'course.concept' AS r, concept_id AS t FROM CCC
    UNION ALL SELECT course_id, 'course.school', school_id FROM CCS
    UNION ALL SELECT course_id, 'course.teacher', teacher_id FROM CCT
    UNION ALL SELECT course_id, 'course.field', field FROM CCF
  ) WHERE h IN (SELECT course_id FROM user_course WHERE user_id IN (SELECT user_id FROM users))
)"""


def _prune_cte(min_entities: int, min_rel: int, rounds: int = PRUNE_ROUNDS) -> str:
    parts = []
    prev = "KG"
    for i in range(1, rounds + 1):
        parts.append(
            f"P{i}T AS (SELECT * FROM {prev} WHERE t IN (SELECT t FROM {prev} GROUP BY t HAVING count(*) >= {min_entities}))"
        )
        parts.append(
            f"P{i} AS (SELECT * FROM P{i}T WHERE r IN (SELECT r FROM P{i}T GROUP BY r HAVING count(*) >= {min_rel}))"
        )
        prev = f"P{i}"
    parts.append(f"PK AS (SELECT DISTINCT h, r, t FROM {prev})")
    return ",\n".join(parts)


PRUNED_CTE = KG_CTE + ",\n" + _prune_cte(5, 25)

ENCODED_KG_CTE = PRUNED_CTE + ",\n" + DICTIONARIES_CTE + """,
RD AS (SELECT r AS org_id, (row_number() OVER (ORDER BY r) - 1)::BIGINT AS remap_id FROM (SELECT DISTINCT r FROM PK)),
ED AS (
  SELECT org_id, remap_id FROM CD
  UNION ALL
  SELECT t, ((SELECT count(*) FROM CD) + row_number() OVER (ORDER BY t) - 1)::BIGINT
  FROM (SELECT DISTINCT t FROM PK WHERE t NOT IN (SELECT org_id FROM CD))
),
EKG AS (
  SELECT PK.h, PK.r, PK.t, coalesce(eh.remap_id, -1)::BIGINT AS h_id, coalesce(rd.remap_id, -1)::BIGINT AS r_id,
         coalesce(et.remap_id, -1)::BIGINT AS t_id
  FROM PK LEFT JOIN ED eh ON PK.h = eh.org_id LEFT JOIN ED et ON PK.t = et.org_id LEFT JOIN RD rd ON PK.r = rd.org_id
)"""

MAPPED_CTE = DICTIONARIES_CTE + """,
ME AS (
  SELECT p.user_id, p.course_id, p.enroll_time, coalesce(u.remap_id, -1)::BIGINT AS user_index,
         coalesce(c.remap_id, -1)::BIGINT AS course_index
  FROM (SELECT user_id, course_id, min(enroll_time) AS enroll_time FROM user_course GROUP BY user_id, course_id) p
  LEFT JOIN UD u ON p.user_id = u.org_id LEFT JOIN CD c ON p.course_id = c.org_id
)"""

CLEAN_COURSE_SCHOOL_SQL = f"WITH {LINKS_CTE} SELECT course_id, school_id FROM CCS"
CLEAN_COURSE_TEACHER_SQL = f"WITH {LINKS_CTE} SELECT course_id, teacher_id FROM CCT"
CLEAN_CONCEPT_COURSE_SQL = f"WITH {LINKS_CTE} SELECT course_id, concept_id FROM CCC"
CLEAN_COURSE_FIELDS_SQL = f"WITH {LINKS_CTE} SELECT course_id, field FROM CCF"

COURSES_WITH_FIELDS_SQL = f"""
WITH {LINKS_CTE},
N AS (SELECT course_id, max(name) AS name FROM courses GROUP BY course_id),
S AS (SELECT course_id, list_sort(list(DISTINCT field)) AS fields FROM CCF GROUP BY course_id)
SELECT N.course_id, N.name, S.fields FROM N LEFT JOIN S ON N.course_id = S.course_id
"""


def _n_core_sql(min_user: int, min_course: int, rounds: int = PRUNE_ROUNDS) -> str:
    parts = [ENROLMENTS_CTE.strip()]
    prev = "E"
    for i in range(1, rounds + 1):
        parts.append(
            f"N{i} AS (SELECT * FROM {prev} "
            f"WHERE user_id IN (SELECT user_id FROM {prev} GROUP BY user_id HAVING count(*) >= {min_user}) "
            f"AND course_id IN (SELECT course_id FROM {prev} GROUP BY course_id HAVING count(*) >= {min_course}))"
        )
        prev = f"N{i}"
    return "WITH " + ",\n".join(parts) + f"\nSELECT user_id, course_id, enroll_time FROM {prev}"


N_CORE_ENROLMENTS_SQL = _n_core_sql(5, 5)

BUILD_KNOWLEDGE_GRAPH_SQL = f"WITH {KG_CTE} SELECT h, r, t FROM KG"
PRUNE_KNOWLEDGE_GRAPH_SQL = f"WITH {PRUNED_CTE} SELECT h, r, t FROM PK"
KG_SUMMARY_SQL = f"""WITH {PRUNED_CTE}
SELECT r, count(*)::BIGINT AS n_triples, count(DISTINCT t)::BIGINT AS n_tails, count(DISTINCT h)::BIGINT AS n_heads
FROM PK GROUP BY r"""

USERS_WITH_GENDER_SQL = f"""
WITH U AS (
  SELECT DISTINCT user_id FROM user_course
  WHERE enroll_time IS NOT NULL AND course_id IN (SELECT course_id FROM courses)
),
R AS (
  SELECT user_id, (row_number() OVER (ORDER BY {USER_NUMBER.format(c='user_id')} NULLS LAST, user_id) - 1)::BIGINT AS user_index
  FROM U
),
G AS (
  SELECT user_id, min(CASE WHEN lower(trim(gender)) IN ('male', 'female') THEN lower(trim(gender)) ELSE 'unknown' END) AS gender
  FROM users GROUP BY user_id
)
SELECT R.user_id, R.user_index, G.gender FROM R LEFT JOIN G ON R.user_id = G.user_id
"""

USER_DICTIONARY_SQL = f"WITH {DICTIONARIES_CTE} SELECT org_id, remap_id FROM UD"
COURSE_DICTIONARY_SQL = f"WITH {DICTIONARIES_CTE} SELECT org_id, remap_id FROM CD"
RELATION_DICTIONARY_SQL = f"WITH {ENCODED_KG_CTE} SELECT org_id, remap_id FROM RD"
ENTITY_DICTIONARY_SQL = f"WITH {ENCODED_KG_CTE} SELECT org_id, remap_id FROM ED"
ENCODE_KG_SQL = f"WITH {ENCODED_KG_CTE} SELECT * FROM EKG"
ENCODE_ENROLMENTS_SQL = f"WITH {MAPPED_CTE} SELECT * FROM ME"
USER_SEQUENCES_SQL = f"WITH {SEQUENCES_CTE} SELECT user_index, courses, len(courses)::BIGINT AS n FROM SEQ"
SPLIT_SEQUENCES_SQL = f"WITH {SEQUENCES_CTE} SELECT * FROM SPLIT"

PREPARE_TRAINING_DATA_SQL = f"""
WITH {ENCODED_KG_CTE.replace(DICTIONARIES_CTE, SEQUENCES_CTE)},
ME AS (SELECT DISTINCT user_id, course_id FROM user_course)
SELECT 'user_dictionary' AS artifact, (SELECT count(*) FROM UD)::BIGINT AS row_count
UNION ALL SELECT 'course_dictionary', (SELECT count(*) FROM CD)::BIGINT
UNION ALL SELECT 'entity_dictionary', (SELECT count(*) FROM ED)::BIGINT
UNION ALL SELECT 'relation_dictionary', (SELECT count(*) FROM RD)::BIGINT
UNION ALL SELECT 'kg_final', (SELECT count(*) FROM EKG)::BIGINT
UNION ALL SELECT 'enrolments', (SELECT count(*) FROM ME)::BIGINT
UNION ALL SELECT 'train', (SELECT count(*) FROM SPLIT)::BIGINT
UNION ALL SELECT 'validation', (SELECT count(*) FROM SPLIT)::BIGINT
UNION ALL SELECT 'test', (SELECT count(*) FROM SPLIT)::BIGINT
"""
