"""Reference SQL (DuckDB dialect) for the training-data and serving jobs.

Full-catalog statements enumerate every (learner, course) pair, which is fine
for a reference on small tables; the Spark jobs never materialise that set
except where the result itself is that set.
"""

from enrolflow.plans.preparation_sql import DICTIONARIES_CTE, ENCODED_KG_CTE, SEQUENCES_CTE


def window_sql(arr: str, length: int) -> str:
    """Last ``length`` elements of ``arr``, left-padded with 0."""
    tail = f"{arr}[greatest(len({arr}) - {length} + 1, 1):len({arr})]"
    pad = f"list_transform(range(greatest({length} - len({arr}), 0)), lambda x: 0::BIGINT)"
    return f"list_concat({pad}, {tail})"


TOKENS_CTE = SEQUENCES_CTE + """,
TOK AS (
  SELECT user_index, list_transform(train, lambda x: x + 1) AS train_tokens,
         list_concat(list_transform(train, lambda x: x + 1), [val_label + 1, test_label + 1]) AS full_tokens
  FROM SPLIT
)"""

TOKEN_HISTORY_SQL = f"WITH {TOKENS_CTE} SELECT user_index, train_tokens, full_tokens FROM TOK"

INTERACTION_PAIRS_SQL = f"""WITH {SEQUENCES_CTE}
SELECT DISTINCT user_index, course_index, split FROM (
  SELECT user_index, unnest(train) AS course_index, 'train' AS split FROM SPLIT
  UNION ALL SELECT user_index, val_label, 'validation' FROM SPLIT
  UNION ALL SELECT user_index, test_label, 'test' FROM SPLIT
)"""

CONTEXT_WINDOWS_SQL = f"""WITH {TOKENS_CTE},
N AS (SELECT count(*) AS n FROM CD)
SELECT user_index,
  {window_sql('train_tokens', 15)} AS val_context,
  {window_sql('list_concat(train_tokens, [full_tokens[len(full_tokens) - 1]])', 15)} AS test_context,
  {window_sql('list_concat(full_tokens, [(SELECT n FROM N) + 1])', 15)} AS predict_context
FROM TOK"""

UNSEEN_COURSES_SQL = f"""WITH {SEQUENCES_CTE}
SELECT s.user_index, c.remap_id AS course_index FROM SEQ s, CD c WHERE NOT list_contains(s.courses, c.remap_id)"""

DATASET_STATS_SQL = f"""WITH {ENCODED_KG_CTE.replace(DICTIONARIES_CTE, SEQUENCES_CTE)},
TP AS (SELECT DISTINCT user_index, unnest(train) AS course_index FROM SPLIT)
SELECT (SELECT coalesce(max(remap_id) + 1, 0) FROM UD)::BIGINT AS n_users,
       (SELECT coalesce(max(remap_id) + 1, 0) FROM CD)::BIGINT AS n_courses,
       (SELECT coalesce(max(remap_id) + 1, 0) FROM ED)::BIGINT AS n_entities,
       (SELECT count(*) FROM RD)::BIGINT AS n_relations,
       (SELECT count(*) FROM PK)::BIGINT AS n_triples,
       (SELECT count(*) FROM TP)::BIGINT AS n_train,
       (SELECT count(*) FROM SPLIT)::BIGINT AS n_test"""

# Model sides of fm_weights.
WEIGHTS_CTE = """
BIAS AS (SELECT coalesce(sum(weight), 0) AS b FROM fm_weights WHERE feature = 'bias'),
UW AS (SELECT substr(feature, 6) AS user_id, weight AS w, factors::DOUBLE[] AS v FROM fm_weights WHERE starts_with(feature, 'user:')),
CW AS (SELECT substr(feature, 8) AS course_id, weight AS w, factors::DOUBLE[] AS v FROM fm_weights WHERE starts_with(feature, 'course:'))"""

SCORE = "(SELECT b FROM BIAS) + coalesce(uw.w, 0) + coalesce(cw.w, 0) + coalesce(list_dot_product(uw.v, cw.v), 0)"

FM_SCORE_PAIRS_SQL = f"""WITH {WEIGHTS_CTE},
P AS (SELECT DISTINCT user_id, course_id FROM user_course)
SELECT P.user_id, P.course_id, ({SCORE})::DOUBLE AS score
FROM P LEFT JOIN UW uw ON P.user_id = uw.user_id LEFT JOIN CW cw ON P.course_id = cw.course_id"""

FULL_RANK_CTE = f"""WITH {SEQUENCES_CTE}, {WEIGHTS_CTE},
SU AS (
  SELECT s.user_index, u.org_id AS user_id, list_concat(s.train, [s.val_label, s.test_label]) AS seen, s.test_label AS target
  FROM SPLIT s JOIN UD u ON s.user_index = u.remap_id
),
CAND AS (
  SELECT su.user_index, su.user_id, cd.remap_id AS course_index, cd.org_id AS course_id,
         (cd.remap_id = su.target)::INTEGER AS label, ({SCORE})::DOUBLE AS score
  FROM SU su JOIN CD cd ON (NOT list_contains(su.seen, cd.remap_id) OR cd.remap_id = su.target)
  LEFT JOIN UW uw ON su.user_id = uw.user_id LEFT JOIN CW cw ON cd.org_id = cw.course_id
),
RANKS AS (
  SELECT t.user_id, t.course_id AS test_course, t.score,
         (1 + count_if(c.score > t.score) + count_if(c.score = t.score AND c.course_index < t.course_index))::BIGINT AS rank,
         count(*)::BIGINT AS n_candidates
  FROM CAND t JOIN CAND c ON t.user_index = c.user_index
  WHERE t.label = 1
  GROUP BY t.user_id, t.course_id, t.score, t.course_index
)"""

FULL_RANK_TEST_COURSE_SQL = FULL_RANK_CTE + " SELECT * FROM RANKS"

RANKING_METRICS_SQL = FULL_RANK_CTE + """,
K AS (SELECT unnest([1, 5, 10]) AS k),
PER AS (SELECT K.k, CASE WHEN r.rank <= K.k THEN 1.0 ELSE 0.0 END AS hit, r.rank FROM K, RANKS r)
SELECT K.k::INTEGER AS k,
  coalesce(avg(hit), 0)::DOUBLE AS hit_rate,
  coalesce(avg(hit / K.k), 0)::DOUBLE AS precision,
  coalesce(avg(hit), 0)::DOUBLE AS recall,
  coalesce(avg(hit / log2(rank + 1)), 0)::DOUBLE AS ndcg,
  coalesce(avg(hit / rank), 0)::DOUBLE AS ap,
  coalesce(avg(CASE WHEN hit > 0 THEN 2 * (hit / K.k) * hit / (hit / K.k + hit) ELSE 0 END), 0)::DOUBLE AS f1,
  count(rank)::BIGINT AS n_users
FROM K LEFT JOIN PER ON K.k = PER.k GROUP BY K.k"""

CLASSIFICATION_METRICS_SQL = FULL_RANK_CTE + """,
R AS (
  SELECT label, score, rank() OVER (ORDER BY score) AS r0, count(*) OVER (PARTITION BY score) AS ties,
         least(greatest(1 / (1 + exp(-score)), 1e-15), 1 - 1e-15) AS p
  FROM CAND
),
S AS (
  SELECT count(*) AS n, sum(label) AS npos, sum(CASE WHEN label = 1 THEN r0 + (ties - 1) / 2.0 END) AS rsum,
         avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS ll
  FROM R
)
SELECT (CASE WHEN npos = 0 OR npos = n THEN 0
             ELSE (rsum - npos * (npos + 1) / 2.0) / (npos * (n - npos)) END)::DOUBLE AS auc,
       coalesce(ll, 0)::DOUBLE AS log_loss, n::BIGINT AS n_rows, coalesce(npos, 0)::BIGINT AS n_positive
FROM S"""

RECS_CTE = f"""WITH {DICTIONARIES_CTE}, {WEIGHTS_CTE},
C AS (
  SELECT u.org_id AS user_id, cd.org_id AS course_id, ({SCORE})::DOUBLE AS score
  FROM UD u JOIN CD cd ON NOT EXISTS (SELECT 1 FROM E WHERE E.user_id = u.org_id AND E.course_id = cd.org_id)
  LEFT JOIN UW uw ON u.org_id = uw.user_id LEFT JOIN CW cw ON cd.org_id = cw.course_id
),
RK AS (
  SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, course_id))::INTEGER AS rank,
         course_id, score FROM C
  QUALIFY rank <= 10
),
NAMES AS (
  SELECT course_id, name, about FROM (
    SELECT course_id, name, about,
           row_number() OVER (PARTITION BY course_id ORDER BY name DESC NULLS LAST, about DESC NULLS LAST) AS rn
    FROM courses
  ) WHERE rn = 1
)"""

RECOMMEND_TOP_N_SQL = RECS_CTE + " SELECT user_id, rank, course_id, score FROM RK"
EXPORT_RECOMMENDATIONS_SQL = RECS_CTE + " SELECT user_id, course_id, score FROM RK"
RECOMMENDATIONS_WITH_DETAILS_SQL = RECS_CTE + """
SELECT RK.user_id, RK.rank, RK.course_id, RK.score, NAMES.name, NAMES.about
FROM RK LEFT JOIN NAMES ON RK.course_id = NAMES.course_id"""

GENDER_CTE = """
G AS (
  SELECT user_id, min(CASE WHEN lower(trim(gender)) IN ('male', 'female') THEN lower(trim(gender)) ELSE 'unknown' END) AS gender
  FROM users GROUP BY user_id
)"""

USER_FEATURES_SQL = f"""WITH {DICTIONARIES_CTE}, {GENDER_CTE}
SELECT remap_id AS user_index, remap_id AS feature, 1.0::DOUBLE AS value FROM UD
UNION ALL
SELECT UD.remap_id, ((SELECT count(*) FROM UD) + CASE G.gender WHEN 'female' THEN 0 WHEN 'male' THEN 1 ELSE 2 END)::BIGINT,
       1.0::DOUBLE
FROM UD LEFT JOIN G ON UD.org_id = G.user_id"""

COURSE_FEATURES_SQL = f"""WITH {ENCODED_KG_CTE}
SELECT course_index, feature, sum(value)::DOUBLE AS value FROM (
  SELECT remap_id AS course_index, remap_id AS feature, 1.0 AS value FROM CD
  UNION ALL SELECT h_id, t_id, 1.0 FROM EKG WHERE h_id >= 0
) GROUP BY course_index, feature"""

COURSE_EMBEDDING_TABLE_SQL = f"""WITH {DICTIONARIES_CTE}, {WEIGHTS_CTE},
DIM AS (SELECT max(len(factors)) AS d FROM fm_weights WHERE feature <> 'bias'),
IT AS (
  SELECT (cd.remap_id + 1)::BIGINT AS token,
         coalesce(cw.v, list_transform(range((SELECT d FROM DIM)), lambda x: 0.0::DOUBLE)) AS vector
  FROM CD cd LEFT JOIN CW cw ON cd.org_id = cw.course_id
),
EX AS (SELECT token, unnest(vector) AS x, generate_subscripts(vector, 1) AS pos FROM IT),
MEAN AS (SELECT list(x ORDER BY pos) AS vector FROM (SELECT pos, avg(x) AS x FROM EX GROUP BY pos))
SELECT 0::BIGINT AS token, list_transform(range((SELECT d FROM DIM)), lambda x: 0.0::DOUBLE) AS vector
UNION ALL SELECT token, vector FROM IT
UNION ALL SELECT ((SELECT count(*) FROM CD) + 1)::BIGINT, vector FROM MEAN"""

LATEST_CTE = """
L AS (
  SELECT user_id, top5_courses FROM (
    SELECT user_id, top5_courses,
           row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, result_id DESC) AS rn
    FROM live_results WHERE len(top5_courses) > 0
  ) WHERE rn = 1
)"""

LATEST_RECOMMENDATIONS_SQL = f"""WITH {LATEST_CTE}
SELECT u.user_id, coalesce(L.top5_courses, []::VARCHAR[]) AS top5_courses
FROM (SELECT DISTINCT user_id FROM users) u LEFT JOIN L ON u.user_id = L.user_id"""

LIVE_RESULTS_WITH_DETAILS_SQL = f"""WITH {LATEST_CTE},
EXL AS (
  SELECT user_id, unnest(top5_courses) AS course_id, generate_subscripts(top5_courses, 1) AS position
  FROM L WHERE user_id IN (SELECT user_id FROM users)
),
N AS (SELECT course_id, max(name) AS name FROM courses GROUP BY course_id)
SELECT EXL.user_id, EXL.position::INTEGER AS position, EXL.course_id, N.name
FROM EXL JOIN N ON EXL.course_id = N.course_id"""

USER_COURSE_HISTORY_SQL = """
SELECT p.user_id, p.course_id, n.name, p.first_enrolled FROM (
  SELECT user_id, course_id, min(enroll_time) AS first_enrolled FROM user_course GROUP BY user_id, course_id
) p JOIN (SELECT course_id, max(name) AS name FROM courses GROUP BY course_id) n ON p.course_id = n.course_id
WHERE p.user_id IN (SELECT user_id FROM users)"""

SEARCH_COURSES_SQL = """
SELECT DISTINCT course_id, name, name_vn FROM courses
WHERE coalesce(contains(lower(name), lower('lo')), false) OR coalesce(contains(lower(name_vn), lower('lo')), false)"""

PUBLISH_ENROLMENT_RECORDS_SQL = """
SELECT 'user_course_interact' AS topic, encode(user_id) AS key, encode(course_id) AS value FROM user_course"""
