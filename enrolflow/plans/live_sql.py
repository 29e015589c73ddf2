"""Reference SQL (DuckDB dialect) for the live jobs, over a batch replay of the stream."""

from enrolflow.plans.preparation_sql import SEQUENCES_CTE
from enrolflow.plans.serving_sql import SCORE, WEIGHTS_CTE

EVENTS_CTE = """
EV AS (
  SELECT line_id, user_id, course_id FROM (
    SELECT line_id, trim(json_extract_string(line, '$.result.user_id')) AS user_id,
           trim(json_extract_string(line, '$.result.course_id')) AS course_id
    FROM interact_lines WHERE json_valid(line)
  ) WHERE user_id IS NOT NULL AND user_id <> '' AND course_id IS NOT NULL AND course_id <> ''
)"""

ENCODED_CTE = SEQUENCES_CTE + "," + EVENTS_CTE + """,
ENC AS (
  SELECT e.line_id, e.user_id, e.course_id, ud.remap_id AS user_index, cd.remap_id + 1 AS token,
         (ud.remap_id IS NOT NULL AND cd.remap_id IS NOT NULL) AS known
  FROM EV e LEFT JOIN UD ud ON e.user_id = ud.org_id LEFT JOIN CD cd ON e.course_id = cd.org_id
),
HIST AS (
  SELECT k.line_id, k.user_id, k.user_index,
         list_concat(coalesce(list_transform(s.courses, lambda x: x + 1), []::BIGINT[]), k.toks) AS history,
         k.n_events
  FROM (
    SELECT line_id, user_id, user_index,
           list(token) OVER (PARTITION BY user_index ORDER BY line_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS toks,
           count(*) OVER (PARTITION BY user_index ORDER BY line_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_events
    FROM ENC WHERE known
  ) k LEFT JOIN SEQ s ON k.user_index = s.user_index
)"""

READ_INTERACTION_STREAM_SQL = f"WITH {EVENTS_CTE} SELECT line_id, user_id, course_id FROM EV"

ENCODE_STREAM_EVENTS_SQL = f"WITH {ENCODED_CTE} SELECT line_id, user_id, course_id, user_index, token, known FROM ENC"

RUNNING_HISTORY_SQL = f"WITH {ENCODED_CTE} SELECT line_id, user_index, history FROM HIST"

ONLINE_RECS_CTE = ENCODED_CTE + f""", {WEIGHTS_CTE},
CANDS AS (
  SELECT h.line_id, h.user_id, cd.org_id AS course_id, ({SCORE})::DOUBLE AS score
  FROM HIST h JOIN CD cd ON NOT list_contains(h.history, cd.remap_id + 1)
  LEFT JOIN UW uw ON h.user_id = uw.user_id LEFT JOIN CW cw ON cd.org_id = cw.course_id
),
TOP AS (
  SELECT h.line_id, h.user_id, h.user_index, h.n_events,
         coalesce((SELECT list(course_id ORDER BY score DESC, course_id)[1:5]
                   FROM CANDS c WHERE c.line_id = h.line_id), []::VARCHAR[]) AS top5_courses
  FROM HIST h
)"""

ONLINE_RECOMMEND_SQL = f"WITH {ONLINE_RECS_CTE} SELECT line_id, user_id, top5_courses FROM TOP"

STREAMING_RECOMMENDATION_JOB_SQL = f"""WITH {ONLINE_RECS_CTE}
SELECT user_id, arg_max(top5_courses, line_id) AS top5_courses, max(n_events)::BIGINT AS n_events
FROM TOP GROUP BY user_id"""

STREAM_BATCH_EQUIVALENCE_SQL = f"""WITH {ENCODED_CTE}
SELECT c.user_index, coalesce(len(s.courses), 0)::BIGINT AS seed_len, c.n_events::BIGINT AS n_events,
       (coalesce(len(s.courses), 0) + c.n_events)::BIGINT AS final_len
FROM (SELECT user_index, count(*) AS n_events FROM ENC WHERE known GROUP BY user_index) c
LEFT JOIN SEQ s ON c.user_index = s.user_index"""
