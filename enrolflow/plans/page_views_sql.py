"""Reference SQL (DuckDB dialect) for the jobs over viewed course pages."""

from enrolflow.plans.live_sql import ENCODED_CTE, EVENTS_CTE
from enrolflow.plans.preparation_sql import SEQUENCES_CTE
from enrolflow.plans.serving_sql import SCORE, WEIGHTS_CTE

PAGES_CTE = EVENTS_CTE + """,
NAMES AS (SELECT course_id, max(name) AS name FROM courses GROUP BY course_id),
CATALOG AS (SELECT list(course_id) AS ids FROM NAMES),
VIEWS AS (SELECT e.*, i.received_at FROM EV e JOIN interact_lines i ON e.line_id = i.line_id),
SHOWN AS (
  SELECT v.line_id, list(r.top5_courses ORDER BY r.received_at DESC, r.result_id DESC)[1] AS shown
  FROM VIEWS v JOIN live_results r ON r.user_id = v.user_id AND r.received_at <= v.received_at + INTERVAL 3 SECOND
  WHERE len(r.top5_courses) > 0 GROUP BY v.line_id
),
PAGES AS (
  SELECT v.line_id, v.user_id, v.course_id, v.received_at, n.course_id IS NOT NULL AS found, n.name,
         CASE WHEN n.course_id IS NULL OR s.shown IS NULL THEN []::VARCHAR[]
              ELSE list_filter(s.shown, lambda c: list_contains(a.ids, c)) END AS shown_courses
  FROM VIEWS v LEFT JOIN NAMES n ON v.course_id = n.course_id LEFT JOIN SHOWN s ON v.line_id = s.line_id CROSS JOIN CATALOG a
)"""

COURSE_PAGE_IMPRESSIONS_SQL = f"WITH {PAGES_CTE} SELECT line_id, user_id, course_id, found, name, shown_courses FROM PAGES"

LIVE_RECOMMENDER_REPORT_SQL = f"""WITH {PAGES_CTE},
NEXT AS (SELECT *, lead(course_id) OVER (PARTITION BY user_id ORDER BY line_id) AS next_course FROM PAGES),
P AS (
  SELECT received_at::DATE AS day, count(*) AS n_pages, count(*) FILTER (len(shown_courses) > 0) AS n_with_list,
         count(*) FILTER (list_contains(shown_courses, next_course)) AS n_clicked
  FROM NEXT WHERE found GROUP BY 1
),
R AS (
  SELECT received_at::DATE AS day, count(*) AS n_results, avg(loss) FILTER (isfinite(loss)) AS mean_loss
  FROM (SELECT DISTINCT result_id, received_at, loss FROM live_results) GROUP BY 1
)
SELECT coalesce(P.day, R.day) AS day, coalesce(n_pages, 0), coalesce(n_with_list, 0), coalesce(n_clicked, 0),
       n_clicked / nullif(n_with_list, 0), coalesce(n_results, 0), mean_loss
FROM P FULL JOIN R ON P.day = R.day"""

EVALUATE_ON_LIVE_VIEWS_SQL = f"""WITH {ENCODED_CTE}, {WEIGHTS_CTE},
RANKED AS (
  SELECT ud.remap_id AS user_index, cd.remap_id AS course_index,
         row_number() OVER (PARTITION BY ud.remap_id ORDER BY ({SCORE}) DESC, cd.org_id) AS rank
  FROM UD ud LEFT JOIN SEQ s ON ud.remap_id = s.user_index
  JOIN CD cd ON NOT coalesce(list_contains(s.courses, cd.remap_id), false)
  LEFT JOIN UW uw ON ud.org_id = uw.user_id LEFT JOIN CW cw ON cd.org_id = cw.course_id
),
REL AS (
  SELECT r.user_index, r.rank, row_number() OVER (PARTITION BY r.user_index ORDER BY r.rank) AS nth,
         count(*) OVER (PARTITION BY r.user_index) AS n_rel
  FROM RANKED r JOIN (SELECT DISTINCT user_index, token FROM ENC WHERE known) e
    ON r.user_index = e.user_index AND r.course_index = e.token - 1
),
PER AS (
  SELECT k, user_index, count(*) FILTER (rank <= k) / k AS p, count(*) FILTER (rank <= k) / any_value(n_rel) AS rec,
         coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) / sum(1 / log2(nth + 1)) FILTER (nth <= k) AS ndcg,
         coalesce(sum(nth / rank) FILTER (rank <= k), 0) / least(k, any_value(n_rel)) AS ap
  FROM REL CROSS JOIN (SELECT unnest([1, 5, 10]) AS k) GROUP BY k, user_index
)
SELECT ks.k, coalesce(avg(p), 0), coalesce(avg(rec), 0), coalesce(avg(ndcg), 0), coalesce(avg(ap), 0), count(user_index)
FROM (SELECT unnest([1, 5, 10]) AS k) ks LEFT JOIN PER ON ks.k = PER.k GROUP BY ks.k"""

REFRESH_TRAINING_DATA_SQL = f"""WITH {SEQUENCES_CTE}, {EVENTS_CTE},
FIRST AS (
  SELECT user_id, course_id, min(line_id) AS line_id FROM EV
  WHERE user_id IN (SELECT user_id FROM users) AND course_id IN (SELECT course_id FROM courses) GROUP BY ALL
),
U2 AS (
  SELECT org_id, remap_id FROM UD UNION ALL
  SELECT user_id, (SELECT count(*) FROM UD) + row_number() OVER (ORDER BY substr(user_id, 3)::BIGINT, user_id) - 1
  FROM (SELECT DISTINCT user_id FROM FIRST WHERE user_id NOT IN (SELECT org_id FROM UD))
),
C2 AS (
  SELECT org_id, remap_id FROM CD UNION ALL
  SELECT course_id, (SELECT count(*) FROM CD) + row_number() OVER (ORDER BY course_id) - 1
  FROM (SELECT DISTINCT course_id FROM FIRST WHERE course_id NOT IN (SELECT org_id FROM CD))
),
ITEMS AS (
  SELECT user_index, unnest(courses) AS course_index, 0 AS part, generate_subscripts(courses, 1) AS pos FROM SEQ
  UNION ALL
  SELECT u.remap_id, c.remap_id, 1, f.line_id FROM FIRST f JOIN U2 u ON f.user_id = u.org_id JOIN C2 c ON f.course_id = c.org_id
),
LISTS AS (
  SELECT user_index, list(course_index ORDER BY part, pos) AS l
  FROM (SELECT user_index, course_index, min(part) AS part, arg_min(pos, part) AS pos FROM ITEMS GROUP BY ALL) GROUP BY user_index
)
SELECT u.org_id, l.user_index, l.l[:-3], l.l[-2], l.l[-1] FROM LISTS l JOIN U2 u ON l.user_index = u.remap_id WHERE len(l.l) >= 3"""
