"""Reference SQL (DuckDB dialect) for the typed course graph."""

from enrolflow.plans.preparation_sql import ENCODED_KG_CTE

TYPED_EDGES_SQL = f"""WITH {ENCODED_KG_CTE},
LP AS (
  SELECT DISTINCT user_id, course_id FROM user_course
  WHERE user_id IN (SELECT org_id FROM UD) AND course_id IN (SELECT org_id FROM CD)
),
FWD AS (
  SELECT 'course' AS src_type, h AS src, r AS rel, regexp_replace(r, '^course\\.', '') AS dst_type, t AS dst FROM PK
  UNION ALL
  SELECT 'course', course_id, 'registered_by', 'user', user_id FROM LP
)
SELECT DISTINCT src_type, src, rel, dst_type, dst FROM (
  SELECT * FROM FWD
  UNION ALL
  SELECT dst_type, dst, 'rev_' || rel, src_type, src FROM FWD
)"""
