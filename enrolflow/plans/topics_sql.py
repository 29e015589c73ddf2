"""Reference SQL (DuckDB dialect) for the exact topic jobs.

The silhouette here is the textbook pairwise form, which the Spark job
computes without pairs.
"""

STOP_WORDS_SQL = "['a', 'an', 'the', 'and', 'or', 'of', 'to', 'in', 'is', 'for']"

TOKENS_CTE = f"""
DOCS AS (SELECT course_id, max(about) AS about FROM courses GROUP BY course_id),
TOKS AS (
  SELECT course_id,
         list_filter(regexp_extract_all(coalesce(about, ''), '[\\p{{L}}\\p{{N}}]+'),
                     lambda w: NOT list_contains({STOP_WORDS_SQL}, lower(w))) AS tokens
  FROM DOCS
)"""

TFIDF_CTE = TOKENS_CTE + """,
M AS (SELECT count(*) AS m FROM TOKS),
W AS (SELECT course_id, lower(unnest(tokens)) AS word FROM TOKS),
TF AS (SELECT course_id, word, count(*)::BIGINT AS tf FROM W GROUP BY course_id, word),
DF AS (SELECT word, count(*) AS df FROM TF GROUP BY word),
TFIDF AS (
  SELECT TF.course_id, TF.word, TF.tf, ln(((SELECT m FROM M) + 1.0) / (DF.df + 1.0)) AS idf,
         TF.tf * ln(((SELECT m FROM M) + 1.0) / (DF.df + 1.0)) AS tfidf
  FROM TF JOIN DF USING (word)
),
LBL AS (
  SELECT course_id, topic FROM (
    SELECT course_id, lower(trim((CASE WHEN json_valid(field) AND json_type(field::JSON) = 'ARRAY'
                                       THEN from_json(field::JSON, '["VARCHAR"]') END)[1])) AS topic
    FROM (SELECT course_id, max(field) AS field FROM courses GROUP BY course_id)
  ) WHERE topic IS NOT NULL AND topic <> ''
)"""

TOKENIZE_COURSE_TEXT_SQL = f"WITH {TOKENS_CTE} SELECT course_id, tokens FROM TOKS"

COURSE_TFIDF_SQL = f"WITH {TFIDF_CTE} SELECT course_id, word, tf, idf::DOUBLE AS idf, tfidf::DOUBLE AS tfidf FROM TFIDF"

TOPIC_SILHOUETTE_SQL = f"""WITH {TFIDF_CTE},
NRM AS (SELECT course_id, sqrt(sum(tfidf * tfidf)) AS nrm FROM TFIDF GROUP BY course_id),
U AS (SELECT t.course_id, t.word, t.tfidf / n.nrm AS u FROM TFIDF t JOIN NRM n USING (course_id) WHERE n.nrm > 0),
V AS (SELECT DISTINCT U.course_id, LBL.topic FROM U JOIN LBL USING (course_id)),
PAIRS AS (
  SELECT a.course_id AS i, b.course_id AS j,
         1 - coalesce((SELECT sum(x.u * y.u) FROM U x JOIN U y ON x.word = y.word
                       WHERE x.course_id = a.course_id AND y.course_id = b.course_id), 0) AS d
  FROM V a JOIN V b ON a.course_id <> b.course_id
),
MEAN AS (
  SELECT p.i, vb.topic AS other, avg(p.d) AS md FROM PAIRS p JOIN V vb ON p.j = vb.course_id GROUP BY p.i, vb.topic
),
S AS (
  SELECT v.course_id, sz.n,
         (SELECT md FROM MEAN WHERE MEAN.i = v.course_id AND MEAN.other = v.topic) AS a,
         (SELECT min(md) FROM MEAN WHERE MEAN.i = v.course_id AND MEAN.other <> v.topic) AS b
  FROM V v JOIN (SELECT topic, count(*) AS n FROM V GROUP BY topic) sz USING (topic)
)
SELECT coalesce(avg(CASE WHEN n <= 1 OR b IS NULL THEN 0.0 ELSE (b - a) / greatest(a, b) END), 0)::DOUBLE AS silhouette,
       count(*)::BIGINT AS n_courses
FROM S"""

KEYWORDS_CTE = TFIDF_CTE + """,
KW AS (
  SELECT topic, word, score, row_number() OVER (PARTITION BY topic ORDER BY score DESC, word) AS rank FROM (
    SELECT LBL.topic, t.word, (sum(t.tf) * any_value(t.idf))::DOUBLE AS score
    FROM TFIDF t JOIN LBL USING (course_id) GROUP BY LBL.topic, t.word
  ) QUALIFY rank <= 10
)"""

TOPIC_KEYWORDS_SQL = f"WITH {KEYWORDS_CTE} SELECT topic, rank::INTEGER AS rank, word, score FROM KW"

TOPIC_INFO_SQL = f"""WITH {KEYWORDS_CTE}
SELECT c.topic, c.n::BIGINT AS course_count,
       array_to_string(list_concat([c.topic], coalesce((SELECT list(word ORDER BY rank) FROM KW WHERE KW.topic = c.topic), [])), '_') AS name
FROM (SELECT topic, count(*) AS n FROM LBL GROUP BY topic) c"""
