"""Queries that detect signs of cheating."""

from pyspark.sql import DataFrame, SparkSession

from scorehall.analysis import copying
from scorehall.queries.inputs import SourceLike, read_table, read_tables
from scorehall.queries.sheets import LATEST_ANSWERS_SQL
from scorehall.queries.weights import QUESTION_DIFFICULTY_SQL
from scorehall.sources.tables import ANSWER_LOG, QUESTIONS

_IDENTIFIED_SQL = "list_count([exam_id, user_id, subject_id, item_no]) = 4"
_MISTAKES_SQL = f"""
SELECT exam_id, user_id, subject_id, item_no, lower(answer) AS chosen FROM ({LATEST_ANSWERS_SQL})
WHERE {_IDENTIFIED_SQL} AND lower(status) = 'salah' AND answer <> ''
"""


def answer_revisions(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Count each candidate's answer revisions, in total and by type (e.g. wrong to right)."""
    return copying.count_answer_revisions(read_table(spark, data, ANSWER_LOG))


ANSWER_REVISIONS_SQL = f"""
SELECT exam_id, user_id, count(DISTINCT (subject_id, item_no)) AS n_items,
    count(*) FILTER (revised) AS n_revisions,
    count(*) FILTER (revised AND was = 'salah' AND became = 'benar') AS wrong_to_right,
    count(*) FILTER (revised AND was = 'benar' AND became = 'salah') AS right_to_wrong,
    count(*) FILTER (revised AND was = 'salah' AND became = 'salah') AS wrong_to_wrong
FROM (
    SELECT *, lower(status) AS became, lag(lower(status)) OVER history AS was,
        lower(coalesce(answer, '')) <> lag(lower(coalesce(answer, ''))) OVER history AS revised
    FROM answer_log WHERE {_IDENTIFIED_SQL}
    WINDOW history AS (PARTITION BY exam_id, user_id, subject_id, item_no ORDER BY answer_id))
GROUP BY ALL
"""


def unusual_answer_patterns(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute person fit and flag candidates whose errors skew towards easier questions."""
    return copying.compute_person_fit(*read_tables(spark, data, ANSWER_LOG, QUESTIONS))


UNUSUAL_ANSWER_PATTERNS_SQL = f"""
SELECT exam_id, user_id, n_correct, n_wrong, if(abs(correlation) <= 1e-9, 0, correlation) AS fit,
    coalesce(fit < 0, false) AND n_correct >= 10 AND n_wrong >= 10 AS flagged
FROM (
    SELECT exam_id, user_id, count(*) FILTER (lower(status) = 'benar') AS n_correct,
        count(*) FILTER (lower(status) = 'salah') AS n_wrong,
        CASE WHEN count(DISTINCT difficulty) > 1 AND count(DISTINCT lower(status)) > 1
            THEN corr((lower(status) = 'salah')::INT, difficulty) END AS correlation
    FROM ({LATEST_ANSWERS_SQL})
    JOIN ({QUESTION_DIFFICULTY_SQL}) USING (exam_id, subject_id, item_no)
    WHERE user_id IS NOT NULL AND lower(status) IN ('benar', 'salah') GROUP BY exam_id, user_id)
"""


def similar_answer_sheets(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Find candidate pairs in each exam whose wrong answers have high Jaccard similarity."""
    return copying.find_similar_answer_sheets(read_table(spark, data, ANSWER_LOG))


# Exact all-pairs comparison. The Spark query is approximate and may rarely miss a pair.
SIMILAR_ANSWER_SHEETS_SQL = f"""
WITH mistakes AS (
    SELECT *, count(*) OVER (PARTITION BY exam_id, user_id) AS n FROM ({_MISTAKES_SQL})
    QUALIFY n >= 15)
SELECT exam_id, a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM mistakes AS a JOIN mistakes AS b USING (exam_id, subject_id, item_no, chosen)
WHERE a.user_id < b.user_id
GROUP BY exam_id, a.user_id, b.user_id, a.n, b.n HAVING similarity >= 7e-1
"""


def copying_rings(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Find connected components of candidates linked by identical wrong answers across exams."""
    return copying.find_copying_rings(read_table(spark, data, ANSWER_LOG))


COPYING_RINGS_SQL = f"""
WITH RECURSIVE sheets AS (
    SELECT exam_id, subject_id, user_id, list((item_no, chosen) ORDER BY item_no) AS mistakes
    FROM ({_MISTAKES_SQL}) GROUP BY ALL HAVING count(*) >= 8),
links AS MATERIALIZED (
    SELECT exam_id, subject_id, a.user_id, b.user_id AS partner
    FROM sheets AS a JOIN sheets AS b USING (exam_id, subject_id, mistakes)
    WHERE a.user_id <> b.user_id),
reached AS (
    SELECT user_id, user_id AS member FROM links
    UNION
    SELECT reached.user_id, partner FROM reached JOIN links ON links.user_id = member)
SELECT * FROM (
    SELECT user_id, min(member) AS ring_id, count(*) AS ring_size FROM reached GROUP BY ALL)
JOIN (
    SELECT user_id, count(DISTINCT (exam_id, subject_id)) AS matched_sheets FROM links GROUP BY ALL
) USING (user_id)
"""
