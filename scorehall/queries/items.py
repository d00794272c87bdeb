"""Item analysis queries that assess the quality of questions, options and answer keys."""

from pyspark.sql import DataFrame, SparkSession

from scorehall.analysis import items
from scorehall.queries.inputs import SourceLike, read_tables
from scorehall.queries.sheets import LATEST_ANSWERS_SQL
from scorehall.sources.tables import ANSWER_LOG, QUESTIONS

KNOWN_ANSWERS_SQL = f"""
SELECT *, (lower(status) IS NOT DISTINCT FROM 'benar')::INT AS point
FROM ({LATEST_ANSWERS_SQL}) JOIN questions USING (exam_id, subject_id, item_no)
WHERE user_id IS NOT NULL
"""

_TAKER_POINTS_SQL = f"""
WITH answers AS ({KNOWN_ANSWERS_SQL})
SELECT exam_id, subject_id, item_no, user_id, coalesce(point, 0) AS item_score,
    sum(coalesce(point, 0)) OVER (PARTITION BY exam_id, subject_id, user_id) AS score
FROM (SELECT DISTINCT exam_id, subject_id, user_id FROM answers)
JOIN questions USING (exam_id, subject_id)
LEFT JOIN answers USING (exam_id, subject_id, user_id, item_no)
"""


def option_analysis(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute each option's selection rate and the mean score of the candidates who chose it."""
    return items.option_analysis(*read_tables(spark, data, ANSWER_LOG, QUESTIONS))


OPTION_ANALYSIS_SQL = f"""
SELECT exam_id, subject_id, item_no, choice, count(*) AS n_chosen,
    count(*) / sum(count(*)) OVER (PARTITION BY exam_id, subject_id, item_no) AS share,
    coalesce(choice = upper(answer_key), false) AS is_key, avg(score) AS mean_correct
FROM (
    SELECT *, sum(point) OVER (PARTITION BY exam_id, subject_id, user_id) AS score,
        CASE WHEN regexp_full_match(answer, '[A-Ea-e]') THEN upper(answer)
            WHEN answer <> '' THEN 'other' ELSE 'blank' END AS choice
    FROM ({KNOWN_ANSWERS_SQL}))
GROUP BY exam_id, subject_id, item_no, choice, answer_key
"""


def question_discrimination(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute each question's discrimination as its corrected item-total correlation."""
    return items.question_discrimination(
        *read_tables(spark, data, ANSWER_LOG, QUESTIONS)
    )


QUESTION_DISCRIMINATION_SQL = f"""
SELECT * REPLACE (if(abs(discrimination) <= 1e-9, 0, discrimination) AS discrimination) FROM (
    SELECT exam_id, subject_id, item_no, count(user_id) AS n_takers,
        if(count(DISTINCT item_score) > 1 AND count(DISTINCT score - item_score) > 1,
            corr(item_score, score - item_score), NULL) AS discrimination
    FROM questions LEFT JOIN ({_TAKER_POINTS_SQL}) USING (exam_id, subject_id, item_no)
    GROUP BY exam_id, subject_id, item_no)
"""


def subject_reliability(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute internal consistency (KR-20) per exam and subject."""
    return items.subject_reliability(*read_tables(spark, data, ANSWER_LOG, QUESTIONS))


SUBJECT_RELIABILITY_SQL = f"""
SELECT * REPLACE (if(abs(reliability) <= 1e-9, 0, reliability) AS reliability) FROM (
    SELECT exam_id, subject_id, count(*) AS n_questions, max(n) AS n_takers,
        max(mean) AS mean_score,
        if(count(*) > 1 AND max(n_scores) > 1,
            count(*) / (count(*) - 1) * (1 - sum(item_variance) / max(score_variance)), NULL)
            AS reliability
    FROM (
        SELECT exam_id, subject_id, item_no, count(user_id) AS n, avg(score) AS mean,
            count(DISTINCT score) AS n_scores,
            var_pop(item_score) AS item_variance, var_pop(score) AS score_variance
        FROM questions LEFT JOIN ({_TAKER_POINTS_SQL}) USING (exam_id, subject_id, item_no)
        GROUP BY ALL)
    GROUP BY exam_id, subject_id)
"""


def differential_item_functioning(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Test each question for Mantel-Haenszel DIF between the two main tracks, matched on score."""
    return items.differential_item_functioning(
        *read_tables(spark, data, ANSWER_LOG, QUESTIONS)
    )


DIFFERENTIAL_ITEM_FUNCTIONING_SQL = f"""
WITH strata AS (
    SELECT exam_id, subject_id, item_no, score,
        count(*) FILTER (cell = 'soshum benar') AS a, count(*) FILTER (cell = 'soshum salah') AS b,
        count(*) FILTER (cell = 'saintek benar') AS c, count(*) FILTER (cell = 'saintek salah') AS d
    FROM (
        SELECT *, lower(track || ' ' || status) AS cell,
            sum(point) OVER (PARTITION BY exam_id, subject_id, user_id) AS score
        FROM ({KNOWN_ANSWERS_SQL}))
    GROUP BY ALL)
SELECT exam_id, subject_id, item_no,
    coalesce(sum(a + b), 0)::BIGINT AS focal_attempts,
    coalesce(sum(c + d), 0)::BIGINT AS other_attempts,
    2.35 * ln(nullif(sum(a * d / n), 0) / nullif(sum(b * c / n), 0)) AS delta,
    sum((a * d - b * c) / n) ** 2 / nullif(
        sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))) FILTER (n > 1), 0)
        AS chi_squared,
    coalesce(chi_squared, 0) > 3.841 AND coalesce(abs(delta) >= 1.5, true) AS flagged
FROM questions LEFT JOIN (SELECT *, a + b + c + d AS n FROM strata WHERE n > 0)
    USING (exam_id, subject_id, item_no)
GROUP BY exam_id, subject_id, item_no
"""


def consensus_answer_keys(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Infer answer keys by reliability-weighted voting and flag mismatches with the stored keys."""
    return items.infer_consensus_answer_keys(
        *read_tables(spark, data, ANSWER_LOG, QUESTIONS)
    )


_POLLS_SQL = ", ".join(f"""
    winners_{iteration} AS MATERIALIZED (
        SELECT exam_id, subject_id, item_no, first(vote ORDER BY support DESC, vote) AS consensus
        FROM (
            SELECT exam_id, subject_id, item_no, vote, sum(trust) AS support
            FROM votes JOIN trust_{iteration - 1} USING (exam_id, user_id) GROUP BY ALL)
        GROUP BY ALL),
    trust_{iteration} AS MATERIALIZED (
        SELECT exam_id, user_id, count(*) FILTER (vote = consensus) ** 2 AS trust
        FROM votes JOIN winners_{iteration} USING (exam_id, subject_id, item_no) GROUP BY ALL)
    """ for iteration in range(1, 6))
CONSENSUS_ANSWER_KEYS_SQL = f"""
WITH votes AS MATERIALIZED (
    SELECT *, upper(answer) AS vote FROM ({KNOWN_ANSWERS_SQL})
    WHERE regexp_full_match(answer, '[A-Ea-e]')),
trust_0 AS (SELECT DISTINCT exam_id, user_id, 1 AS trust FROM votes),
{_POLLS_SQL}
SELECT exam_id, subject_id, item_no, consensus, count(*) AS n_votes,
    count(*) FILTER (vote = consensus) AS n_agreeing,
    upper(answer_key) IS DISTINCT FROM consensus AS disputed
FROM votes JOIN winners_5 USING (exam_id, subject_id, item_no) GROUP BY ALL
"""
