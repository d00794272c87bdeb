"""Queries that preview the effect of rescoring, reweighting or correcting answer keys."""

from pyspark.sql import DataFrame, SparkSession

from scorehall import rules
from scorehall.analysis import what_if
from scorehall.operators.refresh import filter_accepted
from scorehall.operators.schemes import select_exams_by_scheme
from scorehall.operators.scope import filter_by_exams
from scorehall.plans.preview import preview_scores
from scorehall.plans.refresh import score_requests
from scorehall.queries.inputs import SourceLike, open_source, read_tables
from scorehall.queries.jobs import PUBLISH_RESULTS_SQL
from scorehall.queries.refresh import SCORE_INCREMENTAL_SQL
from scorehall.queries.scores import (
    ALL_SCORES_SQL,
    WEIGHTED_ANSWERS_SQL,
    WEIGHTED_POINTS_SQL,
)
from scorehall.queries.sheets import LATEST_ANSWERS_SQL
from scorehall.queries.weights import CLASSIFY_EXAMS_SQL, QUESTION_WEIGHTS_SQL
from scorehall.sources.tables import (
    ANSWER_LOG,
    CANDIDATES,
    EXAMS,
    QUESTIONS,
    RANKINGS,
    REFRESH_REQUESTS,
)

_DIVISOR_SQL = "if(scheme = 'umptkin', count(DISTINCT subject_id), 7)"


def _rank_sql(total: str) -> str:
    rank = f"rank() OVER (PARTITION BY exam_id ORDER BY round({total}, 4) DESC)"
    return f"if({total} IS NULL, NULL, {rank})"


def ranking_changes(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compare the listed exams' stored rankings with a preview of a new scoring run."""
    source = open_source(spark, data)
    exams = source.read(EXAMS)
    return what_if.ranking_changes(
        exams, source.read(RANKINGS), preview_scores(source, exams)
    )


RANKING_CHANGES_SQL = f"""
SELECT exam_id, user_id, old_total, total AS new_total,
    {_rank_sql("old_total")} AS old_rank, {_rank_sql("total")} AS new_rank,
    CASE WHEN n_stored IS NULL THEN 'added' WHEN total IS NULL THEN 'removed'
        WHEN round(old_total, 4) = round(total, 4) THEN 'same' ELSE 'changed' END AS change
FROM (
    SELECT exam_id, user_id, max(total) AS old_total, count(*) AS n_stored
    FROM stored_rankings JOIN exams USING (exam_id) GROUP BY ALL)
FULL JOIN ({ALL_SCORES_SQL}) USING (exam_id, user_id)
"""


def batch_refresh_disagreement(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Find candidates whose on-demand result differs from what a full batch run would publish."""
    source = open_source(spark, data)
    # Counter-based scoring is identical in batch and refresh, so only the other exams can differ.
    exams = select_exams_by_scheme(source.read(EXAMS), rules.SCORED_BY_ANSWERS)
    refreshed = score_requests(
        source, filter_by_exams(source.read(REFRESH_REQUESTS), exams), exams
    )
    published = preview_scores(source, exams, ingest_first=True)
    return what_if.find_score_mismatches(filter_accepted(refreshed), published)


BATCH_REFRESH_DISAGREEMENT_SQL = f"""
SELECT DISTINCT exam_id, user_id, scheme, refreshed.total AS refresh_total,
    published.total AS batch_total, refreshed.track AS refresh_track, published.track AS batch_track
FROM ({SCORE_INCREMENTAL_SQL}) AS refreshed JOIN exams USING (exam_id)
LEFT JOIN ({PUBLISH_RESULTS_SQL}) AS published USING (exam_id, user_id)
WHERE batch_total IS NULL OR abs(refresh_total - batch_total) > 1e-4
    OR lower(refresh_track) <> lower(batch_track)
"""


def reweighting_impact(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Preview how totals and ranks would change if frozen or manual weights were recomputed."""
    tables = read_tables(spark, data, EXAMS, QUESTIONS, ANSWER_LOG, CANDIDATES)
    return what_if.reweighting_impact(*tables)


REWEIGHTING_IMPACT_SQL = f"""
SELECT exam_id, user_id, total AS current_total, reweighted_total,
    {_rank_sql("total")} AS current_rank, {_rank_sql("reweighted_total")} AS reweighted_rank
FROM ({ALL_SCORES_SQL}) JOIN (
    SELECT exam_id, user_id, {WEIGHTED_POINTS_SQL} / {_DIVISOR_SQL} AS reweighted_total
    FROM ({LATEST_ANSWERS_SQL}) JOIN ({QUESTION_WEIGHTS_SQL}) USING (exam_id, subject_id, item_no)
    JOIN ({CLASSIFY_EXAMS_SQL}) USING (exam_id)
    WHERE scheme IN ('weighted', 'umptkin') GROUP BY exam_id, user_id, scheme
) USING (exam_id, user_id)
WHERE exam_id NOT IN (SELECT exam_id FROM questions WHERE coalesce(weight, 0) <= 0)
"""


def regrade_from_keys(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Regrade status-scored exams against the current answer keys."""
    tables = read_tables(spark, data, EXAMS, QUESTIONS, ANSWER_LOG, CANDIDATES)
    return what_if.regrade_from_keys(*tables)


REGRADE_FROM_KEYS_SQL = f"""
SELECT exam_id, user_id, gained, lost, total AS old_total, new_total
FROM ({ALL_SCORES_SQL}) JOIN (
    SELECT exam_id, user_id, count(*) FILTER (is_right AND NOT was_right) AS gained,
        count(*) FILTER (was_right AND NOT is_right) AS lost,
        if(scheme = 'tka', 5 * count(*) FILTER (is_right),
            coalesce(sum(weight * 100) FILTER (is_right), 0) / {_DIVISOR_SQL}) AS new_total
    FROM (
        SELECT *, lower(status) IS NOT DISTINCT FROM 'benar' AS was_right,
            if(answer_key <> '', lower(answer) IS NOT DISTINCT FROM lower(answer_key), was_right)
                AS is_right
        FROM ({WEIGHTED_ANSWERS_SQL}))
    JOIN ({CLASSIFY_EXAMS_SQL}) USING (exam_id)
    WHERE scheme IN ('weighted', 'umptkin', 'tka') GROUP BY exam_id, user_id, scheme
) USING (exam_id, user_id)
"""
