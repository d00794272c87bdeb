"""Queries for candidate, school and province standings."""

from pyspark.sql import DataFrame, SparkSession

from scorehall.analysis import equating, estimates, sittings, standings
from scorehall.queries.inputs import SourceLike, read_table, read_tables, scratch_store
from scorehall.queries.scores import (
    TIE_ORDER_SQL,
    WEIGHTED_ANSWERS_SQL,
    WEIGHTED_POINTS_SQL,
)
from scorehall.queries.sheets import EXPLODE_ANSWERS_SQL
from scorehall.queries.weights import CLASSIFY_EXAMS_SQL, QUESTION_COUNTS_SQL
from scorehall.sources.tables import (
    ANSWER_LOG,
    CANDIDATES,
    EXAMS,
    PROVINCES,
    QUESTIONS,
    RANKINGS,
    REFRESH_REQUESTS,
    SUBMISSIONS,
)

_BEST_TOTALS_SQL = (
    "SELECT exam_id, user_id, max(total) AS total FROM stored_rankings GROUP BY ALL"
)
SCORED_TOTALS_SQL = f"SELECT * FROM ({_BEST_TOTALS_SQL}) WHERE total IS NOT NULL"


def rank_stored_totals(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Recompute shared and unique ranks from each exam's stored totals."""
    return standings.rank_stored_totals(read_table(spark, data, RANKINGS))


RANK_STORED_TOTALS_SQL = f"""
SELECT *, rank() OVER (PARTITION BY exam_id ORDER BY total DESC) AS shared_rank,
    row_number() OVER (PARTITION BY exam_id ORDER BY total DESC, {TIE_ORDER_SQL}) AS unique_rank
FROM ({_BEST_TOTALS_SQL})
"""


def top_candidates_by_province(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the top ten candidates per exam and province."""
    tables = read_tables(spark, data, RANKINGS, CANDIDATES, PROVINCES)
    return standings.top_candidates_by_province(*tables)


TOP_CANDIDATES_BY_PROVINCE_SQL = """
SELECT exam_id, province_id, user_id, province_name, username, total,
    rank() OVER (PARTITION BY exam_id, province_id ORDER BY total DESC) AS province_rank
FROM (
    SELECT exam_id, province_id, user_id, max(total) AS total
    FROM stored_rankings WHERE total IS NOT NULL GROUP BY ALL)
JOIN candidates USING (user_id) JOIN provinces USING (province_id)
QUALIFY province_rank <= 10
"""


def institution_standings(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Rank the schools in each exam by their candidates' median total."""
    return standings.institution_standings(read_table(spark, data, RANKINGS))


INSTITUTION_STANDINGS_SQL = """
SELECT *, rank() OVER (PARTITION BY exam_id ORDER BY round(median_total, 4) DESC) AS standing
FROM (
    SELECT exam_id, institution, count(*) AS n_candidates, avg(total) AS mean_total,
        median(total) AS median_total, max(total) AS best_total
    FROM (
        SELECT exam_id, lower(trim(institution, ' ')) AS institution, user_id, max(total) AS total
        FROM stored_rankings WHERE total IS NOT NULL GROUP BY ALL)
    WHERE institution NOT IN ('', '-') GROUP BY ALL)
"""


def regional_rollup(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Aggregate each exam's totals nationwide, by province, and by track within province."""
    return standings.regional_rollup(read_table(spark, data, RANKINGS))


REGIONAL_ROLLUP_SQL = """
SELECT CASE grouping(province_id, track) WHEN 3 THEN 'exam' WHEN 1 THEN 'province' ELSE 'track' END
        AS grain,
    exam_id, province_id, track, count(*) AS n_candidates,
    avg(total) AS mean_total, min(total) AS min_total, max(total) AS max_total
FROM (
    SELECT DISTINCT ON (exam_id, user_id) * FROM (
        SELECT exam_id, user_id, total,
            coalesce(province_id, 0) AS province_id, lower(coalesce(track, '')) AS track
        FROM stored_rankings WHERE total IS NOT NULL)
    ORDER BY total DESC, province_id, track)
GROUP BY exam_id, ROLLUP (province_id, track)
"""


def score_distribution(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute a histogram of each exam's totals in 50-point bands."""
    return standings.score_distribution(read_table(spark, data, RANKINGS))


SCORE_DISTRIBUTION_SQL = f"""
SELECT *,
    sum(n_candidates) OVER (PARTITION BY exam_id ORDER BY band_start DESC)::BIGINT AS at_or_above,
    n_candidates / sum(n_candidates) OVER (PARTITION BY exam_id) AS share
FROM (
    SELECT exam_id, (floor(total / 50) * 50)::BIGINT AS band_start, count(*) AS n_candidates
    FROM ({SCORED_TOTALS_SQL}) GROUP BY ALL)
"""


def candidate_progress(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return each total's percentile and standard score, with the candidate's percentile trend."""
    return standings.candidate_progress(read_table(spark, data, RANKINGS))


CANDIDATE_PROGRESS_SQL = f"""
SELECT *, row_number() OVER history AS sitting_no,
    lag(percentile) OVER history AS previous_percentile,
    avg(percentile) OVER (history ROWS 2 PRECEDING) AS recent_percentile
FROM (
    SELECT *,
        (100 * (rank() OVER (exam ORDER BY total) - 1)
            + 50 * count(*) OVER (PARTITION BY exam_id, total)) / count(*) OVER exam AS percentile,
        500 + if(min(total) OVER exam = max(total) OVER exam, 0,
            100 * (total - avg(total) OVER exam) / stddev_pop(total) OVER exam) AS standard_score
    FROM ({SCORED_TOTALS_SQL}) WINDOW exam AS (PARTITION BY exam_id))
WINDOW history AS (PARTITION BY user_id ORDER BY exam_id)
"""


def equate_exam_scores(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Equate totals to an earlier exam of the same scheme, using candidates who took both."""
    return equating.equate_exam_scores(*read_tables(spark, data, EXAMS, RANKINGS))


# Recursively apply the equating links to each total until reaching an exam with no link.
EQUATE_EXAM_SCORES_SQL = f"""
WITH RECURSIVE totals AS (
    SELECT * FROM ({SCORED_TOTALS_SQL}) JOIN ({CLASSIFY_EXAMS_SQL}) USING (exam_id)),
series AS (
    SELECT exam_id, lag(exam_id) OVER (PARTITION BY scheme ORDER BY exam_id) AS previous_id
    FROM (SELECT DISTINCT exam_id, scheme FROM totals)),
links AS MATERIALIZED (
    SELECT later.exam_id AS base_exam_id, previous_id, avg(later.total) AS later_mean,
        avg(earlier.total) AS earlier_mean,
        stddev_pop(earlier.total) / stddev_pop(later.total) AS slope
    FROM totals AS later JOIN series USING (exam_id)
    JOIN totals AS earlier ON earlier.exam_id = previous_id AND earlier.user_id = later.user_id
    GROUP BY later.exam_id, previous_id
    HAVING count(*) >= 10
        AND count(DISTINCT later.total) > 1 AND count(DISTINCT earlier.total) > 1),
converted AS (
    SELECT exam_id, user_id, total, exam_id AS base_exam_id, total AS equated_total FROM totals
    UNION ALL
    SELECT exam_id, user_id, total, previous_id, earlier_mean + slope * (equated_total - later_mean)
    FROM converted JOIN links USING (base_exam_id))
SELECT * FROM converted ANTI JOIN links USING (base_exam_id)
"""


def subject_scorecards(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return each candidate's answer counts, weighted points and rank per listed exam subject."""
    tables = read_tables(spark, data, EXAMS, ANSWER_LOG, QUESTIONS, CANDIDATES)
    return sittings.subject_scorecards(*tables)


SUBJECT_SCORECARDS_SQL = f"""
SELECT *, rank() OVER (PARTITION BY exam_id, subject_id ORDER BY n_correct DESC) AS subject_rank
FROM (
    SELECT exam_id, user_id, subject_id,
        count(*) FILTER (lower(status) = 'benar') AS n_correct,
        count(*) FILTER (lower(status) = 'salah') AS n_wrong,
        n_questions - n_correct - n_wrong AS n_blank, {WEIGHTED_POINTS_SQL} AS points
    FROM ({WEIGHTED_ANSWERS_SQL}) JOIN ({QUESTION_COUNTS_SQL}) USING (exam_id, subject_id)
    JOIN exams USING (exam_id) JOIN candidates USING (user_id)
    GROUP BY exam_id, user_id, subject_id, n_questions)
"""


def sitting_completion(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Count each listed exam's candidates by the number of subjects they submitted."""
    return sittings.sitting_completion(
        *read_tables(spark, data, EXAMS, SUBMISSIONS, QUESTIONS)
    )


SITTING_COMPLETION_SQL = f"""
WITH done AS (
    SELECT exam_id, user_id, count(DISTINCT subject_id) AS n_done
    FROM ({EXPLODE_ANSWERS_SQL}) SEMI JOIN questions USING (exam_id, subject_id) GROUP BY ALL),
offered AS (SELECT exam_id, count(DISTINCT subject_id) AS n_offered FROM questions GROUP BY ALL)
SELECT *,
    sum(n_candidates) OVER (PARTITION BY exam_id ORDER BY subjects_done DESC)::BIGINT AS at_least
FROM (
    SELECT exam_id, coalesce(n_done, 0) AS subjects_done,
        coalesce(n_offered, 0) AS subjects_offered, count(DISTINCT user_id) AS n_candidates
    FROM submissions JOIN exams USING (exam_id)
    LEFT JOIN done USING (exam_id, user_id) LEFT JOIN offered USING (exam_id)
    WHERE user_id IS NOT NULL GROUP BY ALL)
"""


def approx_score_cutoffs(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Estimate each exam's score cutoffs at the standard percentiles."""
    return estimates.score_cutoffs(read_table(spark, data, RANKINGS))


def approx_candidate_ranks(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Estimate each requester's rank from a compact stored summary of their exam's scores."""
    store = scratch_store(spark, data)
    summaries = estimates.summarize_scores(store)
    return estimates.estimate_ranks(
        store.read(REFRESH_REQUESTS), store.read(RANKINGS), summaries
    )


def approx_distinct_candidates(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Estimate distinct active candidates per exam and day, per exam, per day and overall."""
    return estimates.count_distinct_candidates(read_table(spark, data, SUBMISSIONS))
