"""Queries that process candidates' requests to refresh their own results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorehall import keys
from scorehall.analysis import replay
from scorehall.operators import boards, refresh
from scorehall.plans import refresh as refresh_plan
from scorehall.queries.inputs import SourceLike, open_source, read_tables, scratch_store
from scorehall.queries.scores import (
    GREATEST_TRACK_SQL,
    MARKS_SQL,
    SCORE_CIVIL_SERVICE_SQL,
    SCORE_SIMAK_UI_SQL,
    WEIGHTED_POINTS_SQL,
)
from scorehall.queries.sheets import EXPLODE_CANDIDATE_ANSWERS_SQL, INVALID_PAYLOADS_SQL
from scorehall.queries.weights import CLASSIFY_EXAMS_SQL
from scorehall.sources.readers import Source
from scorehall.sources.scratch import materialize
from scorehall.sources.tables import (
    ANSWER_LOG,
    CANDIDATES,
    EXAMS,
    PROFILES,
    RANKINGS,
    REFRESH_REQUESTS,
)


def _score_refresh_requests(source: Source) -> DataFrame:
    return refresh_plan.score_requests(
        source, source.read(REFRESH_REQUESTS), source.read(EXAMS)
    )


def refresh_outcomes(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return each requested candidate's refresh outcome: 'ok' or the rejection reason."""
    return _score_refresh_requests(open_source(spark, data)).select(
        "exam_id", "user_id", "outcome"
    )


_SCHEME_SQL = f"""coalesce(
    (SELECT scheme FROM ({CLASSIFY_EXAMS_SQL}) AS listed WHERE listed.exam_id = asked.exam_id),
    'weighted')"""

REFRESH_OUTCOMES_SQL = f"""
WITH elements AS MATERIALIZED ({EXPLODE_CANDIDATE_ANSWERS_SQL}),
parsed AS (
    SELECT exam_id, user_id, bool_or(subject_id IS NULL OR item_no IS NULL) AS unusable
    FROM elements GROUP BY ALL),
matched AS (
    SELECT DISTINCT exam_id, user_id, true AS scorable
    FROM elements JOIN questions USING (exam_id, subject_id, item_no)
    JOIN subjects USING (subject_id)),
flagged AS (SELECT DISTINCT exam_id, user_id, true AS faulty FROM ({INVALID_PAYLOADS_SQL}))
SELECT exam_id, user_id, CASE
    WHEN coalesce(exam_id, 0) = 0 OR coalesce(user_id, 0) = 0 THEN 'invalid_request'
    WHEN unusable IS NULL THEN if(faulty, 'invalid_data', 'not_attempted')
    WHEN unusable THEN 'invalid_data'
    WHEN scorable IS NULL AND {_SCHEME_SQL} NOT IN ('civil_service', 'simak_ui')
        THEN 'not_attempted'
    WHEN user_id NOT IN (SELECT user_id FROM candidates) THEN 'user_not_found'
    ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT exam_id, user_id FROM refresh_requests) AS asked
LEFT JOIN parsed USING (exam_id, user_id)
LEFT JOIN matched USING (exam_id, user_id)
LEFT JOIN flagged USING (exam_id, user_id)
"""
_ACCEPTED_SQL = (
    f"SELECT exam_id, user_id FROM ({REFRESH_OUTCOMES_SQL}) WHERE outcome = 'ok'"
)


def score_incremental(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Score accepted requests directly from submissions using the single-candidate rules."""
    return refresh.filter_accepted(_score_refresh_requests(open_source(spark, data)))


SCORE_INCREMENTAL_SQL = f"""
WITH accepted AS MATERIALIZED (SELECT *, {_SCHEME_SQL} AS scheme FROM ({_ACCEPTED_SQL}) AS asked),
kept AS (
    SELECT * FROM ({EXPLODE_CANDIDATE_ANSWERS_SQL})
    QUALIFY row_number() OVER (PARTITION BY exam_id, user_id, subject_id, item_no
        ORDER BY submission_id DESC, element_no DESC) = 1)
SELECT exam_id, user_id, scheme, coalesce({GREATEST_TRACK_SQL}, 'Saintek') AS track,
    CASE scheme WHEN 'um_ugm' THEN sum({MARKS_SQL}) / 360 * 1000
        WHEN 'tka' THEN 5 * count(*) FILTER (lower(status) = 'benar')
        ELSE {WEIGHTED_POINTS_SQL} / 7 END AS total
FROM accepted JOIN kept USING (exam_id, user_id)
JOIN questions USING (exam_id, subject_id, item_no) JOIN subjects USING (subject_id)
WHERE scheme NOT IN ('civil_service', 'simak_ui') GROUP BY exam_id, user_id, scheme
UNION ALL
SELECT exam_id, user_id, scheme, track, total FROM accepted
JOIN ({SCORE_CIVIL_SERVICE_SQL} UNION ALL {SCORE_SIMAK_UI_SQL}) USING (exam_id, user_id)
"""


def lookup_profiles(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the username and deduplicated profile a refresh would store per known requester."""
    requests, *account_tables = read_tables(
        spark, data, REFRESH_REQUESTS, CANDIDATES, PROFILES
    )
    return boards.lookup_profiles(
        requests.select("user_id").distinct(), *account_tables
    )


LOOKUP_PROFILES_SQL = """
SELECT user_id, coalesce(username, '') AS username, institution, province_id
FROM candidates LEFT JOIN (
    SELECT user_id, nullif(institution, '') AS institution, nullif(province_id, 0) AS province_id
    FROM candidate_profiles) USING (user_id)
WHERE user_id IN (SELECT user_id FROM refresh_requests)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY institution DESC, province_id DESC) = 1
"""


def upsert_candidate_answers(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Replace the refreshed candidates' answers and return the updated answer log."""
    store = scratch_store(spark, data)
    requests = store.read(REFRESH_REQUESTS)
    exams = store.read(EXAMS)
    with store.transaction():
        refresh_plan.upsert_answers(
            store, refresh_plan.assess_requests(store, requests, exams)
        )
    return store.read(ANSWER_LOG).drop("answer_id")


UPSERT_CANDIDATE_ANSWERS_SQL = f"""
WITH accepted AS MATERIALIZED ({_ACCEPTED_SQL})
SELECT * EXCLUDE (answer_id) FROM answer_log ANTI JOIN accepted USING (exam_id, user_id)
UNION ALL
SELECT * EXCLUDE (submission_id, element_no)
FROM ({EXPLODE_CANDIDATE_ANSWERS_SQL}) SEMI JOIN accepted USING (exam_id, user_id)
"""


def upsert_candidate_rankings(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Upsert one row per refreshed candidate and return the updated rankings table."""
    store = scratch_store(spark, data)
    upserted = refresh_plan.upsert_rankings(
        store, materialize(score_incremental(spark, store))
    )
    refreshed_flags = upserted.select(*keys.SITTING_KEY, lit(True).alias("refreshed"))
    rankings = store.read(RANKINGS).join(
        refreshed_flags, ["exam_id", "user_id"], "left"
    )
    return rankings.fillna(False, "refreshed")


UPSERT_CANDIDATE_RANKINGS_SQL = f"""
WITH scores AS MATERIALIZED ({SCORE_INCREMENTAL_SQL})
SELECT exam_id, user_id, username, track, total, institution, province_id,
    if(refreshed, rank() OVER (PARTITION BY exam_id ORDER BY round(total, 4) DESC), rank_no)
        AS rank_no,
    exam_year, refreshed
FROM (
    SELECT *, false AS refreshed FROM stored_rankings ANTI JOIN scores USING (exam_id, user_id)
    UNION ALL BY NAME
    SELECT *, 2026 AS exam_year, true AS refreshed
    FROM scores JOIN ({LOOKUP_PROFILES_SQL}) USING (user_id))
"""


def refresh_candidates(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Refresh requested candidates in all four result tables and return outcome, total and rank."""
    store = scratch_store(spark, data)
    return refresh_plan.refresh_candidates(
        store, store.read(REFRESH_REQUESTS), store.read(EXAMS)
    )


REFRESH_CANDIDATES_SQL = f"""
SELECT exam_id, user_id, outcome, total, rank_no FROM ({REFRESH_OUTCOMES_SQL})
LEFT JOIN (SELECT * FROM ({UPSERT_CANDIDATE_RANKINGS_SQL}) WHERE refreshed) USING (exam_id, user_id)
"""


def replay_refresh_ranks(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Replay refresh requests in time order and return each one's point-in-time rank."""
    requests, rankings = read_tables(spark, data, REFRESH_REQUESTS, RANKINGS)
    scores = materialize(score_incremental(spark, data))
    return replay.replay_refresh_ranks(requests, scores, rankings)


REPLAY_REFRESH_RANKS_SQL = f"""
WITH served AS MATERIALIZED (
    SELECT DISTINCT exam_id, user_id, requested_at, total
    FROM refresh_requests JOIN ({SCORE_INCREMENTAL_SQL}) USING (exam_id, user_id)),
upserts AS (SELECT exam_id, user_id, total, min(requested_at) AS moment FROM served GROUP BY ALL),
lifetimes AS (
    SELECT exam_id, total, moment AS since, NULL AS until FROM upserts
    UNION ALL
    SELECT exam_id, stored_rankings.total, NULL, moment
    FROM stored_rankings LEFT JOIN upserts USING (exam_id, user_id))
SELECT *, 1 + (
    SELECT count(*) FROM lifetimes AS rival
    WHERE rival.exam_id = served.exam_id AND round(rival.total, 4) > round(served.total, 4)
        AND coalesce(since <= requested_at, true) AND coalesce(until > requested_at, true)
) AS rank_no
FROM served
"""
