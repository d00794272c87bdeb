"""Streaming queries that process all available files of a table and return the result."""

from pyspark.sql import DataFrame, SparkSession

from scorehall.queries.inputs import SourceLike, scratch_store
from scorehall.queries.refresh import REFRESH_OUTCOMES_SQL, SCORE_INCREMENTAL_SQL
from scorehall.queries.scores import SCORE_CIVIL_SERVICE_SQL, SCORE_SIMAK_UI_SQL
from scorehall.queries.sheets import EXPLODE_ANSWERS_SQL, STRICT_JSON_SQL
from scorehall.queries.weights import QUESTION_DIFFICULTY_SQL, QUESTION_WEIGHTS_SQL
from scorehall.sources.tables import (
    ANSWER_LOG,
    EXAMS,
    REFRESH_REQUESTS,
    RESULT_TABLES,
    SUBMISSIONS,
)
from scorehall.streaming import answers, monitors, results


def stream_ingest_answers(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Ingest streamed answer sheets and return the flattened answer table."""
    store = scratch_store(spark, data)
    answers.ingest_saves(store, store.stream(SUBMISSIONS)).awaitTermination()
    return store.read(answers.SHEET_ANSWERS)


STREAM_INGEST_ANSWERS_SQL = EXPLODE_ANSWERS_SQL


def stream_question_weights(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Update question difficulties and weights from a stream of new and revised answers."""
    store = scratch_store(spark, data)
    answer_log = store.stream(ANSWER_LOG)
    answers.track_question_weights(store, answer_log).awaitTermination()
    return store.read(answers.QUESTION_STATISTICS)


STREAM_QUESTION_WEIGHTS_SQL = f"""
SELECT * FROM ({QUESTION_DIFFICULTY_SQL})
JOIN ({QUESTION_WEIGHTS_SQL}) USING (exam_id, subject_id, item_no)
"""


def stream_refresh_candidates(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Refresh a candidate's result on each submission, starting from empty result tables."""
    store = scratch_store(spark, data, start_empty=RESULT_TABLES)
    submissions = store.stream(SUBMISSIONS)
    results.refresh_on_save(store, submissions, store.read(EXAMS)).awaitTermination()
    return results.get_current_results(store)


STREAM_REFRESH_CANDIDATES_SQL = f"""
WITH refresh_requests AS (SELECT exam_id, user_id FROM submissions)
SELECT * EXCLUDE (scheme),
    rank() OVER (PARTITION BY exam_id ORDER BY round(total, 4) DESC) AS rank_no
FROM ({SCORE_INCREMENTAL_SQL})
"""


def stream_refresh_requests(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Process streamed requests and return each requester's outcome, total and request count."""
    store = scratch_store(spark, data)
    requests = store.stream(REFRESH_REQUESTS)
    results.serve_requests(store, requests, store.read(EXAMS)).awaitTermination()
    return store.read(results.SERVED_REQUESTS)


STREAM_REFRESH_REQUESTS_SQL = f"""
SELECT served.exam_id, served.user_id, outcome, total,
    count(DISTINCT requested_at) AS n_requests, max(requested_at) AS last_requested_at
FROM (
    SELECT * FROM ({REFRESH_OUTCOMES_SQL})
    LEFT JOIN ({SCORE_INCREMENTAL_SQL}) USING (exam_id, user_id)) AS served
JOIN refresh_requests AS sent
    ON sent.exam_id IS NOT DISTINCT FROM served.exam_id
    AND sent.user_id IS NOT DISTINCT FROM served.user_id
GROUP BY ALL
"""


def stream_live_top_candidates(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Track the live top ten candidates of each exam scored from sheet counters."""
    store = scratch_store(spark, data)
    submissions = store.stream(SUBMISSIONS)
    results.track_top_candidates(
        store, submissions, store.read(EXAMS)
    ).awaitTermination()
    return store.read(results.LIVE_TOP)


STREAM_LIVE_TOP_CANDIDATES_SQL = f"""
SELECT exam_id, user_id, username, total,
    rank() OVER (PARTITION BY exam_id ORDER BY total DESC) AS rank_no
FROM ({SCORE_CIVIL_SERVICE_SQL} UNION ALL {SCORE_SIMAK_UI_SQL}) JOIN candidates USING (user_id)
QUALIFY rank_no <= 10
"""


def stream_payload_health(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Count streamed submissions and invalid payloads per exam and hour."""
    store = scratch_store(spark, data)
    monitors.monitor_payloads(store, store.stream(SUBMISSIONS)).awaitTermination()
    return store.read(monitors.PAYLOAD_HEALTH)


STREAM_PAYLOAD_HEALTH_SQL = f"""
SELECT exam_id, time_bucket(INTERVAL 1 HOUR, saved_at) AS hour_start, count(*) AS n_saves,
    count(*) FILTER (coalesce(payload, '') = '') AS n_missing,
    count(*) FILTER (payload <> '' AND shape IS NULL) AS n_malformed,
    count(*) FILTER (shape = 'ARRAY') AS n_arrays, count(*) FILTER (shape <> 'ARRAY') AS n_other
FROM (SELECT *, json_type({STRICT_JSON_SQL}) AS shape FROM submissions) GROUP BY ALL
"""


def stream_sitting_sessions(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Sessionize each candidate's submissions as they arrive."""
    store = scratch_store(spark, data)
    monitors.track_sessions(store, store.stream(SUBMISSIONS)).awaitTermination()
    return store.read(monitors.SESSIONS)


STREAM_SITTING_SESSIONS_SQL = """
SELECT exam_id, user_id, min(saved_at) AS first_saved_at, max(saved_at) AS last_saved_at,
    count(*) AS n_saves, count(DISTINCT subject_id) AS n_subjects
FROM (
    SELECT *, count(*) FILTER (pause > 3600000000) OVER (
        PARTITION BY exam_id, user_id ORDER BY saved_at) AS session_no
    FROM (
        SELECT *, epoch_us(saved_at) - lag(epoch_us(saved_at)) OVER (
            PARTITION BY exam_id, user_id ORDER BY saved_at) AS pause
        FROM submissions
        WHERE exam_id IS NOT NULL AND user_id IS NOT NULL AND saved_at IS NOT NULL))
GROUP BY exam_id, user_id, session_no
"""
