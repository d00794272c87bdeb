"""Queries that run the batch jobs on all listed exams and return their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorehall.operators.scope import ExamIds, get_exam_scope
from scorehall.plans import ingest, process, publish, review
from scorehall.queries.inputs import SourceLike, open_source, scratch_store
from scorehall.queries.scores import RANK_CANDIDATES_SQL
from scorehall.queries.sheets import (
    EXPLODE_ANSWERS_LENIENT_SQL,
    EXPLODE_ANSWERS_SQL,
    LATEST_ANSWERS_SQL,
    LATEST_SUBMISSIONS_SQL,
    PAYLOAD_STATS_SQL,
)
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import EXAMS, REVIEW_ANSWERS, REVIEW_SUBMISSIONS


def _run_job(
    spark: SparkSession, data: SourceLike, job: Callable[[ResultStore, ExamIds], None]
) -> ResultStore:
    store = scratch_store(spark, data)
    job(store, get_exam_scope(store.read(EXAMS)))
    return store


def _ingest_report_sql(answers_sql: str, outcome_if_empty: str) -> str:
    return f"""
    SELECT exam_id, result AS outcome, source_rows, valid_json_rows, inserted,
        if(result = 'ok', inserted, coalesce(n_old, 0)) AS stored_rows
    FROM (
        SELECT *, coalesce(n_new, 0) AS inserted,
            if(outcome = 'ok' AND inserted = 0, '{outcome_if_empty}', outcome) AS result
        FROM ({PAYLOAD_STATS_SQL})
        LEFT JOIN (SELECT exam_id, count(*) AS n_new FROM ({answers_sql}) GROUP BY ALL)
            USING (exam_id)
        LEFT JOIN (SELECT exam_id, count(*) AS n_old FROM answer_log GROUP BY ALL)
            USING (exam_id))
    """


def ingest_answers(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Flatten the listed exams' latest submissions into the answer log and report per exam."""
    store = scratch_store(spark, data)
    return ingest.ingest_answers(store, store.read(EXAMS))


INGEST_ANSWERS_SQL = _ingest_report_sql(EXPLODE_ANSWERS_SQL, "ok")


def ingest_answers_lenient(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Ingest answers with lenient type coercion, failing any exam with no valid answers."""
    store = scratch_store(spark, data)
    return ingest.ingest_answers(store, store.read(EXAMS), lenient=True)


INGEST_ANSWERS_LENIENT_SQL = _ingest_report_sql(
    EXPLODE_ANSWERS_LENIENT_SQL, "no_valid_answers"
)


def process_exams(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Weight, score, rank and snapshot the listed exams, then return their stored rankings."""
    store = scratch_store(spark, data)
    return process.process_exams(store, store.read(EXAMS))


PROCESS_EXAMS_SQL = f"""
SELECT exam_id, user_id, username, track, total, institution, province_id, rank_no,
    2026 AS exam_year
FROM ({RANK_CANDIDATES_SQL})
JOIN candidates USING (user_id) LEFT JOIN candidate_profiles USING (user_id)
"""


def _leaderboard_sql(rankings_sql: str) -> str:
    return f"""
    SELECT * REPLACE (
        coalesce(total, 0) AS total,
        coalesce(institution, '-') AS institution,
        coalesce(province_id, 0) AS province_id)
    FROM (
        SELECT exam_id, user_id, candidates.username, track, total, institution, province_id,
            rank_no, province_name, image,
            rank() OVER (PARTITION BY exam_id ORDER BY total DESC NULLS LAST) AS sort_place
        FROM ({rankings_sql})
        JOIN candidates USING (user_id) LEFT JOIN provinces USING (province_id))
    """


def leaderboard(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return each exam's full leaderboard from the stored rankings, in display order."""
    return publish.read_leaderboards(open_source(spark, data))


LEADERBOARD_SQL = _leaderboard_sql("SELECT * FROM stored_rankings")


def publish_results(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Run the pipeline from raw submissions to published leaderboards for the listed exams."""
    store = scratch_store(spark, data)
    return publish.publish_results(store, store.read(EXAMS)).drop("sort_place")


PUBLISH_RESULTS_SQL = f"""
WITH ingested AS MATERIALIZED (SELECT exam_id FROM ({PAYLOAD_STATS_SQL}) WHERE outcome = 'ok'),
new_log AS MATERIALIZED (
    SELECT * FROM answer_log ANTI JOIN ingested USING (exam_id)
    UNION ALL
    SELECT (SELECT coalesce(max(answer_id), 0) FROM answer_log)
        + row_number() OVER (ORDER BY element_no), * EXCLUDE (submission_id, element_no)
    FROM ({EXPLODE_ANSWERS_SQL}) SEMI JOIN ingested USING (exam_id))
SELECT * EXCLUDE (sort_place) FROM (
    WITH answer_log AS (SELECT * FROM new_log) {_leaderboard_sql(PROCESS_EXAMS_SQL)})
"""


def snapshot_review_answers(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Overwrite the listed exams' review answers with the latest answers and return the table."""
    store = _run_job(spark, data, review.snapshot_review_answers)
    return store.read(REVIEW_ANSWERS).drop("review_id")


SNAPSHOT_REVIEW_ANSWERS_SQL = f"""
SELECT * EXCLUDE (review_id) FROM review_answers ANTI JOIN exams USING (exam_id)
UNION ALL
SELECT * EXCLUDE (answer_id) FROM ({LATEST_ANSWERS_SQL}) SEMI JOIN exams USING (exam_id)
"""


def snapshot_review_submissions(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Overwrite the listed exams' review submissions with the latest ones and return the table."""
    store = _run_job(spark, data, review.snapshot_review_submissions)
    return store.read(REVIEW_SUBMISSIONS)


SNAPSHOT_REVIEW_SUBMISSIONS_SQL = f"""
SELECT * FROM review_submissions ANTI JOIN exams USING (exam_id)
UNION ALL
SELECT * FROM ({LATEST_SUBMISSIONS_SQL}) SEMI JOIN exams USING (exam_id)
"""


def append_review_answers(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Append the listed exams' full answer log to the review answers and return the table."""
    store = _run_job(spark, data, review.append_review_answers)
    return store.read(REVIEW_ANSWERS).drop("review_id")


APPEND_REVIEW_ANSWERS_SQL = """
SELECT * EXCLUDE (review_id) FROM review_answers
UNION ALL
SELECT * EXCLUDE (answer_id) FROM answer_log SEMI JOIN exams USING (exam_id)
"""


def delete_review_answers(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Delete the listed exams' review answers and return the remaining rows."""
    return _run_job(spark, data, review.delete_review_answers).read(REVIEW_ANSWERS)


DELETE_REVIEW_ANSWERS_SQL = (
    "SELECT * FROM review_answers ANTI JOIN exams USING (exam_id)"
)


def review_documents(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Export one JSON review document per candidate and subject, then read the documents back."""
    store = scratch_store(spark, data)
    exam_ids = get_exam_scope(store.read(EXAMS))
    output_dir = store.root.child("review_documents")
    return review.export_review_documents(store, exam_ids, output_dir)


REVIEW_DOCUMENTS_SQL = f"""
WITH answers AS (
    SELECT * FROM ({LATEST_ANSWERS_SQL}) SEMI JOIN questions USING (exam_id, subject_id, item_no)
    WHERE user_id IS NOT NULL AND exam_id IN (SELECT exam_id FROM exams))
SELECT exam_id, user_id, subject_id, subject_name,
    list(struct_pack(item_no := item_no, answer_key, answer, status) ORDER BY item_no) AS entries
FROM (SELECT DISTINCT exam_id, user_id, subject_id FROM answers)
JOIN questions USING (exam_id, subject_id)
LEFT JOIN answers USING (exam_id, user_id, subject_id, item_no)
LEFT JOIN subjects USING (subject_id)
GROUP BY ALL
"""
