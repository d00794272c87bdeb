"""Data quality queries that check consistency across tables."""

from pyspark.sql import DataFrame, SparkSession

from scorehall.analysis import audits
from scorehall.queries.inputs import SourceLike, open_source, read_table, read_tables
from scorehall.queries.sheets import (
    EXPLODE_ANSWERS_SQL,
    LATEST_ANSWERS_SQL,
    LATEST_SUBMISSIONS_SQL,
    answers_sql,
    latest_submissions,
)
from scorehall.sources.tables import (
    ANSWER_LOG,
    EXAMS,
    QUESTIONS,
    REFRESH_REQUESTS,
    SUBMISSIONS,
)

_LAST_ELEMENTS_SQL = f"""
SELECT * FROM ({EXPLODE_ANSWERS_SQL})
QUALIFY element_no = max(element_no) OVER (PARTITION BY submission_id, item_no)
"""


def reconcile_correct_counts(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Reconcile each latest submission's correct count with its statuses and the answer key."""
    questions = read_table(spark, data, QUESTIONS)
    return audits.reconcile_correct_counts(latest_submissions(spark, data), questions)


RECONCILE_CORRECT_COUNTS_SQL = f"""
SELECT submission_id, exam_id, user_id, subject_id, n_correct,
    coalesce(n_status, 0) AS by_status, coalesce(n_key, 0) AS by_key,
    CASE WHEN n_status IS NULL THEN 'no_answers'
        WHEN n_correct IS NULL THEN 'counter_missing'
        WHEN n_correct <> n_status AND subject_id IS DISTINCT FROM 69 THEN 'counter_differs'
        WHEN n_status <> n_key THEN 'key_differs' ELSE 'consistent' END AS finding
FROM ({LATEST_SUBMISSIONS_SQL}) LEFT JOIN (
    SELECT submission_id, count(*) FILTER (lower(status) = 'benar') AS n_status,
        count(*) FILTER (answer <> '' AND lower(answer) = lower(answer_key)) AS n_key
    FROM ({_LAST_ELEMENTS_SQL}) LEFT JOIN questions USING (exam_id, subject_id, item_no)
    GROUP BY ALL) USING (submission_id)
"""


def answer_log_drift(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compare the answer log with submissions to find listed exams that need re-ingesting."""
    return audits.answer_log_drift(
        *read_tables(spark, data, EXAMS, SUBMISSIONS, ANSWER_LOG)
    )


_COMPARED_SQL = """
exam_id, [user_id, subject_id, item_no]::VARCHAR AS place,
list_transform([status, answer, track], lambda text: lower(coalesce(text, '')))
"""
ANSWER_LOG_DRIFT_SQL = f"""
SELECT exam_id,
    count(kept) FILTER (sent IS NULL) AS only_stored,
    count(sent) FILTER (kept IS NULL) AS only_sheets,
    count(*) FILTER (kept = sent) AS n_same, count(*) FILTER (kept <> sent) AS n_different,
    only_stored + only_sheets + n_different = 0 AS in_step
FROM exams LEFT JOIN (
    SELECT * FROM (SELECT {_COMPARED_SQL} AS kept FROM ({LATEST_ANSWERS_SQL}))
    FULL JOIN (SELECT {_COMPARED_SQL} AS sent FROM ({_LAST_ELEMENTS_SQL})) USING (exam_id, place)
) USING (exam_id)
GROUP BY exam_id
"""


def orphan_audit(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Count orphan rows for each user, question, subject and province foreign key."""
    return audits.orphan_audit(open_source(spark, data))


ORPHAN_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source_table, '{target}' AS target_table, count(*) AS n_rows,
        count(*) FILTER (NOT complete) AS null_rows,
        count(*) FILTER (complete AND NOT found) AS orphan_rows,
        count(DISTINCT ids) FILTER (complete AND NOT found) AS orphan_keys
    FROM (
        SELECT ids, list_count(ids) = len(ids) AS complete,
            ids::VARCHAR IN (SELECT [{key_columns}]::VARCHAR FROM {target}) AS found
        FROM (SELECT [{key_columns}] AS ids FROM {source}))
    """
    for target, key_columns, sources in (
        (
            "candidates",
            "user_id",
            "submissions answer_log stored_rankings candidate_profiles",
        ),
        ("subjects", "subject_id", "submissions questions"),
        ("provinces", "province_id", "stored_rankings candidate_profiles"),
        ("questions", "exam_id, subject_id, item_no", "answer_log"),
    )
    for source in sources.split()
)


def recover_hidden_sheets(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Find the last valid submission to restore where the latest one is malformed or empty."""
    return audits.recover_hidden_sheets(read_table(spark, data, SUBMISSIONS))


RECOVER_HIDDEN_SHEETS_SQL = f"""
WITH last_usable AS (
    SELECT DISTINCT ON (exam_id, user_id, subject_id) * FROM (
        SELECT exam_id, user_id, subject_id, submission_id AS restore_id, count(*) AS n_answers
        FROM ({answers_sql("SELECT * FROM submissions")}) GROUP BY ALL)
    ORDER BY restore_id DESC)
SELECT exam_id, user_id, subject_id, max(submission_id) AS latest_id, restore_id, n_answers,
    count(*) AS saves_skipped
FROM last_usable JOIN submissions USING (exam_id, user_id, subject_id)
WHERE submission_id > restore_id GROUP BY ALL
"""


def overwritten_saves(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Find answer sheets where an older save arrived out of order and overwrote a newer one."""
    return audits.overwritten_saves(read_table(spark, data, SUBMISSIONS))


OVERWRITTEN_SAVES_SQL = f"""
SELECT DISTINCT ON (latest_id) exam_id, user_id, subject_id,
    latest.submission_id AS latest_id, latest.saved_at AS latest_saved_at,
    other.submission_id AS newest_id, other.saved_at AS newest_saved_at
FROM submissions AS latest JOIN submissions AS other USING (exam_id, user_id, subject_id)
WHERE other.saved_at > latest.saved_at
    AND latest.submission_id IN (SELECT submission_id FROM ({LATEST_SUBMISSIONS_SQL}))
ORDER BY newest_saved_at DESC, newest_id DESC
"""


def stale_refreshes(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Find candidates with submissions saved after their latest refresh request."""
    return audits.stale_refreshes(
        *read_tables(spark, data, REFRESH_REQUESTS, SUBMISSIONS)
    )


STALE_REFRESHES_SQL = """
SELECT exam_id, user_id, last_requested_at,
    max(submission_id) FILTER (saved_at <= last_requested_at) AS seen_submission_id,
    count(*) FILTER (saved_at > last_requested_at) AS later_saves,
    count(DISTINCT subject_id) FILTER (saved_at > last_requested_at) AS later_subjects
FROM (
    SELECT exam_id, user_id, max(requested_at) AS last_requested_at
    FROM refresh_requests WHERE exam_id <> 0 AND user_id <> 0 GROUP BY ALL)
JOIN submissions USING (exam_id, user_id)
GROUP BY ALL HAVING later_saves > 0
"""
