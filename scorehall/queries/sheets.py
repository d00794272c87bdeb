"""Queries that select the latest versions and flatten answer sheets."""

from pyspark.sql import DataFrame, SparkSession

from scorehall.operators import sheets, versions
from scorehall.operators.scope import filter_by_exams, filter_by_requests
from scorehall.plans.ingest import read_answers_lenient
from scorehall.queries.inputs import SourceLike, read_table, read_tables, scratch_store
from scorehall.sources.tables import ANSWER_LOG, EXAMS, REFRESH_REQUESTS, SUBMISSIONS


def scoped_submissions(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the full submission history of candidates who requested a refresh."""
    submissions, requests = read_tables(spark, data, SUBMISSIONS, REFRESH_REQUESTS)
    return filter_by_requests(submissions, requests).drop("saved_at")


SCOPED_SUBMISSIONS_SQL = """
SELECT * EXCLUDE (saved_at) FROM submissions SEMI JOIN refresh_requests USING (exam_id, user_id)
WHERE exam_id <> 0 AND user_id <> 0
"""


def latest_submissions(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return each candidate's latest submission per exam and subject."""
    return versions.latest_submissions(read_table(spark, data, SUBMISSIONS)).drop(
        "saved_at"
    )


LATEST_SUBMISSIONS_SQL = """
SELECT * EXCLUDE (saved_at) FROM submissions WHERE submission_id IN (
    SELECT max(submission_id) FROM submissions GROUP BY exam_id, user_id, subject_id)
"""


def latest_answers(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the latest stored version of each candidate's answer to each question."""
    return versions.latest_answers(read_table(spark, data, ANSWER_LOG))


LATEST_ANSWERS_SQL = """
SELECT * FROM answer_log WHERE answer_id IN (
    SELECT max(answer_id) FROM answer_log GROUP BY exam_id, user_id, subject_id, item_no)
"""

# DuckDB accepts trailing commas, NaN and Infinity, so reject them outside string literals.
STRICT_JSON_SQL = r"""
CASE WHEN json_valid(payload) AND NOT regexp_matches(
    regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]|nan|inf', 'i')
THEN payload END
"""


def payload_stats(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Count the latest sheets and valid JSON payloads per listed exam, with its ingest outcome."""
    exams, submissions = read_tables(spark, data, EXAMS, SUBMISSIONS)
    latest = versions.latest_submissions(filter_by_exams(submissions, exams))
    return sheets.payload_stats(sheets.parse_sheets(latest), exams)


PAYLOAD_STATS_SQL = f"""
SELECT exam_id,
    CASE WHEN source_rows = 0 THEN 'no_data'
        WHEN valid_json_rows = 0 THEN 'no_valid_payload' ELSE 'ok' END AS outcome,
    source_rows, valid_json_rows
FROM (
    SELECT exam_id, count(submission_id) AS source_rows, count({STRICT_JSON_SQL}) AS valid_json_rows
    FROM exams LEFT JOIN ({LATEST_SUBMISSIONS_SQL}) USING (exam_id) GROUP BY exam_id)
"""


def _fields_sql(sheets_sql: str) -> str:
    """Build SQL for one row per element, with fields as JSON. Duplicate keys use the last value."""
    fields = ", ".join(
        f"field_values[list_position(field_names, '{name}')] AS {name}"
        for name in ("id_mapel", "no_soal", "status", "jawaban", "peminatan")
    )
    return f"""
    SELECT * EXCLUDE (field_names, field_values), {fields} FROM (
        SELECT *, list_reverse(json_keys(element)) AS field_names,
            list_reverse(json_extract(element, '$.*')) AS field_values
        FROM (
            SELECT submission_id, user_id, exam_id, subject_id, track, unnest(elements) AS element,
                (generate_subscripts(elements, 1) - 1)::INT AS element_no,
                list_position(elements::VARCHAR[], 'null') - 1 AS first_null
            FROM (
                SELECT *, json_extract({STRICT_JSON_SQL}, '$[*]') AS elements
                FROM ({sheets_sql}))))
    """


def _number_sql(field: str, kind: str, lenient: bool) -> str:
    text = f"trim({field} ->> '$')"
    return rf"""CASE
        WHEN {lenient} AND ({field}::VARCHAR IN ('null', 'false') OR {text} = '') THEN 0
        WHEN {lenient} AND {field}::VARCHAR = 'true' THEN 1
        WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS {kind})
        WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(trunc(try_cast({text} AS DOUBLE)) AS {kind}) END"""


def _answer_columns_sql(lenient: bool) -> str:
    def text_sql(field: str) -> str:
        return f"""CASE WHEN json_type({field}) NOT IN ('ARRAY', 'OBJECT')
            AND NOT ({lenient} AND {field}::VARCHAR IN ('false', '0', '0.0', '-0.0'))
            THEN nullif({field} ->> '$', '') END"""

    return f"""{_number_sql("no_soal", "INT", lenient)} AS item_no,
        replace(coalesce({text_sql("status")}, ''), '"', '') AS status,
        replace(coalesce({text_sql("jawaban")}, ''), '"', '') AS answer,
        replace(coalesce({text_sql("peminatan")}, track, ''), '"', '') AS track"""


def answers_sql(sheets_sql: str, lenient: bool = False) -> str:
    """Build SQL that extracts the valid answers from the sheets selected by `sheets_sql`."""
    return f"""
    SELECT * FROM (
        SELECT submission_id, element_no, user_id, exam_id, subject_id,
            {_answer_columns_sql(lenient)}
        FROM ({_fields_sql(sheets_sql)}))
    WHERE item_no IS NOT NULL
    """


def explode_answers(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Flatten the latest JSON answer sheets into one row per answer."""
    return sheets.explode_answers(latest_submissions(spark, data))


EXPLODE_ANSWERS_SQL = answers_sql(LATEST_SUBMISSIONS_SQL)


def explode_answers_lenient(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Flatten the latest sheets with lenient type coercion and report exams that yield no rows."""
    return read_answers_lenient(scratch_store(spark, data))


EXPLODE_ANSWERS_LENIENT_SQL = answers_sql(LATEST_SUBMISSIONS_SQL, lenient=True)


def explode_candidate_answers(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Flatten the latest sheets using the refresh rules, reading the subject from each element."""
    return sheets.explode_candidate_answers(latest_submissions(spark, data))


EXPLODE_CANDIDATE_ANSWERS_SQL = f"""
SELECT submission_id, element_no, user_id, exam_id,
    {_number_sql("id_mapel", "BIGINT", lenient=True)} AS subject_id,
    {_answer_columns_sql(lenient=True)}
FROM ({_fields_sql(LATEST_SUBMISSIONS_SQL)})
WHERE first_null IS NULL OR element_no < first_null
"""


def invalid_payloads(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Find the latest sheets with malformed JSON or a null element, for administrator review."""
    return sheets.invalid_payloads(latest_submissions(spark, data))


INVALID_PAYLOADS_SQL = f"""
SELECT submission_id, exam_id, user_id, subject_id,
    if(document IS NULL, 'malformed_json', 'null_element') AS reason,
    coalesce(first_null - 1, 0)::INT AS elements_read
FROM (
    SELECT *, {STRICT_JSON_SQL} AS document,
        list_position(json_extract(document, '$[*]')::VARCHAR[], 'null') AS first_null
    FROM ({LATEST_SUBMISSIONS_SQL}) WHERE payload <> '')
WHERE document IS NULL OR first_null IS NOT NULL
"""
