"""Flatten the latest answer sheets of the given exams into the stored answer table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from scorehall import keys
from scorehall.concurrency import run_concurrently
from scorehall.operators import sheets
from scorehall.operators.scope import get_exam_scope, materialize_exams
from scorehall.operators.versions import (
    latest_submissions,
    range_partition_sheets,
    with_ids_in_scan_order,
)
from scorehall.sources.scratch import materialize, materialize_dense
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import ANSWER_LOG, SUBMISSIONS, Table

logger = logging.getLogger(__name__)

# Lenient-mode outcome for an exam whose valid sheets contain no answers.
NO_VALID_ANSWERS = "no_valid_answers"

INGEST_REPORT = Table(
    "ingest_report",
    {
        "exam_id": "bigint",
        "outcome": "string",
        "source_rows": "bigint",
        "valid_json_rows": "bigint",
        "inserted": "bigint",
        "stored_rows": "bigint",
    },
)
FAILED_EXAMS = Table(
    "failed_exams",
    {"exam_id": "bigint", "outcome": "string", "valid_json_rows": "bigint"},
)


def ingest_answers(
    store: ResultStore, exams: DataFrame, lenient: bool = False
) -> DataFrame:
    """Replace the stored answers of each exam that has a valid sheet, and return the report.

    Other exams are unchanged. If the valid sheets contain no usable elements, strict mode clears
    the exam's answers, while `lenient` mode marks the exam as failed and keeps them.
    """
    exams, exam_ids = materialize_exams(exams)
    with store.transaction():
        latest = latest_submissions(
            range_partition_sheets(store.read(SUBMISSIONS, exam_ids)).rows
        )
        parsed, id_offset = run_concurrently(
            store.spark,
            lambda: _parse_and_materialize(latest, lenient),
            lambda: store.reserve_ids(ANSWER_LOG),
        )
        report = materialize(_validate_exams(parsed, exams, lenient))
        valid_ids = get_exam_scope(report.filter(col("outcome") == sheets.OK))
        answers = with_ids_in_scan_order(
            _extract_answers(parsed, lenient), "answer_id", id_offset
        )
        store.replace_exams(ANSWER_LOG, answers, valid_ids, grouped=True)

        report = _with_row_count(
            report, store.read(ANSWER_LOG, exam_ids), "stored_rows"
        )
        store.replace_exams(INGEST_REPORT, report, exam_ids)
    return store.read(INGEST_REPORT, exam_ids)


def read_answers_lenient(store: ResultStore) -> DataFrame:
    """Return the answers that a lenient ingest of all sheets would store.

    Writes only the `FAILED_EXAMS` report, which lists exams whose valid sheets contain no answers.
    """
    parsed = _parse_and_materialize(
        latest_submissions(store.read(SUBMISSIONS)), lenient=True
    )
    per_exam = parsed.filter(sheets.is_valid_json()).groupBy("exam_id")
    counts = per_exam.agg(
        count("*").alias("valid_json_rows"), F.sum("n_answers").alias("n")
    )
    failed = counts.filter("n = 0").withColumn("outcome", lit(NO_VALID_ANSWERS))
    store.replace_all(FAILED_EXAMS, failed)
    if n_failed := store.read(FAILED_EXAMS).count():
        logger.warning(
            "%d exams failed, as listed in %s", n_failed, store.paths(FAILED_EXAMS)
        )
    return _extract_answers(parsed, lenient=True)


def _parse_and_materialize(latest_sheets: DataFrame, lenient: bool) -> DataFrame:
    """Materialize one parsed row per sheet so reports can read counts without scanning elements."""
    parsed = sheets.parse_answers(latest_sheets, lenient)
    columns = ["submission_id", *keys.SHEET_KEY, "track", "payload_kind", "elements"]
    n_answers = sheets.answer_count(lenient).alias("n_answers")
    return materialize_dense(parsed.select(*columns, n_answers))


def _extract_answers(parsed: DataFrame, lenient: bool) -> DataFrame:
    return sheets.filter_usable_answers(sheets.explode_cells(parsed, lenient))


def _validate_exams(parsed: DataFrame, exams: DataFrame, lenient: bool) -> DataFrame:
    inserted = parsed.groupBy("exam_id").agg(F.sum("n_answers").alias("inserted"))
    report = (
        sheets.payload_stats(parsed, exams).join(inserted, "exam_id", "left").fillna(0)
    )
    if not lenient:
        return report
    is_empty = (col("outcome") == sheets.OK) & (col("inserted") == 0)
    outcome = when(is_empty, NO_VALID_ANSWERS).otherwise(col("outcome"))
    return report.withColumn("outcome", outcome)


def _with_row_count(report: DataFrame, df: DataFrame, count_column: str) -> DataFrame:
    counts = df.groupBy("exam_id").agg(count("*").alias(count_column))
    return report.join(counts, "exam_id", "left").fillna(0, count_column)
