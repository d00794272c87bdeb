"""Preview what a full run would publish, without modifying any table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorehall import keys, rules
from scorehall.functions.marking import verdict
from scorehall.operators import sheets
from scorehall.operators.schemes import select_exams_by_scheme
from scorehall.operators.scope import filter_by_exams, filter_known_users
from scorehall.operators.scoring import score_by_status, score_exams
from scorehall.operators.versions import (
    keep_latest,
    latest_answers,
    latest_submissions,
    range_partition_sheets,
)
from scorehall.operators.weights import merge_weights
from scorehall.sources.readers import Source
from scorehall.sources.scratch import materialize
from scorehall.sources.tables import (
    ANSWER_LOG,
    CANDIDATES,
    QUESTIONS,
    SUBJECTS,
    SUBMISSIONS,
)

_STATUS_COLUMNS = [*keys.ANSWER_KEY_COLUMNS, "status", "track"]
_ANSWER_COLUMNS = [*_STATUS_COLUMNS, "answer"]


def stored_answers(
    tables: Source, exams: DataFrame, columns: Sequence[str] = _ANSWER_COLUMNS
) -> DataFrame:
    """Return the exams' latest stored answers, materialized for reuse in weighting and scoring."""
    latest = latest_answers(filter_by_exams(tables.read(ANSWER_LOG), exams))
    return materialize(latest.select(*columns))


def preview_question_weights(
    tables: Source, exams: DataFrame, answers: DataFrame
) -> DataFrame:
    """Return the question table that a run over the latest `answers` would produce."""
    verdicts = answers.withColumn("verdict", verdict())
    return materialize(merge_weights(exams, tables.read(QUESTIONS), verdicts))


def preview_weighted_scores(tables: Source, exams: DataFrame) -> DataFrame:
    """Return scores using the weights a run would assign. All exams are scored by status."""
    answers = stored_answers(tables, exams, _STATUS_COLUMNS)
    scores = score_by_status(
        answers, exams, preview_question_weights(tables, exams, answers)
    )
    return filter_known_users(scores, tables.read(CANDIDATES))


def preview_scores(
    tables: Source, exams: DataFrame, ingest_first: bool = False
) -> DataFrame:
    """Return the scores that processing the exams would produce (publishing, if `ingest_first`)."""
    answer_exams = select_exams_by_scheme(exams, rules.SCORED_BY_ANSWERS)
    counter_exams = select_exams_by_scheme(exams, rules.SCORED_BY_COUNTERS)
    answers = (_preview_ingested_answers if ingest_first else stored_answers)(
        tables, answer_exams
    )
    return score_exams(
        latest_submissions(filter_by_exams(tables.read(SUBMISSIONS), counter_exams)),
        answers,
        exams,
        preview_question_weights(tables, exams, answers),
        tables.read(SUBJECTS),
        tables.read(CANDIDATES),
    )


def _preview_ingested_answers(tables: Source, exams: DataFrame) -> DataFrame:
    """Preview the latest answers after ingest. Exams with no valid sheet keep stored answers."""
    submissions = range_partition_sheets(
        filter_by_exams(tables.read(SUBMISSIONS), exams)
    ).rows
    cells = sheets.read_cells(latest_submissions(submissions))
    cells = keep_latest(cells, keys.ANSWER_KEY_COLUMNS, "element_no")
    cells = materialize(cells.select(*_ANSWER_COLUMNS, "payload_kind"))
    failed_exams = sheets.payload_stats(cells, exams).filter(
        col("outcome") != sheets.OK
    )
    retained_answers = stored_answers(tables, failed_exams)
    return (
        cells.dropna(subset="item_no")
        .select(_ANSWER_COLUMNS)
        .unionByName(retained_answers)
    )
