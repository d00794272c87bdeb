"""Incrementally update flattened answers and question weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from scorehall import keys
from scorehall.concurrency import run_concurrently
from scorehall.functions.marking import verdict
from scorehall.operators import sheets
from scorehall.operators.versions import (
    get_latest_answer_attributes,
    latest_submissions,
    range_partition_sheets,
)
from scorehall.operators.weights import question_difficulty, with_weights
from scorehall.sources.scratch import materialize, materialize_dense
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import ANSWER_TYPES, QUESTIONS, SUBMISSIONS, Table
from scorehall.streaming.runner import (
    filter_newer_than_stored,
    start_stream,
    state_table,
)

SHEET_ANSWERS = Table(
    "sheet_answers",
    {"submission_id": "bigint", "element_no": "int", **ANSWER_TYPES},
    key=keys.SHEET_KEY,
    by_exam=True,
)
# The latest submission id per sheet, tracked separately because a malformed save has no answers.
SHEET_VERSIONS = state_table(
    "sheet_versions",
    dict.fromkeys([*keys.SHEET_KEY, "submission_id"], "bigint"),
    id_column="submission_id",
    key=keys.SHEET_KEY,
)
UNREADABLE_SAVES = Table(
    "unreadable_saves",
    {**SUBMISSIONS.types, "payload_kind": "string"},
    key=["submission_id"],
)
ANSWER_VERDICTS = state_table(
    "answer_verdicts",
    {
        **{column: ANSWER_TYPES[column] for column in keys.ANSWER_KEY_COLUMNS},
        "answer_id": "bigint",
        "verdict": "boolean",
    },
    id_column="answer_id",
    key=keys.ANSWER_KEY_COLUMNS,
)
QUESTION_STATISTICS = Table(
    "question_statistics",
    {
        **{column: QUESTIONS.types[column] for column in keys.QUESTION_KEY},
        "correct": "bigint",
        "attempts": "bigint",
        "difficulty": "double",
        "weight": "double",
    },
    key=keys.SUBJECT_KEY,
)


def ingest_saves(
    store: ResultStore, saves: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Flatten each sheet's latest submission in the stream and upsert it into `SHEET_ANSWERS`.

    Every save whose payload isn't valid JSON is quarantined in `UNREADABLE_SAVES`.
    """

    def apply_batch(batch: DataFrame) -> None:
        parsed = materialize_dense(_parse_saves(batch))
        max_ids = parsed.groupBy(keys.SHEET_KEY).agg(
            F.max("submission_id").alias("submission_id")
        )
        versions = filter_newer_than_stored(store, SHEET_VERSIONS, materialize(max_ids))
        new_saves = parsed
        if store.paths(SHEET_VERSIONS):
            new_saves = parsed.join(versions, "submission_id", "left_semi")
        latest_sheets = latest_submissions(range_partition_sheets(new_saves).rows)
        answers = sheets.filter_usable_answers(sheets.explode_cells(latest_sheets))

        run_concurrently(
            store.spark,
            lambda: store.upsert(SHEET_VERSIONS, versions),
            lambda: store.upsert(SHEET_ANSWERS, answers, versions, grouped=True),
            lambda: store.upsert(
                UNREADABLE_SAVES, materialize(_get_unreadable_saves(parsed))
            ),
        )

    return start_stream(store, "ingest_saves", saves, apply_batch, interval)


def track_question_weights(
    store: ResultStore, answers: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `QUESTION_STATISTICS` from a stream of answer versions.

    The table is initialized with a row per question. A revised answer retracts its previous
    version's counts, so old answers are never recounted. Only affected subjects are rewritten.
    """

    def apply_batch(batch: DataFrame) -> None:
        questions = store.read(QUESTIONS)
        statistics = store.read(QUESTION_STATISTICS)
        matched = batch.join(questions, keys.QUESTION_KEY, "left_semi")
        latest = get_latest_answer_attributes(
            matched, answer_id=col("answer_id"), verdict=verdict()
        )
        updates = filter_newer_than_stored(
            store, ANSWER_VERDICTS, materialize(latest), "verdict"
        )

        def update_statistics() -> None:
            new_questions = questions.join(statistics, keys.QUESTION_KEY, "left_anti")
            subjects = materialize(
                updates[keys.SUBJECT_KEY]
                .union(new_questions[keys.SUBJECT_KEY])
                .distinct()
            )
            affected_questions = questions.join(subjects, keys.SUBJECT_KEY, "left_semi")
            counts = _update_counts(
                statistics.join(subjects, keys.SUBJECT_KEY, "left_semi"), updates
            )
            store.upsert(
                QUESTION_STATISTICS,
                _compute_question_statistics(affected_questions, counts),
                subjects,
            )

        run_concurrently(
            store.spark,
            lambda: store.upsert(ANSWER_VERDICTS, updates),
            update_statistics,
        )

    if not store.paths(QUESTION_STATISTICS):
        empty_counts = QUESTION_STATISTICS.empty(store.spark)
        store.replace_all(
            QUESTION_STATISTICS,
            _compute_question_statistics(store.read(QUESTIONS), empty_counts),
        )
    return start_stream(store, "track_question_weights", answers, apply_batch, interval)


def _compute_question_statistics(questions: DataFrame, counts: DataFrame) -> DataFrame:
    return with_weights(question_difficulty(questions, counts))


def _parse_saves(saves: DataFrame) -> DataFrame:
    """Parse all saves without a shuffle, keeping the raw payload only if it is invalid JSON."""
    payload = when(~sheets.is_valid_json(), col("payload"))
    return sheets.parse_answers(saves).withColumn("payload", payload)


def _get_unreadable_saves(parsed_saves: DataFrame) -> DataFrame:
    unreadable = parsed_saves.filter(~sheets.is_valid_json())
    return UNREADABLE_SAVES.conform(unreadable).dropDuplicates(["submission_id"])


def _update_counts(counts: DataFrame, updates: DataFrame) -> DataFrame:
    """Add each updated answer's verdict to its question's counts and subtract the previous one."""
    deltas = updates.groupBy(keys.QUESTION_KEY).agg(
        (count_if("verdict") - count_if("previous_verdict")).alias("correct"),
        (count("verdict") - count("previous_verdict")).alias("attempts"),
    )
    by_question = deltas.union(counts.select(deltas.columns)).groupBy(keys.QUESTION_KEY)
    return by_question.agg(
        F.sum("correct").alias("correct"), F.sum("attempts").alias("attempts")
    )
