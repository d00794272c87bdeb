"""Incrementally rescore the candidates who requested their result, and upsert their rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from scorehall import keys, rules
from scorehall.concurrency import run_concurrently
from scorehall.operators import refresh
from scorehall.operators.boards import lookup_profiles, rank_refreshed_scores
from scorehall.operators.scope import (
    ExamScope,
    get_exam_scope,
    filter_known_users,
    filter_by_requests,
    materialize_exams,
)
from scorehall.operators.sheets import extract_payload_errors, extract_sheets
from scorehall.operators.versions import PARTITION_BITS, latest_submissions, rebase_ids
from scorehall.sources.readers import Source
from scorehall.sources.scratch import materialize, materialize_dense
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import (
    ANSWER_LOG,
    CANDIDATES,
    PROFILES,
    QUESTIONS,
    RANKINGS,
    REVIEW_ANSWERS,
    REVIEW_SUBMISSIONS,
    SUBJECTS,
    SUBMISSIONS,
    Table,
)

REFRESH_REPORT = Table(
    "refresh_report",
    {
        "exam_id": "bigint",
        "user_id": "bigint",
        "outcome": "string",
        "total": "double",
        "rank_no": "bigint",
    },
)
# Latest refresh outcome per (exam, user) pair, across all batch and streaming jobs.
LAST_OUTCOMES = Table(
    "last_outcomes",
    {"exam_id": "bigint", "user_id": "bigint", "outcome": "string"},
    key=keys.SITTING_KEY,
    by_user=True,
)
REJECTED_REFRESHES = Table(
    "rejected_refreshes",
    {
        "exam_id": "bigint",
        "user_id": "bigint",
        "outcome": "string",
        "submission_id": "bigint",
        "subject_id": "bigint",
        "reason": "string",
    },
    key=keys.SITTING_KEY,
)


@dataclass(frozen=True)
class RefreshAssessment:
    """Intermediate results of a refresh, computed before any table is written.

    Attributes:
        cells: The payloads and parsed elements of the requesters' latest sheets, grouped by exam.
        results: The `scheme`, `outcome`, `track` and `total` per requested exam and user.
        refused: The (exam, user) keys of rejected requests.
        exam_ids: The requested exams.
    """

    cells: DataFrame
    results: DataFrame
    refused: DataFrame
    exam_ids: ExamScope

    @property
    def sheets(self) -> DataFrame:
        """The latest sheets of the requesting candidates."""
        return extract_sheets(self.cells)

    @property
    def scores(self) -> DataFrame:
        """The results of accepted requests."""
        return refresh.filter_accepted(self.results)

    def of_accepted(self, df: DataFrame) -> DataFrame:
        """Filter the requesters' rows to those of accepted requests.

        The rejected keys are usually few enough for Spark to broadcast, which avoids a shuffle.
        """
        return df.join(self.refused, keys.SITTING_KEY, "left_anti")


def score_requests(tables: Source, requests: DataFrame, exams: DataFrame) -> DataFrame:
    """Return `scheme`, `outcome`, `track` and `total` per requested pair without storing them."""
    exam_ids = get_exam_scope(requests)
    sheets = latest_submissions(_read_requested_submissions(tables, requests, exam_ids))
    return _score(
        tables, requests, refresh.read_versioned_cells(sheets), exams, exam_ids
    )


def assess_requests(
    tables: Source,
    requests: DataFrame,
    exams: DataFrame,
    sheets: DataFrame | None = None,
) -> RefreshAssessment:
    """Score the requests and materialize the parsed sheets so they can be written later.

    `sheets` are the requesters' latest sheets, read from the submissions table by default.
    """
    exam_ids = get_exam_scope(requests)
    submissions = (
        _read_requested_submissions(tables, requests, exam_ids)
        if sheets is None
        else sheets
    )
    cells = materialize_dense(
        refresh.read_numbered_cells(submissions).drop("saved_at", "payload_kind")
    )
    results = materialize(
        _score(tables, requests, refresh.with_latest_flag(cells), exams, exam_ids)
    )
    rejected_keys = materialize(
        refresh.filter_rejected(results).select(keys.SITTING_KEY)
    )
    return RefreshAssessment(cells, results, rejected_keys, exam_ids)


def refresh_candidates(
    store: ResultStore,
    requests: DataFrame,
    exams: DataFrame,
    exam_year: int = rules.EXAM_YEAR,
) -> DataFrame:
    """Refresh the requested (exam, user) pairs, and return each one's outcome, total and rank.

    A rejected pair keeps all its stored rows and is logged in `REJECTED_REFRESHES`.
    """
    with store.transaction():
        assessment = assess_requests(store, requests, exams)
        ranks = apply_assessment(store, assessment, exam_year).select(
            *keys.SITTING_KEY, "rank_no"
        )
        store.replace_all(
            REFRESH_REPORT, assessment.results.join(ranks, keys.SITTING_KEY, "left")
        )
    return store.read(REFRESH_REPORT)


def apply_assessment(
    store: ResultStore, assessment: RefreshAssessment, exam_year: int
) -> DataFrame:
    """Apply all refresh writes in one transaction, and return the new ranking rows."""
    sheets = assessment.of_accepted(assessment.sheets)
    with store.transaction():
        rankings, *_ = run_concurrently(
            store.spark,
            lambda: upsert_rankings(
                store, assessment.scores, exam_year, assessment.exam_ids
            ),
            lambda: upsert_answers(store, assessment),
            lambda: store.upsert(
                REVIEW_SUBMISSIONS, sheets, assessment.scores, grouped=True
            ),
            lambda: store.upsert(LAST_OUTCOMES, assessment.results),
            lambda: log_rejections(store, assessment),
        )
    return rankings


def upsert_answers(store: ResultStore, assessment: RefreshAssessment) -> None:
    """Replace accepted candidates' stored and review answers with all their submitted elements."""
    rebased_cells = rebase_ids(assessment.cells, "version_no", 0, PARTITION_BITS)
    elements = assessment.of_accepted(rebased_cells.dropna(subset="element_no"))

    def upsert(table: Table) -> None:
        new_id = col("version_no") + store.reserve_ids(table)
        updates = elements.withColumn(table.id_column, new_id)
        store.upsert(table, updates, assessment.scores, grouped=True)

    with store.transaction():
        run_concurrently(
            store.spark, lambda: upsert(ANSWER_LOG), lambda: upsert(REVIEW_ANSWERS)
        )


def upsert_rankings(
    store: ResultStore,
    scores: DataFrame,
    exam_year: int = rules.EXAM_YEAR,
    exam_ids: ExamScope | None = None,
) -> DataFrame:
    """Upsert and return a ranking row per materialized score. Other ranks are not recomputed."""
    exam_ids = exam_ids or get_exam_scope(scores)
    with store.transaction():
        ranked = rank_refreshed_scores(scores, store.read(RANKINGS, exam_ids))
        lookups = (
            filter_known_users(store.read(table), scores)
            for table in (CANDIDATES, PROFILES)
        )
        updates = lookup_profiles(ranked, *lookups)
        store.upsert(RANKINGS, updates.withColumn("exam_year", lit(exam_year)), scores)
    return store.read(RANKINGS, exam_ids).join(scores, keys.SITTING_KEY, "left_semi")


def log_rejections(store: ResultStore, assessment: RefreshAssessment) -> None:
    """Log each rejected pair with its payload errors, and clear the entries of accepted pairs."""
    rejected = refresh.filter_rejected(assessment.results)
    entries = rejected.join(
        extract_payload_errors(assessment.cells), keys.SITTING_KEY, "left"
    )
    store.upsert(REJECTED_REFRESHES, entries, assessment.results)


def _read_requested_submissions(
    tables: Source, requests: DataFrame, exam_ids: ExamScope
) -> DataFrame:
    # Materialized keys have a known size, so a small set can be joined without shuffling payloads.
    request_keys = materialize_dense(requests.select(keys.SITTING_KEY).distinct())
    return filter_by_requests(
        tables.read(SUBMISSIONS, exam_ids), request_keys, exam_ids
    )


def _score(
    tables: Source,
    requests: DataFrame,
    cells: DataFrame,
    exams: DataFrame,
    exam_ids: ExamScope,
) -> DataFrame:
    exams, _ = materialize_exams(exams)
    lookups = (
        tables.read(QUESTIONS, exam_ids),
        tables.read(SUBJECTS),
        tables.read(CANDIDATES),
    )
    return refresh.score_incremental(requests, cells, exams, *lookups)
