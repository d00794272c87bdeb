"""Run the full pipeline for the given exams: weight, score, rank and snapshot."""

from pyspark.sql import DataFrame

from scorehall import rules
from scorehall.concurrency import run_concurrently
from scorehall.functions.marking import verdict
from scorehall.operators.boards import attach_profiles
from scorehall.operators.ranking import rank_candidates
from scorehall.operators.scope import ExamIds, ExamScope, materialize_exams
from scorehall.operators.scoring import score_exams
from scorehall.operators.versions import get_latest_verdicts
from scorehall.operators.weights import (
    find_exams_needing_weights,
    compute_question_weights,
    build_weighting_report,
)
from scorehall.plans.review import snapshot_reviews
from scorehall.sources.scratch import materialize
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import (
    ANSWER_LOG,
    CANDIDATES,
    COMPUTED_WEIGHTS,
    PROFILES,
    QUESTIONS,
    RANKINGS,
    REVIEW_ANSWERS,
    REVIEW_SUBMISSIONS,
    SUBJECTS,
    Table,
)

WEIGHTING_REPORT = Table(
    "weighting_report",
    {
        "exam_id": "bigint",
        "n_questions": "bigint",
        "n_weighted": "bigint",
        "fully_weighted": "boolean",
        "skipped": "boolean",
        "reason": "string",
        "subjects_processed": "bigint",
        "questions_updated": "bigint",
    },
)


def reset_weights(store: ResultStore, exam_ids: ExamIds) -> None:
    """Delete the exams' computed weights so the next run recomputes them from all answers."""
    store.delete_exams(COMPUTED_WEIGHTS, exam_ids)


def update_question_weights(store: ResultStore, exams: DataFrame) -> DataFrame:
    """Store computed weights for the exams that need them, and return the weighting report."""
    exams, exam_ids = materialize_exams(exams)
    with store.transaction():
        pending_exams = _plan_weighting(store, exams, exam_ids)
        _store_weights(
            store,
            pending_exams,
            get_latest_verdicts(store.read(ANSWER_LOG, pending_exams)),
        )
    return store.read(WEIGHTING_REPORT, exam_ids)


def process_exams(
    store: ResultStore, exams: DataFrame, exam_year: int = rules.EXAM_YEAR
) -> DataFrame:
    """Rank each exam under its own scheme from the stored answers, and return the ranking rows.

    Weights, the weighting report, rankings and both review tables are committed atomically.
    """
    exams, exam_ids = materialize_exams(exams)
    with store.transaction():
        pending_exams, _ = run_concurrently(
            store.spark,
            lambda: _plan_weighting(store, exams, exam_ids),
            lambda: snapshot_reviews(store, exam_ids),
        )
        # The snapshots already contain the latest answers and sheets, so reuse them for scoring.
        answers = store.read(REVIEW_ANSWERS, exam_ids)
        sheets = store.read(REVIEW_SUBMISSIONS, exam_ids)

        _store_weights(
            store,
            pending_exams,
            pending_exams.keep(answers).withColumn("verdict", verdict()),
        )

        questions = store.read(QUESTIONS, exam_ids)
        candidates = store.read(CANDIDATES)
        scores = score_exams(
            sheets, answers, exams, questions, store.read(SUBJECTS), candidates
        )
        ranked = rank_candidates(materialize(scores))
        rankings = attach_profiles(ranked, candidates, store.read(PROFILES), exam_year)
        store.replace_exams(RANKINGS, rankings, exam_ids)
    return store.read(RANKINGS, exam_ids)


def _plan_weighting(
    store: ResultStore, exams: DataFrame, exam_ids: ExamIds
) -> ExamScope:
    """Write the weighting report and return the exams needing weights, without reading answers."""
    questions = store.read(QUESTIONS, exam_ids)
    pending_exams, _ = run_concurrently(
        store.spark,
        lambda: find_exams_needing_weights(exams, questions),
        lambda: store.replace_exams(
            WEIGHTING_REPORT, build_weighting_report(exams, questions), exam_ids
        ),
    )
    return pending_exams


def _store_weights(
    store: ResultStore, pending_exams: ExamScope, verdicts: DataFrame
) -> None:
    store.replace_weights(
        compute_question_weights(store.given_questions(pending_exams), verdicts),
        pending_exams,
    )
