"""Publish leaderboards from raw answer sheets, and serve leaderboard reads."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from scorehall import rules
from scorehall.operators.boards import build_leaderboard
from scorehall.operators.scope import ExamIds, materialize_exams
from scorehall.plans.ingest import ingest_answers
from scorehall.plans.process import process_exams
from scorehall.sources.readers import Source
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import (
    CANDIDATES,
    PROFILES,
    PROVINCES,
    RANKINGS,
    SUBJECTS,
    SUBMISSIONS,
    Table,
)

logger = logging.getLogger(__name__)

_BOARD_ORDER = ["sort_place", "rank_no", "user_id"]

LEADERBOARDS = Table(
    "leaderboards",
    {
        "exam_id": "bigint",
        "user_id": "bigint",
        "username": "string",
        "track": "string",
        "total": "double",
        "institution": "string",
        "province_id": "bigint",
        "rank_no": "bigint",
        "province_name": "string",
        "image": "string",
        "sort_place": "bigint",
    },
    by_exam=True,
    sorted_by=_BOARD_ORDER,
)


def read_leaderboards(tables: Source, exam_ids: ExamIds | None = None) -> DataFrame:
    """Return the full leaderboards for the given exams (all by default) in display order."""
    return _build_leaderboards(tables, exam_ids).orderBy("exam_id", *_BOARD_ORDER)


def publish_results(
    store: ResultStore, exams: DataFrame, exam_year: int = rules.EXAM_YEAR
) -> DataFrame:
    """Ingest and process the exams, then store and return their leaderboards.

    Each stage is committed atomically with a checkpoint. If the run is interrupted, the next one
    resumes after the last completed stage, unless the arguments, the inputs or the store have
    changed. Stage reports are written to `INGEST_REPORT` and `WEIGHTING_REPORT`.
    """
    exams, exam_ids = materialize_exams(exams)
    fingerprint = [exam_year, *_fingerprint_inputs(store, exams, exam_ids)]
    checkpoint = store.progress.get("publish", {})
    can_resume = (
        checkpoint.get("inputs") == fingerprint
        and checkpoint["version"] == store.version
    )
    completed = checkpoint["done"] if can_resume else []
    stages = {
        "ingest": lambda: ingest_answers(store, exams),
        "process": lambda: process_exams(store, exams, exam_year),
    }
    for name, stage in stages.items():
        if name in completed:
            logger.info("skipping %s, which an interrupted run finished", name)
            continue
        with store.transaction():
            stage()
            completed.append(name)
            store.progress["publish"] = {
                "inputs": fingerprint,
                "version": store.version,
                "done": completed,
            }

    with store.transaction():
        store.replace_exams(
            LEADERBOARDS, _build_leaderboards(store, exam_ids), exam_ids
        )
        del store.progress["publish"]
    return store.read(LEADERBOARDS, exam_ids)


def _fingerprint_inputs(
    store: ResultStore, exams: DataFrame, exam_ids: ExamIds
) -> tuple:
    """Return the inputs' row count and hash. Submissions are immutable, so only ids are read."""
    submission_ids = store.read(SUBMISSIONS, exam_ids).select("submission_id")
    lookups = map(store.read, (SUBJECTS, CANDIDATES, PROFILES))
    inputs = enumerate(
        [exams, submission_ids, store.given_questions(exam_ids), *lookups]
    )
    hashes = (
        df.select(xxhash64(lit(index), "*").alias("hash")) for index, df in inputs
    )
    return reduce(DataFrame.union, hashes).agg(count("*"), bit_xor("hash")).first()


def _build_leaderboards(tables: Source, exam_ids: ExamIds | None) -> DataFrame:
    rankings = tables.read(RANKINGS, exam_ids)
    return build_leaderboard(rankings, tables.read(CANDIDATES), tables.read(PROVINCES))
