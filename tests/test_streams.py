"""Test that streams converge to the batch result regardless of row order, batching or restarts."""

import random
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from scorehall.queries import streams
from scorehall.session import CLUSTER_SETTINGS
from scorehall.sources.files import Folder
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import (
    ANSWER_LOG,
    CANDIDATES,
    EXAMS,
    QUESTIONS,
    RANKINGS,
    REFRESH_REQUESTS,
    RESULT_TABLES,
    SUBMISSIONS,
)
from scorehall.streaming import answers, monitors, results
from tests.builders import (
    new_store,
    payload,
    reopen_store,
    build_worked_exam,
    write_file,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.odd_tables import generate_edge_case_rows

# Query name -> (source table, whether redelivered rows must be deduplicated).
STREAMS = {
    "stream_ingest_answers": (SUBMISSIONS, True),
    "stream_question_weights": (ANSWER_LOG, True),
    "stream_refresh_candidates": (SUBMISSIONS, True),
    "stream_refresh_requests": (REFRESH_REQUESTS, True),
    "stream_live_top_candidates": (SUBMISSIONS, True),
    "stream_payload_health": (SUBMISSIONS, False),
    "stream_sitting_sessions": (SUBMISSIONS, False),
}


def fail_at_commit(monkeypatch, after_commit):
    """Inject a stream failure immediately before or after a micro-batch commits to the store."""
    create_text = Folder.create_text

    def failing_create_text(*args):
        if after_commit:
            create_text(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(Folder, "create_text", failing_create_text)


def run_stream_batch(store, start_stream, rows, *args, **options):
    write_file(Path(store.source.path), SUBMISSIONS, rows)
    start_stream(
        reopen_store(store), store.stream(SUBMISSIONS), *args, **options
    ).awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_despite_reordering_batching_replays_and_restarts(
    spark, tmp_path, odd_dir, monkeypatch, name
):
    table, ignores_duplicates = STREAMS[name]
    rows_by_table = generate_edge_case_rows()
    shuffled_rows = random.Random(6).sample(
        rows_by_table[table], len(rows_by_table[table])
    )
    store = new_store(spark, tmp_path, rows_by_table | {table: []})
    monkeypatch.setattr(streams, "scratch_store", lambda *_, **__: reopen_store(store))
    query = getattr(streams, name)

    for batch_index, fail_after_commit in enumerate([None, True, False]):
        duplicates = shuffled_rows[:60] if ignores_duplicates else []
        write_file(
            Path(store.source.path), table, shuffled_rows[batch_index::3] + duplicates
        )
        if fail_after_commit is not None:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                fail_at_commit(patch, fail_after_commit)
                query(spark, store.source)
        result = query(spark, store.source)
    assert_matches_sql(result, getattr(streams, f"{name.upper()}_SQL"), odd_dir)


def test_malformed_submission_clears_answers_and_late_older_version_is_ignored(
    spark, tmp_path
):
    store = new_store(spark, tmp_path, {})
    # The truncated payloads are synthetic.
    run_stream_batch(
        store,
        answers.ingest_saves,
        [(2, 1, 1, 1, payload(1, "1:A:benar")), (1, 1, 1, 1, "[")],
    )
    assert store.read(answers.SHEET_ANSWERS).count() == 1
    run_stream_batch(store, answers.ingest_saves, [(4, 1, 1, 1, "[{")])
    run_stream_batch(
        store,
        answers.ingest_saves,
        [(3, 1, 1, 1, payload(1, "1:B:salah")), (1, 1, 1, 1, "[")],
    )
    assert store.read(answers.SHEET_ANSWERS).isEmpty()
    quarantined = store.read(answers.UNREADABLE_SAVES)
    assert collect_sorted_rows(quarantined, "submission_id", "payload") == [
        (1, "["),
        (4, "[{"),
    ]


def test_rejected_refresh_keeps_stored_rows_but_is_excluded_from_current_results(
    spark, tmp_path
):
    store = new_store(
        spark, tmp_path, build_worked_exam({1: "tka"}) | {SUBMISSIONS: []}
    )
    exams = store.read(EXAMS)
    run_stream_batch(
        store, results.refresh_on_save, [(1, 1, 1, 1, payload(1, "1:A:benar"))], exams
    )
    rows_before = [collect_sorted_rows(store.read(table)) for table in RESULT_TABLES]
    assert [len(rows) for rows in rows_before] == [1, 1, 1, 1]

    # The truncated payload is synthetic.
    run_stream_batch(store, results.refresh_on_save, [(2, 1, 1, 1, "[{")], exams)
    assert [
        collect_sorted_rows(store.read(table)) for table in RESULT_TABLES
    ] == rows_before
    assert collect_sorted_rows(store.read(results.LAST_OUTCOMES)) == [
        (1, 1, "invalid_data")
    ]
    assert results.get_current_results(store).isEmpty()


def test_request_upserts_ranking_row_or_is_logged_as_rejected(spark, tmp_path):
    requested_at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows_by_table = {
        RANKINGS: [(1, 1, "", "", 1.0), (1, 1, "", "", 2.0), (1, 5, "", "", 99.0)],
        REFRESH_REQUESTS: [
            (1, 1, requested_at),
            (1, 5, requested_at),
            (1, 5, requested_at),
        ],
    }
    store = new_store(spark, tmp_path, build_worked_exam({1: "tka"}) | rows_by_table)
    requests = store.stream(REFRESH_REQUESTS)
    results.serve_requests(store, requests, store.read(EXAMS)).awaitTermination()
    rankings = collect_sorted_rows(store.read(RANKINGS), "user_id", "total", "rank_no")
    assert rankings == [(1, 20, 2), (5, 99, None)]
    rejected_requests = store.read(results.REJECTED_REQUESTS)
    assert collect_sorted_rows(rejected_requests, "user_id", "outcome") == [
        (5, "not_attempted")
    ]


def test_lowered_total_promotes_next_candidate_into_top_n(spark, tmp_path):
    store = new_store(spark, tmp_path, {EXAMS: [(1, "skd")], CANDIDATES: [(1,), (2,)]})

    def process_submissions(*submissions):
        rows = [
            (i, user_id, 1, 1, "[]", "", 0, 0, n_correct)
            for i, user_id, n_correct in submissions
        ]
        run_stream_batch(
            store, results.track_top_candidates, rows, store.read(EXAMS), places=1
        )
        return collect_sorted_rows(store.read(results.LIVE_TOP), "user_id", "total")

    assert process_submissions((1, 1, 9), (2, 2, 4)) == [(1, 45)]
    assert process_submissions((3, 1, 2)) == [(2, 20)]


def test_state_survives_restart_with_cluster_settings(spark, tmp_path, configure):
    configure(CLUSTER_SETTINGS)
    store = new_store(spark, tmp_path, {})
    run_stream_batch(store, monitors.monitor_payloads, [(1, 1, 1, 1, "[]")])
    run_stream_batch(store, monitors.monitor_payloads, [(2, 1, 1, 1, None)])
    assert collect_sorted_rows(
        store.read(monitors.PAYLOAD_HEALTH), "n_saves", "n_missing"
    ) == [(2, 1)]
    assert list(Path(store.root.path).rglob("*.changelog"))


def test_stream_fails_when_store_checkpoint_is_missing(spark, tmp_path):
    store = new_store(spark, tmp_path, {})
    run_stream_batch(store, monitors.monitor_payloads, [(1, 1, 1, 1, "[]")])
    shutil.copytree(
        store.root.path, tmp_path / "copy", ignore=shutil.ignore_patterns("streams")
    )
    copied_store = ResultStore(str(tmp_path / "copy"), store.source)
    with pytest.raises(StreamingQueryException, match="was replaced"):
        run_stream_batch(copied_store, monitors.monitor_payloads, [(2, 1, 1, 1, "[]")])
    assert collect_sorted_rows(
        copied_store.read(monitors.PAYLOAD_HEALTH), "n_saves"
    ) == [(1,)]


def test_late_submission_merges_two_sessions(spark, tmp_path):
    store = new_store(spark, tmp_path, {})
    start = datetime(2026, 1, 1, 12, tzinfo=timezone.utc)

    def process_submissions(*minute_offsets):
        rows = [
            (m, 1, 1, m % 120, "", "", 0, 0, 0, start + timedelta(minutes=m))
            for m in minute_offsets
        ]
        run_stream_batch(store, monitors.track_sessions, rows)
        return collect_sorted_rows(
            store.read(monitors.SESSIONS), "n_saves", "n_subjects"
        )

    assert process_submissions(0, 120, 181) == [(1, 1)] * 3
    assert process_submissions(60) == [(1, 1), (3, 2)]


def test_question_weights_are_initialized_before_any_answer_arrives(spark, tmp_path):
    store = new_store(spark, tmp_path, {QUESTIONS: [(1, 1, 1), (1, 1, 2)]})
    (tmp_path / "nothing").mkdir()
    empty_stream = spark.readStream.schema(ANSWER_LOG.schema).parquet(
        str(tmp_path / "nothing")
    )
    answers.track_question_weights(store, empty_stream).awaitTermination()
    statistics = store.read(answers.QUESTION_STATISTICS)
    assert collect_sorted_rows(statistics, "attempts", "weight") == [(0, 4.875)] * 2
