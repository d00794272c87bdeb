"""Tests for rerunning jobs on the same store as rows are appended to its source."""

from pathlib import Path

import pytest

from scorehall.operators import scope
from scorehall.operators.versions import latest_answers
from scorehall.plans import ingest, process, refresh, review
from scorehall.sources.tables import (
    ANSWER_LOG,
    CANDIDATES,
    EXAMS,
    QUESTIONS,
    RANKINGS,
    REFRESH_REQUESTS,
    REVIEW_ANSWERS,
    REVIEW_SUBMISSIONS,
    SUBJECTS,
    SUBMISSIONS,
)
from tests.builders import create_df, new_store, payload, reopen_store, write_file
from tests.comparison import collect_sorted_rows

# Exam 1 is in scope. Exam 2 is not, so its rows must continue to reflect the source.
INITIAL_ROWS = {
    EXAMS: [(1, "tka")],
    SUBJECTS: [(1,)],
    QUESTIONS: [(1, 1, 1), (1, 1, 2)],
    CANDIDATES: [(1,), (2,), (3,)],
    SUBMISSIONS: [(1, 1, 1, 1, payload(1, "1:A:salah 1:B:benar"))],
    ANSWER_LOG: [
        (1, 1, 1, 1, 1, "benar", "first"),
        (2, 1, 2, 1, 1, "benar", "other exam"),
    ],
    REVIEW_ANSWERS: [(1, 3, 1, 1, 1, "", "stale"), (2, 3, 2, 1, 1, "", "other exam")],
}


@pytest.fixture(params=[scope.MAX_LISTED_IDS, 0], ids=["named exams", "table of exams"])
def store(spark, tmp_path, monkeypatch, request):
    monkeypatch.setattr(scope, "MAX_LISTED_IDS", request.param)
    return new_store(spark, tmp_path, INITIAL_ROWS)


def append_to_source(store, table, rows):
    write_file(Path(store.source.path), table, rows)


def append_other_exam_rows(store, table):
    """Append exam 2 rows to the source, continuing the source's own ID sequence."""
    append_to_source(
        store, table, [(new_id, 2, 2, 1, 1, "", "gained") for new_id in (3, 4, 100)]
    )


def answers_by_id(store, table):
    rows = collect_sorted_rows(
        reopen_store(store).read(table), table.id_column, "answer"
    )
    assert len(dict(rows)) == len(rows), "an id is there twice"
    return [answer for _, answer in rows]


def test_ingest(store):
    ingest.ingest_answers(store, store.read(EXAMS))
    first_run_ids = collect_sorted_rows(store.read(ANSWER_LOG, [1]), "answer_id")
    append_other_exam_rows(store, ANSWER_LOG)
    append_to_source(
        store, ANSWER_LOG, [(101, 3, 1, 1, 1, "benar", "of a replaced exam")]
    )
    assert answers_by_id(store, ANSWER_LOG) == ["other exam", *["gained"] * 3, "A", "B"]

    append_to_source(
        store, SUBMISSIONS, [(2, 1, 1, 1, payload(1, "1:C:benar 1:D:salah"))]
    )
    ingest.ingest_answers(reopen_store(store), store.read(EXAMS))
    assert answers_by_id(store, ANSWER_LOG) == ["other exam", *["gained"] * 3, "C", "D"]
    assert min(collect_sorted_rows(store.read(ANSWER_LOG, [1]), "answer_id")) > max(
        first_run_ids
    )


def test_full_run(store):
    process.process_exams(store, store.read(EXAMS))
    append_to_source(
        store,
        ANSWER_LOG,
        [(3, 2, 1, 1, 1, "benar", "x"), (4, 2, 1, 1, 2, "benar", "x")],
    )
    append_to_source(store, RANKINGS, [(1, 3, "", "", 99.0), (2, 3, "", "", 7.0)])
    append_other_exam_rows(store, REVIEW_ANSWERS)
    assert collect_sorted_rows(store.read(RANKINGS), "exam_id", "user_id") == [
        (1, 1),
        (2, 3),
    ]

    process.process_exams(reopen_store(store), store.read(EXAMS))
    rankings = collect_sorted_rows(
        store.read(RANKINGS), "exam_id", "user_id", "total", "rank_no"
    )
    assert rankings == [(1, 1, 5, 2), (1, 2, 10, 1), (2, 3, 7, None)]
    assert sorted(answers_by_id(store, REVIEW_ANSWERS)[4:]) == ["first", "x", "x"]


def test_snapshots(store):
    review.snapshot_reviews(store, [1])
    append_to_source(store, ANSWER_LOG, [(3, 1, 1, 1, 1, "salah", "revised")])
    append_to_source(store, SUBMISSIONS, [(2, 1, 1, 1, "[]"), (3, 2, 1, 1, None)])
    append_to_source(store, REVIEW_SUBMISSIONS, [(8, 3, 1), (9, 3, 2)])
    append_other_exam_rows(store, REVIEW_ANSWERS)
    assert answers_by_id(store, REVIEW_ANSWERS) == [
        "other exam",
        *["gained"] * 3,
        "first",
    ]
    assert collect_sorted_rows(store.read(REVIEW_SUBMISSIONS), "submission_id") == [
        (1,),
        (9,),
    ]

    review.snapshot_reviews(reopen_store(store), [1])
    assert answers_by_id(store, REVIEW_ANSWERS) == [
        "other exam",
        *["gained"] * 3,
        "revised",
    ]
    assert collect_sorted_rows(store.read(REVIEW_SUBMISSIONS), "submission_id") == [
        (2,),
        (3,),
        (9,),
    ]


def test_append_and_delete(store):
    review.append_review_answers(store, [1])
    append_other_exam_rows(store, REVIEW_ANSWERS)
    review.append_review_answers(reopen_store(store), [1])
    other_exam_answers = ["other exam", *["gained"] * 3]
    assert answers_by_id(store, REVIEW_ANSWERS) == [
        "stale",
        *other_exam_answers,
        "first",
        "first",
    ]

    review.delete_review_answers(store, [1])
    append_to_source(
        store,
        REVIEW_ANSWERS,
        [(101, 3, 1, 1, 1, "", "known user"), (102, 9, 1, 1, 1, "", "new")],
    )
    assert answers_by_id(store, REVIEW_ANSWERS) == other_exam_answers


def test_refreshed_and_appended_answers_do_not_collide_with_source_rows(spark, store):
    def refresh_user(user_id):
        request_df = create_df(spark, REFRESH_REQUESTS, [(1, user_id)])
        return collect_sorted_rows(
            refresh.refresh_candidates(
                reopen_store(store), request_df, store.read(EXAMS)
            )
        )

    assert refresh_user(1) == [(1, 1, "ok", 5, 1)]
    for table in (ANSWER_LOG, REVIEW_ANSWERS):
        append_other_exam_rows(store, table)
    append_to_source(
        store, SUBMISSIONS, [(2, 2, 1, 1, payload(1, "2:C:salah 1:D:benar 2:E:benar"))]
    )
    assert refresh_user(2) == [(1, 2, "ok", 10, 1)]
    expected_answers = ["other exam", *["gained"] * 3, *"ABCDE"]
    assert answers_by_id(store, ANSWER_LOG) == expected_answers
    assert collect_sorted_rows(
        latest_answers(store.read(ANSWER_LOG, [1])), "answer"
    ) == list(zip("BDE"))

    for _ in range(3):
        review.append_review_answers(store, [1, 2])
    assert answers_by_id(store, REVIEW_ANSWERS) == ["stale", *expected_answers * 4]
