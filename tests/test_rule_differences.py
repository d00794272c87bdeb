"""Test rule differences between a full run and a per-candidate refresh, with one exam per case.

The edge-case and malformed payloads are synthetic.
"""

import json

import pytest

from scorehall.plans.publish import publish_results
from scorehall.plans.refresh import REFRESH_REPORT, refresh_candidates
from scorehall.sources import tables
from scorehall.sources.tables import EXAMS, RANKINGS, REVIEW_ANSWERS, SUBMISSIONS
from tests.builders import new_store
from tests.comparison import collect_sorted_rows

KNOWN, OTHER, UNKNOWN = 1, 2, 3


def make_correct_answer(item_no, subject_id=KNOWN, **fields):
    return {
        "id_mapel": subject_id,
        "no_soal": item_no,
        "status": "benar",
        "jawaban": "A",
        **fields,
    }


# Each case holds the exam type, the subject ID and payload elements of user 1's only submission,
# the expected full-run total, and the expected refresh total or rejection outcome.
CASES = {
    "umptkin divisor": ("umptkin", KNOWN, [make_correct_answer(1)], 70, 10),
    "other track": (
        "um ugm",
        KNOWN,
        [make_correct_answer(1), make_correct_answer(2, peminatan="ipc")],
        100 / 9,
        200 / 9,
    ),
    "unknown subject": (
        "tka",
        UNKNOWN,
        [make_correct_answer(1, UNKNOWN)],
        5,
        "not_attempted",
    ),
    "element of another subject": (
        "tka",
        KNOWN,
        [make_correct_answer(1), make_correct_answer(1, OTHER)],
        5,
        10,
    ),
    "missing item number": (
        "tka",
        KNOWN,
        [make_correct_answer(1), {"id_mapel": KNOWN}],
        5,
        "invalid_data",
    ),
    "null element": (
        "tka",
        KNOWN,
        [make_correct_answer(1), None, make_correct_answer(2)],
        10,
        5,
    ),
    "counters without answers": ("skd", KNOWN, [], 15, "not_attempted"),
    "missing weights": (
        "unweighted",
        KNOWN,
        [make_correct_answer(1), make_correct_answer(2)],
        950 / 7,
        0,
    ),
    "repeated item": (
        "tka",
        KNOWN,
        [make_correct_answer(1), make_correct_answer(1)],
        5,
        5,
    ),
}
EXAM_ID_BY_CASE = {case: exam_id for exam_id, case in enumerate(CASES, 1)}
TIED_EXAM = 50


def build_source_rows():
    submissions = [
        (1, EXAM_ID_BY_CASE[case], subject_id, json.dumps(elements), "Saintek", 0, 0, 3)
        for case, (_, subject_id, elements, *_) in CASES.items()
    ]
    submissions += [
        (user_id, TIED_EXAM, KNOWN, json.dumps([make_correct_answer(1)]))
        for user_id in (1, 2, 9)
    ]
    exams = [(EXAM_ID_BY_CASE[case], CASES[case][0]) for case in CASES] + [
        (TIED_EXAM, "tka")
    ]
    return {
        EXAMS: exams,
        SUBMISSIONS: [
            (submission_id, *submission)
            for submission_id, submission in enumerate(submissions)
        ],
        tables.SUBJECTS: [(KNOWN,), (OTHER,)],
        tables.CANDIDATES: [(1,), (2,)],
        tables.PROFILES: [(2, "North", 1), (2, "South", 2)],
        tables.QUESTIONS: [
            (
                exam_id,
                subject_id,
                item_no,
                "A",
                None if exam_type == "unweighted" else 0.7,
            )
            for exam_id, exam_type in exams
            for subject_id in (KNOWN, OTHER, UNKNOWN)
            for item_no in (1, 2)
        ],
    }


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    store = new_store(spark, tmp_path_factory.mktemp("published"), build_source_rows())
    publish_results(store, store.read(EXAMS))
    return store


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    store = new_store(spark, tmp_path_factory.mktemp("refreshed"), build_source_rows())
    refresh_candidates(store, store.read(SUBMISSIONS), store.read(EXAMS))
    return store


@pytest.mark.parametrize("case", CASES)
def test_full_run_and_refresh_totals(published, refreshed, case):
    *_, expected_full_run, expected_refresh = CASES[case]
    (ranking,) = published.read(RANKINGS, [EXAM_ID_BY_CASE[case]]).collect()
    (report,) = refreshed.read(REFRESH_REPORT, [EXAM_ID_BY_CASE[case]]).collect()
    assert ranking.total == pytest.approx(expected_full_run)
    assert (
        report.total if report.outcome == "ok" else report.outcome
    ) == pytest.approx(expected_refresh)


def test_only_refresh_keeps_duplicate_review_items(published, refreshed):
    exam_ids = [EXAM_ID_BY_CASE["repeated item"]]
    assert published.read(REVIEW_ANSWERS, exam_ids).count() == 1
    assert refreshed.read(REVIEW_ANSWERS, exam_ids).count() == 2


def test_full_run_breaks_ties_fans_out_profiles_and_drops_unknown_users(published):
    rankings = published.read(RANKINGS, [TIED_EXAM])
    assert collect_sorted_rows(
        rankings, "user_id", "rank_no", "institution", "username"
    ) == [
        (1, 1, None, None),
        (2, 2, "North", None),
        (2, 2, "South", None),
    ]


def test_refresh_keeps_ties_deduplicates_profiles_and_rejects_unknown_users(refreshed):
    rankings = refreshed.read(RANKINGS, [TIED_EXAM])
    assert collect_sorted_rows(
        rankings, "user_id", "rank_no", "institution", "username"
    ) == [
        (1, 1, None, ""),
        (2, 1, "South", ""),
    ]
    report = refreshed.read(REFRESH_REPORT).filter("user_id = 9")
    assert collect_sorted_rows(report, "outcome") == [("user_not_found",)]
