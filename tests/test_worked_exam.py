"""Tests of batch and refresh scoring against a hand-calculated exam, under all six schemes."""

import pytest

from scorehall.plans.ingest import INGEST_REPORT
from scorehall.plans.process import WEIGHTING_REPORT
from scorehall.plans.publish import LEADERBOARDS, publish_results, read_leaderboards
from scorehall.plans.refresh import (
    REFRESH_REPORT,
    REJECTED_REFRESHES,
    refresh_candidates,
)
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import (
    EXAMS,
    QUESTIONS,
    RANKINGS,
    REFRESH_REQUESTS,
    REVIEW_ANSWERS,
    REVIEW_SUBMISSIONS,
)
from tests.builders import create_df, new_store, build_worked_exam
from tests.comparison import collect_sorted_rows

WEIGHTED, TKA, UMPTKIN, UM_UGM, CIVIL_SERVICE, SIMAK_UI = EXAM_IDS = range(1, 7)
EXAM_TYPES = dict(
    zip(EXAM_IDS, [None, "tka", "umptkin", "UM UGM", " CPNS ", "simak ui"])
)

# Expected totals for users 1 to 4, in order. Users without a total are omitted.
BATCH_TOTALS = {
    WEIGHTED: [228.5714, 160.7143, 0],
    TKA: [20, 15, 0],
    UMPTKIN: [533.3333, 375, 0],
    UM_UGM: [36.1111, 8.3333],
    CIVIL_SERVICE: [50, 15, 0, 0],
    SIMAK_UI: [359.5238, 23.8095, 0, 0],
}
REFRESH_TOTALS = {
    WEIGHTED: [228.5714, 160.7143, 0],
    TKA: [20, 15, 0],
    UMPTKIN: [228.5714, 160.7143, 0],
    UM_UGM: [36.1111, 13.8889, -5.5556],
    CIVIL_SERVICE: [50, 15, 0],
    SIMAK_UI: [359.5238, 23.8095, 0],
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    store = new_store(
        spark, tmp_path_factory.mktemp("published"), build_worked_exam(EXAM_TYPES)
    )
    publish_results(store, store.read(EXAMS))
    return store


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory, published):
    store = ResultStore(str(tmp_path_factory.mktemp("refreshed")), published)
    requests = [
        (exam_id, user_id) for exam_id in EXAM_IDS for user_id in (0, 1, 2, 3, 4, 5, 9)
    ]
    refresh_candidates(
        store, create_df(spark, REFRESH_REQUESTS, requests), store.read(EXAMS)
    )
    return store


def test_ingest_counts_latest_sheets_and_their_answers(published):
    assert collect_sorted_rows(published.read(INGEST_REPORT)) == [
        (exam_id, "ok", 9, 8, 15, 15) for exam_id in EXAM_IDS
    ]


def test_weights_reflect_question_difficulty(published):
    weights = collect_sorted_rows(
        published.read(QUESTIONS, [WEIGHTED]), "subject_id", "item_no", "weight"
    )
    assert [row[2] for row in weights] == pytest.approx(
        [1.625, 4.875, 3.25, 0, 9.625, 10, 9.5]
    )


def test_counter_schemes_are_not_weighted(published):
    report = collect_sorted_rows(
        published.read(WEIGHTING_REPORT), "exam_id", "reason", "questions_updated"
    )
    assert report == [
        *((exam_id, None, 7) for exam_id in (WEIGHTED, TKA, UMPTKIN, UM_UGM)),
        (CIVIL_SERVICE, "not_required_for_kedinasan", 0),
        (SIMAK_UI, "not_required_for_simak_ui", 0),
    ]
    assert set(
        collect_sorted_rows(
            published.read(QUESTIONS, [CIVIL_SERVICE, SIMAK_UI]), "weight"
        )
    ) == {(None,)}


@pytest.mark.parametrize("exam_id", EXAM_IDS)
def test_batch_totals_and_ranks(published, exam_id):
    rows = collect_sorted_rows(
        published.read(RANKINGS, [exam_id]), "user_id", "total", "rank_no"
    )
    expected = enumerate(BATCH_TOTALS[exam_id], 1)
    assert rows == [
        (user_id, pytest.approx(total, abs=1e-4), user_id)
        for user_id, total in expected
    ]


@pytest.mark.parametrize("exam_id", EXAM_IDS)
def test_refresh_totals(refreshed, exam_id):
    accepted_df = refreshed.read(REFRESH_REPORT, [exam_id]).filter("outcome = 'ok'")
    totals = [
        total for _, total in collect_sorted_rows(accepted_df, "user_id", "total")
    ]
    assert totals == pytest.approx(REFRESH_TOTALS[exam_id], abs=1e-4)


@pytest.mark.parametrize(
    ("exam_id", "tracks"),
    [
        (WEIGHTED, ["Saintek", "Soshum", "Saintek"]),
        (CIVIL_SERVICE, ["Saintek", "Soshum", "ipc", "Saintek"]),
        (SIMAK_UI, ["ipc"] * 4),
    ],
)
def test_rankings_have_expected_tracks(published, exam_id, tracks):
    rows = collect_sorted_rows(published.read(RANKINGS, [exam_id]), "user_id", "track")
    assert rows == list(enumerate(tracks, 1))


def test_review_tables_contain_latest_versions_including_invalid_sheets_and_unknown_users(
    published,
):
    sheets = collect_sorted_rows(
        published.read(REVIEW_SUBMISSIONS, [WEIGHTED]), "submission_id"
    )
    assert sheets == [(submission_id,) for submission_id in range(102, 111)]
    assert published.read(REVIEW_ANSWERS, [WEIGHTED]).count() == 15


def test_leaderboard_uses_defaults_for_missing_profiles(published):
    leaderboard = published.read(LEADERBOARDS, [WEIGHTED])
    columns = ("sort_place", "username", "institution", "province_id", "province_name")
    assert collect_sorted_rows(leaderboard, *columns) == [
        (1, "ani", "SMA 1", 31, "DKI Jakarta"),
        (2, "budi", "", 0, None),
        (3, "citra", "-", 0, None),
    ]


def test_refresh_replaces_empty_institution_with_placeholder(refreshed):
    leaderboard = read_leaderboards(refreshed, [WEIGHTED]).collect()
    assert [row.institution for row in leaderboard] == ["SMA 1", "-", "-"]


def test_refresh_logs_each_rejection_with_its_invalid_sheets(refreshed):
    rejections = refreshed.read(REJECTED_REFRESHES, [WEIGHTED])
    assert collect_sorted_rows(
        rejections, "user_id", "outcome", "submission_id", "subject_id", "reason"
    ) == [
        (0, "invalid_request", None, None, None),
        (4, "invalid_data", 108, 1, "malformed_json"),
        (5, "not_attempted", None, None, None),
        (9, "user_not_found", None, None, None),
    ]


def test_rejected_refresh_preserves_existing_ranking(refreshed):
    rows = collect_sorted_rows(
        refreshed.read(RANKINGS, [CIVIL_SERVICE]), "user_id", "total", "rank_no"
    )
    assert rows == [(1, 50, 1), (2, 15, 2), (3, 0, 3), (4, 0, 4)]
