"""Test score equating between exams that share a scoring scheme."""

import random

import pytest

from scorehall.analysis.equating import equate_exam_scores
from scorehall.queries import standings
from scorehall.sources.tables import EXAMS, RANKINGS
from tests.builders import create_df, write_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows


def run_equating(spark, exam_types, totals):
    rows = [
        (exam_id, user_id, "", "", total)
        for exam_id in totals
        for user_id, total in totals[exam_id].items()
    ]
    exams = create_df(spark, EXAMS, list(exam_types.items()))
    return equate_exam_scores(exams, create_df(spark, RANKINGS, rows), min_common=2)


def test_equates_new_candidate_across_two_links_and_skips_other_schemes(spark):
    totals = {
        1: {1: 100, 2: 200},
        2: {1: 9, 2: 1},
        3: {1: 60, 2: 110, 3: 160},
        4: {2: 300, 3: 450, 4: 600},
    }
    result = run_equating(spark, {1: "tka", 2: "skd", 3: " TKA", 4: "tka"}, totals)
    actual = collect_sorted_rows(
        result.filter("exam_id = 4"), "user_id", "base_exam_id", "equated_total"
    )
    assert actual == [
        (user_id, 1, pytest.approx(100 * user_id)) for user_id in (2, 3, 4)
    ]


@pytest.mark.parametrize(
    "second", [{1: 5, 3: 7}, {1: 0.1, 2: 0.1, 3: 7}, {1: 5, 2: None}]
)
def test_exam_without_valid_link_keeps_original_scale(spark, second):
    result = run_equating(spark, {1: None, 2: None}, {1: {1: 100, 2: 200}, 2: second})
    assert collect_sorted_rows(
        result, "base_exam_id", "equated_total"
    ) == collect_sorted_rows(result, "exam_id", "total")


def test_composed_links_match_sequential_equating(spark, tmp_path):
    rng = random.Random(11)
    exams = [(exam_id, rng.choice(["tka", None])) for exam_id in range(-3, 12)]
    rankings = [
        (
            exam_id,
            rng.randrange(30),
            "",
            "",
            rng.choice([None, 0.0, *[rng.gauss(400, 90)] * 6]),
        )
        for exam_id in range(-3, 14)
        for _ in range(rng.choice([5, 60, 60, 60]))
    ]
    data_dir = write_tables(tmp_path, {EXAMS: exams, RANKINGS: rankings})
    result = standings.equate_exam_scores(spark, data_dir)
    assert 2 < result.select("base_exam_id").distinct().count() < len(exams)
    assert_matches_sql(result, standings.EQUATE_EXAM_SCORES_SQL, data_dir)
