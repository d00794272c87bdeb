"""Tests of report output against hand-calculated rows. All names and payloads are synthetic."""

from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import unix_seconds

from scorehall.queries.catalog import discover_queries
from scorehall.sources import tables
from tests.builders import payload, write_tables
from tests.comparison import collect_sorted_rows


def timestamp_at_hour(hour):
    return datetime(1970, 1, 1, hour, tzinfo=timezone.utc)


def round_floats(rows):
    return [[round(x, 9) if isinstance(x, float) else x for x in row] for row in rows]


# User 1 has two ranking rows in exam 1, user 4 has a null total and user 9 has no candidate record.
STANDINGS_INPUT = {
    tables.CANDIDATES: [(1, "ani"), (2, None), (3, "citra"), (4, "dewi")],
    tables.PROVINCES: [(31, "Jakarta"), (32, None)],
    tables.RANKINGS: [
        (1, 1, "", "IPA", 100.0, " SMA 1", 31),
        (1, 1, "", "ipa", 40.0, "sma 1", 32),
        (1, 2, "", "ipa", 100.0, "SMA 2", 31),
        (1, 3, "", None, -20.0, "sma 1 ", 31),
        (1, 4, "", "ipa", None, "SMA 2", 31),
        (1, 9, "", "ipa", -20.0, "-", None),
        (2, 1, "", "ipa", 50.0, None, 99),
    ],
}
STANDINGS_EXPECTED = {
    "top_candidates_by_province": [
        (1, 31, 1, "Jakarta", "ani", 100, 1),
        (1, 31, 2, "Jakarta", None, 100, 1),
        (1, 31, 3, "Jakarta", "citra", -20, 3),
        (1, 32, 1, None, "ani", 40, 1),
    ],
    "institution_standings": [
        (1, "sma 1", 2, 40, 40, 100, 2),
        (1, "sma 2", 1, 100, 100, 100, 1),
    ],
    "regional_rollup": [
        ("exam", 1, None, None, 4, 40, -20, 100),
        ("exam", 2, None, None, 1, 50, 50, 50),
        ("province", 1, 0, None, 1, -20, -20, -20),
        ("province", 1, 31, None, 3, 60, -20, 100),
        ("province", 2, 99, None, 1, 50, 50, 50),
        ("track", 1, 0, "ipa", 1, -20, -20, -20),
        ("track", 1, 31, "", 1, -20, -20, -20),
        ("track", 1, 31, "ipa", 2, 100, 100, 100),
        ("track", 2, 99, "ipa", 1, 50, 50, 50),
    ],
    "score_distribution": [(1, -50, 2, 4, 0.5), (1, 100, 2, 2, 0.5), (2, 50, 1, 1, 1)],
    "candidate_progress": [
        (1, 1, 100, 75, 600, 1, None, 75),
        (1, 2, 100, 75, 600, 1, None, 75),
        (1, 3, -20, 25, 400, 1, None, 25),
        (1, 9, -20, 25, 400, 1, None, 25),
        (2, 1, 50, 50, 500, 2, 75, 62.5),
    ],
}

# Answer 1 is superseded. The client graded question 2 as if its answer key were D.
ANSWERS_INPUT = {
    tables.EXAMS: [(1, None)],
    tables.CANDIDATES: [(1,), (2,), (3,)],
    tables.QUESTIONS: [(1, 1, 1, "A", 0.7), (1, 1, 2, "b", 1.4), (1, 2, 1, None, 7.0)],
    tables.RANKINGS: [
        (1, 1, "", "", 30.00001),
        (1, 1, "", "", 5.0),
        (1, 2),
        (1, 9, "", "", 50.0),
    ],
    tables.ANSWER_LOG: [
        (1, 1, 1, 1, 1, "salah", "C"),
        (2, 1, 1, 1, 1, "BENAR", "a"),
        (3, 1, 1, 1, 2, "benar", "D"),
        (4, 2, 1, 1, 1, "benar", "A"),
        (5, 2, 1, 1, 2, "salah", "B"),
        (6, 3, 1, 1, 1, "kosong", ""),
        (7, 9, 1, 1, 1, "salah", "A "),
        (8, None, 1, 1, 7, "benar", "A"),
    ],
}
# Questions with difficulties 1/3 and 1/2 get 40% and 60% of the subject budget, respectively.
FULL_MARKS = (9.5 + 0.5 * 5 / 12) * 100 / 7
ANSWERS_EXPECTED = {
    "subject_scorecards": [
        (1, 1, 1, 2, 0, 0, 210, 1),
        (1, 2, 1, 1, 1, 0, 70, 2),
        (1, 3, 1, 0, 0, 2, 0, 3),
    ],
    "ranking_changes": [
        (1, 1, 30.00001, 30, 2, 1, "same"),
        (1, 2, None, 10, None, 2, "changed"),
        (1, 3, None, 0, None, 3, "added"),
        (1, 9, 50, None, 1, None, "removed"),
    ],
    "reweighting_impact": [
        (1, 1, 30, FULL_MARKS, 1, 1),
        (1, 2, 10, 0.4 * FULL_MARKS, 2, 2),
        (1, 3, 0, 0, 3, 3),
    ],
    "regrade_from_keys": [
        (1, 1, 0, 1, 30, 10),
        (1, 2, 1, 0, 10, 30),
        (1, 3, 0, 0, 0, 0),
    ],
    "option_analysis": [
        (1, 1, 1, "A", 2, 0.5, True, 1.5),
        (1, 1, 1, "blank", 1, 0.25, False, 0),
        (1, 1, 1, "other", 1, 0.25, False, 0),
        (1, 1, 2, "B", 1, 0.5, True, 1),
        (1, 1, 2, "D", 1, 0.5, False, 2),
    ],
    "subject_reliability": [(1, 1, 2, 4, 0.75, 8 / 11), (1, 2, 1, 0, None, None)],
}

# Submission 2 arrived out of order. An empty and a truncated payload supersede user 2's valid one.
SHEETS_INPUT = {
    tables.EXAMS: [(1, "umptkin"), (2, "tka")],
    tables.CANDIDATES: [(1,), (2,)],
    tables.PROFILES: [(1, "", 0), (1, "", 0), (None,)],
    tables.SUBJECTS: [(1,), (69,)],
    tables.QUESTIONS: [
        *[(1, 1, 1, "A", 0.7), (1, 1, 2, "B", 0.7), (1, 69, 1, "C", 0.7)],
        *[(3, 1, 1, "A", None), (3, 1, 2, "A", 0.0), (3, 1, 3, "A", -1.0)],
    ],
    tables.SUBMISSIONS: [
        (1, 1, 1, 1, payload(1, "1:C:salah"), "", 0, 0, 0, timestamp_at_hour(11)),
        (
            2,
            1,
            1,
            1,
            payload(1, "1:C:salah 1:a:benar 2:B:benar"),
            "",
            0,
            0,
            2,
            timestamp_at_hour(10),
        ),
        (3, 1, 1, 69, payload(69, "1:D:benar"), "", 0, 0, 35, timestamp_at_hour(12)),
        (
            4,
            2,
            1,
            1,
            payload(1, "1:A:benar 1:A:benar"),
            "",
            0,
            0,
            1,
            timestamp_at_hour(9),
        ),
        (5, 2, 1, 1, "[]", "", 0, 0, 0, timestamp_at_hour(9)),
        (6, 2, 1, 1, "[{", "", 0, 0, 1, None),
        (7, 9, 1, 1, payload(1, "1:A:benar"), "", 0, 0, None, timestamp_at_hour(9)),
        (8, 9, 1, 5, payload(5, "1:A:benar"), "", 0, 0, 3, timestamp_at_hour(9)),
    ],
    tables.ANSWER_LOG: [
        (1, 1, 1, 1, 1, "salah", "C"),
        (2, 1, 1, 1, 1, "BENAR", "A"),
        (3, 1, 1, 1, 2, "salah", "C"),
        (4, None, 1, 1, 1),
    ],
    tables.REFRESH_REQUESTS: [
        (1, 1, timestamp_at_hour(9)),
        *[(1, 1, timestamp_at_hour(10))] * 2,
        (1, 2, timestamp_at_hour(9)),
        (0, 9, timestamp_at_hour(1)),
    ],
}
SHEETS_EXPECTED = {
    "question_counts": [(1, 1, 2, 2), (1, 69, 1, 1), (3, 1, 3, 0)],
    "sitting_completion": [(1, 0, 2, 1, 3), (1, 1, 2, 1, 2), (1, 2, 2, 1, 1)],
    "batch_refresh_disagreement": [(1, 1, "umptkin", 30, 105, "Saintek", "Saintek")],
    "reconcile_correct_counts": [
        (2, 1, 1, 1, 2, 2, 2, "consistent"),
        (3, 1, 1, 69, 35, 1, 0, "key_differs"),
        (6, 1, 2, 1, 1, 0, 0, "no_answers"),
        (7, 1, 9, 1, None, 1, 1, "counter_missing"),
        (8, 1, 9, 5, 3, 1, 0, "counter_differs"),
    ],
    "answer_log_drift": [(1, 1, 3, 1, 1, False), (2, 0, 0, 0, 0, True)],
    "recover_hidden_sheets": [(1, 2, 1, 6, 4, 2, 2)],
    "overwritten_saves": [(1, 1, 1, 2, 10, 1, 11)],
    "stale_refreshes": [(1, 1, 10, 2, 2, 2)],
    "orphan_audit": [
        ("answer_log", "candidates", 4, 1, 0, 0),
        ("answer_log", "questions", 4, 0, 0, 0),
        ("candidate_profiles", "candidates", 3, 1, 0, 0),
        ("candidate_profiles", "provinces", 3, 1, 2, 1),
        ("questions", "subjects", 6, 0, 0, 0),
        ("stored_rankings", "candidates", 0, 0, 0, 0),
        ("stored_rankings", "provinces", 0, 0, 0, 0),
        ("submissions", "candidates", 8, 0, 2, 1),
        ("submissions", "subjects", 8, 0, 1, 1),
    ],
}

SCENARIOS = [
    (STANDINGS_INPUT, STANDINGS_EXPECTED),
    (ANSWERS_INPUT, ANSWERS_EXPECTED),
    (SHEETS_INPUT, SHEETS_EXPECTED),
]
CASES = {
    name: (input_tables, rows)
    for input_tables, reports in SCENARIOS
    for name, rows in reports.items()
}


@pytest.mark.parametrize("name", CASES)
def test_report_has_the_expected_rows(spark, tmp_path, name):
    input_tables, expected = CASES[name]
    report = discover_queries()[name].run(spark, write_tables(tmp_path, input_tables))
    epoch_hour_columns = {
        c: unix_seconds(c) / 3600 for c, dtype in report.dtypes if dtype == "timestamp"
    }
    assert round_floats(
        collect_sorted_rows(report.withColumns(epoch_hour_columns))
    ) == round_floats(expected)
