"""Test that scheme assignment is the same whether exam IDs are inlined as literals or joined."""

import pytest

from scorehall import rules
from scorehall.operators import scope
from scorehall.operators.schemes import filter_by_schemes, with_scheme
from scorehall.sources.tables import ANSWER_LOG, EXAMS
from tests.builders import create_df
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize("max_listed, is_joined", [(500, False), (1, True)])
def test_scheme_assignment_for_known_unknown_and_null_exams(
    spark, monkeypatch, max_listed, is_joined
):
    monkeypatch.setattr(scope, "MAX_LISTED_IDS", max_listed)
    exams = create_df(
        spark, EXAMS, [(1, "TKA"), (2, "umptkin"), (3, None), (None, "tka")]
    )
    answers = create_df(
        spark,
        ANSWER_LOG,
        [(n, 7, exam_id) for n, exam_id in enumerate([None, 1, 2, 3, 4])],
    )

    enriched = with_scheme(answers, exams)
    filtered = filter_by_schemes(answers, exams, [rules.TKA, rules.WEIGHTED])

    expected = [
        rules.WEIGHTED,
        rules.TKA,
        rules.UMPTKIN,
        rules.WEIGHTED,
        rules.WEIGHTED,
    ]
    assert collect_sorted_rows(enriched, "answer_id", "scheme") == list(
        enumerate(expected)
    )
    assert collect_sorted_rows(filtered, "exam_id", "scheme") == [
        (1, rules.TKA),
        (3, rules.WEIGHTED),
    ]
    for df in (enriched, filtered):
        assert (
            "Join" in df._jdf.queryExecution().optimizedPlan().toString()
        ) == is_joined
