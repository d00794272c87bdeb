"""Tests for exam classification and question weighting."""

import pytest
from pyspark.sql import functions as F

from scorehall import keys
from scorehall.operators.schemes import classify_exams
from scorehall.operators.versions import latest_answers, get_latest_verdicts
from scorehall.operators.weights import compute_question_weights
from scorehall.queries import weights
from scorehall.queries.inputs import read_tables
from scorehall.sources.tables import ANSWER_LOG, EXAMS, QUESTIONS
from tests.builders import create_df
from tests.comparison import collect_sorted_rows

SCHEMES = {
    "Kedinasan\r\n": "civil_service",
    "\N{IDEOGRAPHIC SPACE}SKD\v": "civil_service",
    "\N{ZERO WIDTH NO-BREAK SPACE}tka\N{LINE SEPARATOR}": "tka",
    "UM UGM": "um_ugm",
    "um_ugm": "weighted",
    "simak  ui": "weighted",
    "simak\N{NO-BREAK SPACE}ui": "weighted",
    "tka\N{ZERO WIDTH SPACE}": "weighted",
    "": "weighted",
    None: "weighted",
}


def test_classification_ignores_only_case_and_surrounding_whitespace(spark):
    classified_df = classify_exams(create_df(spark, EXAMS, list(enumerate(SCHEMES))))
    assert dict(collect_sorted_rows(classified_df, "exam_type", "scheme")) == SCHEMES


def test_weights_sum_to_subject_budget(spark, odd_dir):
    weight_sums = (
        weights.question_weights(spark, odd_dir)
        .groupBy(keys.SUBJECT_KEY)
        .agg(F.sum("weight"))
    )
    budgets = [
        row[-1] for row in collect_sorted_rows(weights.subject_budgets(spark, odd_dir))
    ]
    assert [row[-1] for row in collect_sorted_rows(weight_sums)] == pytest.approx(
        budgets
    )
    assert 9.5 <= min(budgets) <= max(budgets) <= 10


def test_weights_are_unchanged_by_deduplication_and_row_order(spark, odd_dir):
    questions, answer_log = read_tables(spark, odd_dir, QUESTIONS, ANSWER_LOG)
    shuffled_verdicts = get_latest_verdicts(latest_answers(answer_log).repartition(5))
    recomputed_df = compute_question_weights(
        questions.repartition(3), shuffled_verdicts
    )
    assert collect_sorted_rows(recomputed_df) == collect_sorted_rows(
        weights.question_weights(spark, odd_dir)
    )
