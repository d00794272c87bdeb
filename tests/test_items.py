"""Check that item analysis detects defects injected into a simulated exam."""

import numpy as np
import pytest

from scorehall.queries import items
from scorehall.sources.tables import ANSWER_LOG, QUESTIONS
from tests.builders import write_tables
from tests.comparison import collect_sorted_rows

BIASED, MISKEYED = 3, 7


@pytest.fixture(scope="module")
def exam_dir(tmp_path_factory):
    """Simulate an exam where A is always correct, one item is miskeyed B and one favours the Soshum track."""
    rng = np.random.default_rng(4)
    logits = 1.5 * rng.normal(size=(2000, 1)) - rng.uniform(-1, 1, 20)
    logits[::2, BIASED] += 1.5
    is_correct = rng.random(logits.shape) < 1 / (1 + np.exp(-logits))
    responses = np.where(
        is_correct, "A", rng.choice(list("BCDE"), logits.shape)
    ).astype(object)
    answer_keys = ["B" if item_no == MISKEYED else "A" for item_no in range(20)]
    answers = []
    for (user_id, item_no), response in np.ndenumerate(responses):
        status = "benar" if response == answer_keys[item_no] else "salah"
        track = "Saintek" if user_id % 2 else "Soshum"
        answers.append((len(answers), user_id, 1, 1, item_no, status, response, track))
    questions = [(1, 1, item_no, key) for item_no, key in enumerate(answer_keys)]
    rows = {ANSWER_LOG: answers, QUESTIONS: questions}
    return write_tables(tmp_path_factory.mktemp("exam"), rows)


def test_only_the_biased_question_is_flagged(spark, exam_dir):
    (flagged,) = (
        items.differential_item_functioning(spark, exam_dir).filter("flagged").collect()
    )
    assert (flagged.item_no, flagged.delta) == (
        BIASED,
        pytest.approx(2.35 * 1.5, rel=0.2),
    )


def test_only_the_miskeyed_question_is_disputed(spark, exam_dir):
    disputed_df = items.consensus_answer_keys(spark, exam_dir).filter("disputed")
    assert collect_sorted_rows(disputed_df, "item_no", "consensus") == [(MISKEYED, "A")]


def test_only_the_miskeyed_question_has_negative_discrimination(spark, exam_dir):
    negative_discrimination_df = items.question_discrimination(spark, exam_dir).filter(
        "discrimination < 0"
    )
    assert collect_sorted_rows(negative_discrimination_df, "item_no") == [(MISKEYED,)]


def test_differential_item_functioning_includes_unanswered_questions(spark, tmp_path):
    data_dir = write_tables(tmp_path, {QUESTIONS: [(1, 1, 1)]})
    result_df = items.differential_item_functioning(spark, data_dir)
    assert collect_sorted_rows(result_df) == [(1, 1, 1, 0, 0, None, None, False)]
