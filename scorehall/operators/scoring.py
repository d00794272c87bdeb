"""Score candidates under the six marking schemes, using the rules for a full run.

Each scheme has exactly one source of truth for correctness: the counters sent with a sheet, the
status sent with an answer, or the answer key. There is one scorer per source. Each filters its
input to the exams it handles and returns the `track` and `total` of every candidate in them.

Answers are always grouped by track first. This keeps strings out of the large aggregation's
buffers, so Spark uses a hash aggregate instead of a sort aggregate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, lower, max_by, struct, when

from scorehall import keys, rules
from scorehall.functions import marking
from scorehall.functions.numbers import stable_sum
from scorehall.functions.text import max_non_empty_text, is_non_empty
from scorehall.operators.schemes import filter_by_schemes
from scorehall.operators.scope import filter_known_users

_SITTING = [*keys.SITTING_KEY, "scheme"]


def score_by_counters(latest_sheets: DataFrame, exams: DataFrame) -> DataFrame:
    """Score civil service and SIMAK UI exams. Payloads aren't read, so malformed sheets count."""
    sittings = filter_by_schemes(
        latest_sheets, exams, rules.SCORED_BY_COUNTERS
    ).groupBy(_SITTING)
    sums = sittings.agg(
        max_non_empty_text("track").alias("track"),
        F.sum(marking.counter_points("subject_id")).alias("counter_points"),
    )
    return _select_scores(sums, marking.counter_total())


def score_by_status(
    latest_answers: DataFrame, exams: DataFrame, questions: DataFrame
) -> DataFrame:
    """Score weighted, UMPTKIN and TKA exams from the answers to known questions."""
    umptkin_subject = when(col("scheme") == rules.UMPTKIN, col("subject_id"))
    per_track = (
        filter_by_schemes(latest_answers, exams, rules.SCORED_BY_STATUS)
        .join(questions, keys.QUESTION_KEY)
        .groupBy(*_SITTING, umptkin_subject.alias("subject_id"), "track")
        .agg(
            count_if(marking.is_correct()).alias("n_correct"),
            marking.weighted_points(marking.is_correct()).alias("points"),
        )
    )
    sums = per_track.groupBy(_SITTING).agg(
        max_non_empty_text("track").alias("track"),
        F.sum("n_correct").alias("n_correct"),
        stable_sum(col("points")).alias("points"),
        marking.count_subjects_taken(),
    )
    return _select_scores(sums, marking.status_total("n_correct", "points"))


def mark_answers(
    answers: DataFrame,
    questions: DataFrame,
    subjects: DataFrame,
    keep_unknown: bool = False,
) -> DataFrame:
    """Join answers to their questions and subjects, and add `aptitude` and `marks`.

    Unmatched answers are dropped, or kept with null marks if `keep_unknown` is set.
    """
    how = "left" if keep_unknown else "inner"
    aptitude_flags = subjects.select(
        "subject_id", marking.is_aptitude().alias("aptitude")
    )
    is_known = col("is_question") & col("aptitude").isNotNull()
    return (
        answers.join(
            questions.withColumn("is_question", lit(True)), keys.QUESTION_KEY, how
        )
        .join(aptitude_flags, "subject_id", how)
        .withColumn("marks", when(is_known, marking.answer_marks()))
        .drop("is_question")
    )


def score_by_key(
    latest_answers: DataFrame,
    exams: DataFrame,
    questions: DataFrame,
    subjects: DataFrame,
) -> DataFrame:
    """Score UM UGM exams against the answer key, counting only the candidate's resolved track.

    Marks are summed for every track before the resolved one is selected, which avoids a second
    pass. Answers without marks still affect track resolution, so a candidate may get no row.
    """
    answers = filter_by_schemes(latest_answers, exams, rules.SCORED_BY_KEY).filter(
        is_non_empty("track")
    )
    sums = (
        mark_answers(answers, questions, subjects, keep_unknown=True)
        .groupBy(*_SITTING, "track")
        .agg(F.sum("marks").alias("marks"))
        .groupBy(*_SITTING, lower("track").alias("folded"))
        .agg(F.max("track").alias("track"), F.sum("marks").alias("marks"))
        .groupBy(_SITTING)
        .agg(max_by(struct("track", "marks"), "folded").alias("own"))
        .select(*_SITTING, "own.*")
    )
    return _select_scores(sums.dropna(subset="marks"), marking.key_total())


def score_exams(
    latest_sheets: DataFrame,
    latest_answers: DataFrame,
    exams: DataFrame,
    questions: DataFrame,
    subjects: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    """Score every known candidate of the given exams, using each exam's marking scheme."""
    scores = (
        score_by_counters(latest_sheets, exams)
        .unionByName(score_by_status(latest_answers, exams, questions))
        .unionByName(score_by_key(latest_answers, exams, questions, subjects))
    )
    return filter_known_users(scores, candidates)


def _select_scores(sums: DataFrame, total: Column) -> DataFrame:
    track = marking.display_track()
    return sums.select("exam_id", "user_id", track.alias("track"), total.alias("total"))
