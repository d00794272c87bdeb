"""Column expressions that score answers and answer sheets and compute totals for each scheme."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    lower,
    position,
    size,
    substr,
    trim,
    upper,
    when,
)

from scorehall import rules
from scorehall.functions.numbers import clamp, stable_sum
from scorehall.functions.text import is_non_empty, equals_ignore_case


def verdict() -> Column:
    """Map `status` to true if correct, false if wrong, or null if not attempted."""
    status = lower("status")
    return when(status == rules.CORRECT, True).when(status == rules.WRONG, False)


def is_correct() -> Column:
    """Return whether `status` marks the answer as correct. Never null."""
    return lower("status").eqNullSafe(rules.CORRECT)


def matches_key() -> Column:
    """Return whether `answer` is non-empty and equals `answer_key`, ignoring case."""
    return is_non_empty("answer") & equals_ignore_case("answer", "answer_key")


def is_aptitude() -> Column:
    """Return whether `subject_id` or `subject_name` identifies an aptitude test."""
    name_matches = upper(trim("subject_name")).eqNullSafe(rules.APTITUDE_SUBJECT_NAME)
    return (col("subject_id") == rules.APTITUDE_SUBJECT_ID) | name_matches


def answer_marks() -> Column:
    """Score `answer` against `answer_key`. Wrong answers lose a mark unless `aptitude` is true."""
    aptitude = col("aptitude")
    reward = when(aptitude, rules.APTITUDE_MARKS).otherwise(rules.CORRECT_MARKS)
    penalty = when(~aptitude & is_non_empty("answer"), rules.WRONG_MARKS).otherwise(0)
    return when(equals_ignore_case("answer", "answer_key"), reward).otherwise(penalty)


def counter_points(subject_id_col: str) -> Column:
    """Score a sheet from `n_correct` and `n_wrong` under `scheme`, treating null counts as 0."""
    n_correct = coalesce("n_correct", lit(0)).cast("bigint")
    n_wrong = coalesce("n_wrong", lit(0)).cast("bigint")
    net_marks = n_correct * rules.CORRECT_MARKS + n_wrong * rules.WRONG_MARKS
    return (
        when(col("scheme") == rules.SIMAK_UI, net_marks)
        .when(col(subject_id_col) == rules.POINTS_SUBJECT_ID, n_correct)
        .otherwise(n_correct * rules.CIVIL_SERVICE_POINTS)
    )


def weighted_points(condition: Column, weight_col: str = "weight") -> Column:
    """Sum the weighted points of answers matching `condition`. Null weights contribute 0."""
    return stable_sum(when(condition, col(weight_col) * rules.POINTS_PER_WEIGHT))


def count_subjects_taken() -> Column:
    """Count distinct subjects as `n_subjects`.

    Expects answers to known questions, so the exam paper bounds the size of the collected set.
    """
    return size(collect_set("subject_id")).alias("n_subjects")


def counter_total() -> Column:
    """Compute a candidate's total under `scheme` from their summed `counter_points`."""
    points = col("counter_points")
    scaled = clamp(
        points / rules.SIMAK_UI_FULL_MARKS * rules.TOP_SCORE, 0, rules.TOP_SCORE
    )
    return when(col("scheme") == rules.SIMAK_UI, scaled).otherwise(points)


def key_total() -> Column:
    """Compute a candidate's total from their summed `marks`. Not clamped, so it can be negative."""
    return col("marks") / rules.UM_UGM_FULL_MARKS * rules.TOP_SCORE


def status_total(
    n_correct_col: str, points_col: str, average_umptkin: bool = True
) -> Column:
    """Compute a candidate's total under `scheme` from their correct answers and weighted points.

    If `average_umptkin` is true, UMPTKIN points are divided by the `n_subjects` the candidate took.
    Otherwise they are divided by the fixed subject count, as in the other weighted schemes.
    """
    total = when(col("scheme") == rules.TKA, col(n_correct_col) * rules.TKA_POINTS)
    if average_umptkin:
        total = total.when(
            col("scheme") == rules.UMPTKIN, col(points_col) / col("n_subjects")
        )
    return total.otherwise(col(points_col) / rules.SUBJECTS_PER_EXAM)


def display_track() -> Column:
    """Return the track to display on a result, given `scheme` and the nullable resolved `track`."""
    return (
        when(col("scheme") == rules.SIMAK_UI, rules.COUNTER_TRACK)
        .when(col("track").isNotNull(), col("track"))
        .when(col("scheme") == rules.CIVIL_SERVICE, rules.COUNTER_TRACK)
        .otherwise(rules.DEFAULT_TRACK)
    )


def option_number(column: str) -> Column:
    """Map a single option letter in either case to its index (0 to 4), and other values to null."""
    is_option = col(column).isin(*rules.OPTIONS, *rules.OPTIONS.lower())
    return when(is_option, position(upper(column), lit(rules.OPTIONS)) - 1)


def option_letter(index: Column) -> Column:
    """Map a zero-based option index to its letter."""
    return substr(lit(rules.OPTIONS), index + 1, lit(1))
