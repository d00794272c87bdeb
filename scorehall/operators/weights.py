"""Compute question weights from observed difficulty.

Answers are aggregated to two counts per question before any join, so all later steps work
on tables the size of the question bank.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    try_divide,
    when,
)

from scorehall import keys, rules
from scorehall.functions.numbers import stable_sum
from scorehall.operators.schemes import classify_exams, select_exams_by_scheme
from scorehall.operators.scope import ExamScope, get_exam_scope, filter_by_exams


def question_counts(questions: DataFrame) -> DataFrame:
    """Count all questions, and those with a positive weight, per exam and subject."""
    return questions.groupBy(keys.SUBJECT_KEY).agg(
        count("*").alias("n_questions"),
        count_if(_has_positive_weight()).alias("n_weighted"),
    )


def assign_question_slots(questions: DataFrame) -> DataFrame:
    """Add `slot`, a question's zero-based index among the `n_slots` questions of its exam."""
    exam_window = Window.partitionBy("exam_id")
    slot = row_number().over(exam_window.orderBy("subject_id", "item_no")) - 1
    return questions.withColumns(
        {"slot": slot, "n_slots": count("*").over(exam_window)}
    )


def with_weight_coverage(exams: DataFrame, questions: DataFrame) -> DataFrame:
    """Add each exam's subject and question counts, and whether all its questions are weighted."""
    exam_counts = (
        question_counts(questions)
        .groupBy("exam_id")
        .agg(
            count("*").alias("n_subjects"),
            F.sum("n_questions").alias("n_questions"),
            F.sum("n_weighted").alias("n_weighted"),
        )
    )
    fully_weighted = (col("n_questions") > 0) & (
        col("n_weighted") == col("n_questions")
    )
    return (
        exams.join(exam_counts, "exam_id", "left")
        .fillna(0)
        .withColumn("fully_weighted", fully_weighted)
    )


def build_weighting_report(exams: DataFrame, questions: DataFrame) -> DataFrame:
    """Report per exam whether and why weighting is skipped, with subject and question counts."""
    reason = (
        when(col("scheme") == rules.CIVIL_SERVICE, rules.SKIPPED_FOR_CIVIL_SERVICE)
        .when(col("scheme") == rules.SIMAK_UI, rules.SKIPPED_FOR_SIMAK_UI)
        .when(col("fully_weighted"), rules.SKIPPED_AS_WEIGHTED)
    )
    skipped = reason.isNotNull()
    return with_weight_coverage(classify_exams(exams), questions).select(
        "exam_id",
        "n_questions",
        "n_weighted",
        "fully_weighted",
        skipped.alias("skipped"),
        reason.alias("reason"),
        when(skipped, 0).otherwise(col("n_subjects")).alias("subjects_processed"),
        when(skipped, 0).otherwise(col("n_questions")).alias("questions_updated"),
    )


def count_attempts(verdicts: DataFrame) -> DataFrame:
    """Count `correct` answers and `attempts` per answered question, from the latest verdicts."""
    return verdicts.groupBy(keys.QUESTION_KEY).agg(
        count_if("verdict").alias("correct"), count("verdict").alias("attempts")
    )


def question_difficulty(questions: DataFrame, attempt_counts: DataFrame) -> DataFrame:
    """Return each question's counts and `difficulty`, the fraction of attempts that were wrong."""
    error_rate = 1 - try_divide("correct", "attempts")
    return (
        questions.select(keys.QUESTION_KEY)
        .join(attempt_counts, keys.QUESTION_KEY, "left")
        .fillna(0, ["correct", "attempts"])
        .withColumn("difficulty", coalesce(error_rate, lit(rules.DEFAULT_DIFFICULTY)))
    )


def compute_subject_budgets(difficulties: DataFrame) -> DataFrame:
    """Compute each exam subject's `budget`, the points to distribute among its questions."""
    total_difficulty = stable_sum(col("difficulty"))
    per_subject = difficulties.groupBy(keys.SUBJECT_KEY).agg(
        count("*").alias("n_questions"),
        (total_difficulty / count("*")).alias("mean_difficulty"),
        total_difficulty.alias("sum_difficulty"),
    )
    return per_subject.withColumn("budget", _budget_expr(col("mean_difficulty")))


def with_weights(difficulties: DataFrame) -> DataFrame:
    """Add each question's `weight`: a share of its subject's budget, proportional to difficulty.

    If a subject's total difficulty is zero, the budget is split equally among its questions.
    """
    # A fixed order makes the floating-point sum, and therefore every weight, deterministic.
    subject_window = (
        Window.partitionBy(keys.SUBJECT_KEY)
        .orderBy("item_no")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    total_difficulty = F.sum("difficulty").over(subject_window)
    n_questions = count("*").over(subject_window)
    share = coalesce(try_divide(col("difficulty"), total_difficulty), 1 / n_questions)
    return difficulties.withColumn(
        "weight", share * _budget_expr(total_difficulty / n_questions)
    )


def compute_question_weights(questions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute each question's weight from the latest verdicts, ignoring any existing weight."""
    difficulties = question_difficulty(questions, count_attempts(verdicts))
    return with_weights(difficulties).select(*keys.QUESTION_KEY, "weight")


def find_exams_needing_weights(exams: DataFrame, questions: DataFrame) -> ExamScope:
    """Return the exams that are scored from answers and have at least one unweighted question."""
    eligible = filter_by_exams(
        questions, select_exams_by_scheme(exams, rules.SCORED_BY_ANSWERS)
    )
    return get_exam_scope(eligible.filter(~_has_positive_weight()))


def merge_weights(
    exams: DataFrame, questions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Merge computed weights into `questions` for exams that need them, flagged as `reweighted`.

    Weighting is all or nothing: if one weight is missing, the exam's manual weights are
    overwritten too. Verdicts aren't read for exams that keep their weights.
    """
    pending_exams = find_exams_needing_weights(exams, questions)
    computed = compute_question_weights(
        pending_exams.keep(questions), pending_exams.keep(verdicts)
    )
    merged = questions.join(
        computed.withColumnRenamed("weight", "computed"), keys.QUESTION_KEY, "left"
    )
    return merged.select(
        *keys.QUESTION_KEY,
        "answer_key",
        coalesce("computed", "weight").alias("weight"),
        col("computed").isNotNull().alias("reweighted"),
    )


def _has_positive_weight() -> Column:
    return coalesce("weight", lit(0)) > 0


def _budget_expr(mean_difficulty: Column) -> Column:
    return rules.MIN_BUDGET + (rules.MAX_BUDGET - rules.MIN_BUDGET) * mean_difficulty
