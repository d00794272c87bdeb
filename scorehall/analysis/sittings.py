"""Per-subject candidate performance and completion metrics for each exam."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from scorehall import keys
from scorehall.functions.marking import weighted_points
from scorehall.operators.scope import filter_by_exams, filter_known_users
from scorehall.operators.sheets import with_answer_count
from scorehall.operators.versions import latest_submissions, get_latest_verdicts
from scorehall.operators.weights import (
    merge_weights,
    question_counts,
    with_weight_coverage,
)
from scorehall.sources.scratch import materialize


def subject_scorecards(
    exams: DataFrame, answer_log: DataFrame, questions: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each known candidate's answer counts, weighted points and rank per answered subject."""
    verdicts = materialize(get_latest_verdicts(filter_by_exams(answer_log, exams)))
    subject_window = Window.partitionBy(keys.SUBJECT_KEY)
    weights = merge_weights(exams, questions, verdicts)
    weights = materialize(
        weights.withColumn("n_questions", count("*").over(subject_window))
    )
    scorecards = materialize(
        filter_known_users(verdicts, candidates)
        .join(weights, keys.QUESTION_KEY)
        .groupBy("exam_id", "user_id", "subject_id")
        .agg(
            count_if("verdict").alias("n_correct"),
            count_if(~col("verdict")).alias("n_wrong"),
            (F.max("n_questions") - count("verdict")).alias("n_blank"),
            weighted_points(col("verdict")).alias("points"),
        )
    )
    # The cardinality of n_correct is bounded by the question count, so a plain window is safe here.
    cumulative_count = F.sum("count").over(subject_window.orderBy(desc("n_correct")))
    tie_counts = scorecards.groupBy(*keys.SUBJECT_KEY, "n_correct").count()
    ranks = tie_counts.withColumn("subject_rank", cumulative_count - col("count") + 1)
    return scorecards.join(ranks, [*keys.SUBJECT_KEY, "n_correct"]).select(
        *scorecards.columns, "subject_rank"
    )


def sitting_completion(
    exams: DataFrame, submissions: DataFrame, questions: DataFrame
) -> DataFrame:
    """Count each exam's candidates by their number of subjects with a valid answer sheet."""
    sheets = latest_submissions(
        filter_by_exams(submissions.dropna(subset="user_id"), exams)
    )
    is_valid_sheet = col("n_questions").isNotNull() & (col("n_answers") > 0)
    completion_window = Window.partitionBy("exam_id").orderBy(desc("subjects_done"))
    return (
        with_answer_count(sheets)
        .join(materialize(question_counts(questions)), keys.SUBJECT_KEY, "left")
        .groupBy(keys.SITTING_KEY)
        .agg(count_if(is_valid_sheet).alias("subjects_done"))
        .groupBy("exam_id", "subjects_done")
        .agg(count("*").alias("n_candidates"))
        .join(with_weight_coverage(exams, questions), "exam_id")
        .select(
            "exam_id",
            "subjects_done",
            col("n_subjects").alias("subjects_offered"),
            "n_candidates",
            F.sum("n_candidates").over(completion_window).alias("at_least"),
        )
    )
