"""Recommend practice questions for each candidate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    nullif,
    row_number,
    sequence,
    struct,
    when,
)

from scorehall import keys
from scorehall.operators.joins import join_hot_keys
from scorehall.operators.ranking import with_running_sum
from scorehall.operators.scope import filter_known_users
from scorehall.operators.versions import get_latest_verdicts
from scorehall.operators.weights import count_attempts, question_difficulty
from scorehall.sources.scratch import materialize

_LEVEL = ["subject_id", "accuracy"]
_DISTANCE_DECIMALS = 9
# Difficulties within this tolerance may tie on distance to an accuracy after rounding.
_ALMOST_EQUAL = 2 * 10.0**-_DISTANCE_DECIMALS
_LEVEL_BLOCKS = 1024


def recommend_practice_questions(
    answer_log: DataFrame,
    questions: DataFrame,
    candidates: DataFrame,
    n_questions: int = 5,
) -> DataFrame:
    """Return the top `n_questions` in each known candidate's weakest subject, from untaken exams.

    The weakest subject is the one with the lowest `accuracy`. Questions are ranked by how close
    their `difficulty` is to that accuracy, so stronger candidates get harder ones. Ties are broken
    by lowest id. Answers with a null user id count towards difficulty, but a question is eligible
    only if it has an attempt with a non-null user id.

    To avoid a cross join with the question bank, each subject's questions are ranked by difficulty.
    A candidate is joined only to a range of ranks on either side of their accuracy, widened by the
    number of questions they may have seen.
    """
    known_answers = answer_log.join(questions, keys.QUESTION_KEY, "left_semi")
    attempts = materialize(get_latest_verdicts(known_answers).dropna(subset="verdict"))
    question_bank = materialize(_rank_questions_by_difficulty(questions, attempts))
    exams_taken = materialize(answer_log.select(keys.SITTING_KEY).dropna().distinct())
    users = materialize(
        filter_known_users(_find_weakest_subjects(attempts), candidates)
    )

    question_ranks = question_bank.select(
        *keys.QUESTION_KEY, "difficulty", explode("rungs").alias("rung")
    )
    nearby = join_hot_keys(
        _get_candidate_difficulty_ranks(users, exams_taken, question_bank, n_questions),
        question_ranks,
        ["subject_id", "rung"],
    )
    unseen = join_hot_keys(nearby, exams_taken, keys.SITTING_KEY, "left_anti")
    distance = F.round(F.abs(col("difficulty") - col("accuracy")), _DISTANCE_DECIMALS)
    distance_window = Window.partitionBy("user_id").orderBy(
        distance, "exam_id", "item_no"
    )
    ranked = unseen.withColumn("place", row_number().over(distance_window))
    recommendations = ranked.filter(col("place") <= n_questions)
    return recommendations.select(
        "user_id", "place", *keys.QUESTION_KEY, "accuracy", "difficulty"
    )


def _find_weakest_subjects(attempts: DataFrame) -> DataFrame:
    accuracy = (count_if("verdict") / count("*")).alias("accuracy")
    subjects = attempts.groupBy("user_id", "subject_id").agg(accuracy)
    weakest = F.min(struct("accuracy", "subject_id")).alias("weakest")
    return subjects.groupBy("user_id").agg(weakest).select("user_id", "weakest.*")


def _rank_questions_by_difficulty(
    questions: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return the eligible questions with two difficulty ranks (`rungs`) and `is_almost_tied`.

    Both ranks order a subject's questions by difficulty. The positive rank starts at 1 and is used
    to search for harder questions; the negative rank starts at -1 and is used to search for easier
    ones. In either direction, ties are visited lowest id first.
    """
    attempted_questions = (
        attempts.dropna(subset="user_id").select(keys.QUESTION_KEY).distinct()
    )
    eligible_questions = questions.join(
        attempted_questions, keys.QUESTION_KEY, "left_semi"
    )
    subject_window = Window.partitionBy("subject_id")
    ascending_rank = row_number().over(
        subject_window.orderBy("difficulty", "exam_id", "item_no")
    )
    reverse_tie_window = subject_window.orderBy(
        "difficulty", desc("exam_id"), desc("item_no")
    )
    difficulty_window = subject_window.orderBy("difficulty")
    difficulty = col("difficulty")
    gaps = (
        F.abs(difficulty - offset_fn(difficulty).over(difficulty_window))
        for offset_fn in (lag, lead)
    )
    min_gap = least(*(nullif(gap, lit(0.0)) for gap in gaps))
    tie_window = Window.partitionBy("subject_id", "difficulty")
    question_bank = question_difficulty(
        eligible_questions, count_attempts(attempts)
    ).withColumn("gap", min_gap)
    return question_bank.select(
        *keys.QUESTION_KEY,
        "difficulty",
        array(ascending_rank, -row_number().over(reverse_tie_window)).alias("rungs"),
        (F.min("gap").over(tie_window) <= _ALMOST_EQUAL).alias("is_almost_tied"),
    )


def _get_candidate_difficulty_ranks(
    users: DataFrame, exams_taken: DataFrame, question_bank: DataFrame, n_questions: int
) -> DataFrame:
    """Return one row per user and difficulty rank (`rung`) that could hold a recommendation.

    The range is wide enough that each side includes `n_questions` unseen questions that outrank
    all questions beyond it.
    """
    question_counts = question_bank.groupBy(keys.SUBJECT_KEY).count()
    taken_question_counts = join_hot_keys(
        join_hot_keys(exams_taken, users, ["user_id"]),
        question_counts,
        keys.SUBJECT_KEY,
    )
    seen_counts = taken_question_counts.groupBy("user_id", *_LEVEL).agg(
        F.sum("count").alias("n_seen")
    )
    near_tie_counts = question_bank.groupBy("subject_id").agg(
        count_if("is_almost_tied").alias("n_almost_tied")
    )

    scale_points = question_bank.select("subject_id", "difficulty", lit(1)).union(
        users.select(*_LEVEL, lit(0))
    )
    level_counts = (
        scale_points.toDF(*_LEVEL, "n").groupBy(_LEVEL).agg(F.sum("n").alias("n"))
    )
    block = floor(col("accuracy") * _LEVEL_BLOCKS)
    cumulative_counts = with_running_sum(
        level_counts, ["subject_id"], ["accuracy"], block, "n"
    )
    start_positions = join_hot_keys(
        seen_counts,
        join_hot_keys(cumulative_counts, near_tie_counts, ["subject_id"]),
        _LEVEL,
    )

    n_easier = col("ahead")
    search_radius = col("n_seen") + col("n_almost_tied") + n_questions
    min_position = greatest(n_easier - search_radius + 1, lit(1))
    positions = explode(
        sequence(min_position, least(n_easier + search_radius, "field_size"))
    )
    signed_rank = (
        when(col("step") > n_easier, col("step")).otherwise(-col("step")).cast("int")
    )
    return start_positions.withColumn("step", positions).select(
        "user_id", *_LEVEL, signed_rank.alias("rung")
    )
