"""Classical item analysis of questions, their options and their answer keys.

Only the latest answers to known questions are used. Steps that collect a candidate's answers for a
subject or exam are therefore bounded by its number of questions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    log,
    lower,
    max_by,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from scorehall import keys, rules
from scorehall.functions.marking import (
    is_correct,
    option_letter,
    option_number,
    verdict,
)
from scorehall.functions.numbers import clamp, snap_to_zero
from scorehall.functions.text import is_non_empty, equals_ignore_case
from scorehall.operators.versions import (
    get_latest_answer_attributes,
    filter_known_questions,
)
from scorehall.operators.weights import assign_question_slots
from scorehall.sources.scratch import materialize

# Sentinel codes for answers that aren't valid options, so no answer text has to be shuffled.
_BLANK, _OTHER = -1, -2

# The ETS delta scale factor for item bias, the threshold for a large effect, and the 5% critical
# value of the chi-squared distribution with one degree of freedom.
_DELTA_PER_LOG_ODDS = 2.35
_LARGE_DELTA = 1.5
_SIGNIFICANT_CHI_SQUARED = 3.841


def option_analysis(answer_log: DataFrame, questions: DataFrame) -> DataFrame:
    """Per question and choice, return its frequency and the mean subject score of its choosers."""
    fallback_code = when(is_non_empty("answer"), _OTHER).otherwise(_BLANK)
    answers = get_latest_answer_attributes(
        filter_known_questions(answer_log, questions),
        option=coalesce(option_number("answer"), fallback_code),
        correct=is_correct(),
    )
    option = col("option")
    choice = when(option == _BLANK, "blank").when(option == _OTHER, "other")
    n_answers = F.sum("n_chosen").over(Window.partitionBy(keys.QUESTION_KEY))
    return (
        _with_subject_score(answers)
        .groupBy(*keys.QUESTION_KEY, "option")
        .agg(count("*").alias("n_chosen"), avg("score").alias("mean_correct"))
        .withColumn("choice", choice.otherwise(option_letter(option)))
        .join(questions, keys.QUESTION_KEY)
        .select(
            *keys.QUESTION_KEY,
            "choice",
            "n_chosen",
            (col("n_chosen") / n_answers).alias("share"),
            ((option >= 0) & equals_ignore_case("choice", "answer_key")).alias(
                "is_key"
            ),
            "mean_correct",
        )
    )


def question_discrimination(answer_log: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute each question's item-rest correlation in its subject; null if either is constant."""
    n = col("n_takers")
    n_solved = col("solved")
    solver_score_sum = col("solvers_score")
    rest_sum = col("score_sum") - n_solved
    rest_sum_squares = col("score_squares") - 2 * solver_score_sum + n_solved
    covariance = _comoment(n, solver_score_sum - n_solved, n_solved, rest_sum)
    variance_product = _comoment(n, n_solved, n_solved, n_solved) * _comoment(
        n, rest_sum_squares, rest_sum, rest_sum
    )
    correlation = clamp(try_divide(covariance, sqrt(variance_product)), -1, 1)
    return _score_moments(answer_log, questions).select(
        *keys.QUESTION_KEY,
        "n_takers",
        snap_to_zero(correlation).alias("discrimination"),
    )


def subject_reliability(answer_log: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute the internal consistency of each exam subject (Kuder-Richardson formula 20)."""
    n = col("n_takers")
    n_solved = col("solved")
    score_sum = col("score_sum")
    subjects = (
        _score_moments(answer_log, questions)
        .groupBy(*keys.SUBJECT_KEY, "n_takers", "score_sum", "score_squares")
        .agg(
            count("*").alias("n_questions"),
            F.sum(_comoment(n, n_solved, n_solved, n_solved)).alias("item_variance"),
        )
    )
    k = col("n_questions")
    score_variance = _comoment(n, col("score_squares"), score_sum, score_sum)
    reliability = try_divide(k, k - 1) * (
        1 - try_divide("item_variance", score_variance)
    )
    return subjects.select(
        *keys.SUBJECT_KEY,
        "n_questions",
        "n_takers",
        try_divide(score_sum, n).alias("mean_score"),
        snap_to_zero(reliability).alias("reliability"),
    )


def differential_item_functioning(
    answer_log: DataFrame,
    questions: DataFrame,
    focal_track: str = "Soshum",
    reference_track: str = "Saintek",
) -> DataFrame:
    """Test whether equally able candidates in two tracks solve each question at different rates.

    Uses the Mantel-Haenszel test, with attempts stratified by subject score. `delta` is positive
    if `focal_track` has the advantage, and null if one track never outperforms the other. A
    question is `flagged` if the difference is both significant and large. Every question gets a
    row; one that can't be tested has null statistics and isn't flagged.
    """
    track = lower("track")
    answers = get_latest_answer_attributes(
        filter_known_questions(answer_log, questions),
        correct=verdict(),
        is_focal=when(track == focal_track.lower(), True).when(
            track == reference_track.lower(), False
        ),
    )
    strata = (
        _with_subject_score(answers)
        .dropna(subset=["correct", "is_focal"])
        .groupBy(*keys.QUESTION_KEY, "score")
        .agg(
            count("*").cast("double").alias("n"),
            count_if("is_focal").alias("n_focal"),
            count_if("correct").alias("n_correct"),
            count_if(col("is_focal") & col("correct")).alias("n_both"),
        )
    )
    n, n_focal, n_correct, n_both = map(col, ("n", "n_focal", "n_correct", "n_both"))
    expected = n_focal / n * n_correct
    variance = try_divide(expected * (n - n_focal) * (n - n_correct), n * (n - 1))
    odds_ratio = try_divide(
        F.sum(n_both / n * (n - n_focal - n_correct + n_both)),
        F.sum((n_focal - n_both) / n * (n_correct - n_both)),
    )
    test_stats = strata.groupBy(keys.QUESTION_KEY).agg(
        F.sum(n_focal).alias("focal_attempts"),
        F.sum(n - n_focal).cast("bigint").alias("other_attempts"),
        (_DELTA_PER_LOG_ODDS * log(odds_ratio)).alias("delta"),
        try_divide(F.sum(n_both - expected) ** 2, F.sum(variance)).alias("chi_squared"),
    )
    is_large = coalesce(F.abs("delta") >= _LARGE_DELTA, lit(True))
    is_significant = coalesce("chi_squared", lit(0.0)) > _SIGNIFICANT_CHI_SQUARED
    all_questions = questions.select(keys.QUESTION_KEY).join(
        test_stats, keys.QUESTION_KEY, "left"
    )
    question_stats = all_questions.fillna(0, ["focal_attempts", "other_attempts"])
    return question_stats.withColumn("flagged", is_large & is_significant)


def infer_consensus_answer_keys(
    answer_log: DataFrame, questions: DataFrame, n_iterations: int = 5
) -> DataFrame:
    """Infer each question's key from the candidates' answers, and flag stored keys that differ.

    The first iteration is an unweighted plurality vote. Each later one weights a candidate by the
    squared number of their votes that matched the previous consensus. Votes are collected once into
    an array per candidate and exam, so an iteration is a single scan that shuffles only its tallies.
    """
    n_options = len(rules.OPTIONS)
    question_slots = materialize(assign_question_slots(questions))
    known_answers = filter_known_questions(answer_log, questions)
    votes = get_latest_answer_attributes(
        known_answers, option=option_number("answer")
    ).dropna(subset="option")
    user_votes = materialize(
        votes.join(question_slots, keys.QUESTION_KEY)
        .groupBy(keys.SITTING_KEY)
        .agg(collect_list(col("slot") * n_options + col("option")).alias("votes"))
    )

    consensus = _tally_weighted_votes(user_votes.withColumn("trust", lit(1)))
    for _ in range(n_iterations - 1):
        exam_consensus = materialize(
            consensus.groupBy("exam_id").agg(collect_list("vote").alias("won"))
        )
        n_matches = size(array_intersect("votes", "won")).cast("bigint")
        consensus = _tally_weighted_votes(
            user_votes.join(exam_consensus, "exam_id").withColumn(
                "trust", n_matches * n_matches
            )
        )

    return (
        consensus.join(question_slots, ["exam_id", "slot"])
        .withColumn("consensus", option_letter(col("vote") % n_options))
        .withColumn("disputed", ~equals_ignore_case("consensus", "answer_key"))
        .select(*keys.QUESTION_KEY, "consensus", "n_votes", "n_agreeing", "disputed")
    )


def _tally_weighted_votes(user_votes: DataFrame) -> DataFrame:
    """Return each question's `vote` with the highest total weight. Ties go to the earliest letter."""
    tallies = (
        user_votes.select("exam_id", "trust", explode("votes").alias("vote"))
        .groupBy("exam_id", "vote")
        .agg(F.sum("trust").alias("support"), count("*").alias("n"))
    )
    sort_key = struct("support", -col("vote"))
    slot = floor(col("vote") / len(rules.OPTIONS)).alias("slot")
    return tallies.groupBy("exam_id", slot).agg(
        max_by("vote", sort_key).alias("vote"),
        F.sum("n").alias("n_votes"),
        max_by("n", sort_key).alias("n_agreeing"),
    )


def _with_subject_score(answers: DataFrame) -> DataFrame:
    """Add `score`, the candidate's number of correct answers in the exam and subject."""
    return answers.withColumn(
        "score", count_if("correct").over(Window.partitionBy(keys.SHEET_KEY))
    )


def _score_moments(answer_log: DataFrame, questions: DataFrame) -> DataFrame:
    """Return each question's solver count and solver score sum, with its subject's score moments."""
    answers = get_latest_answer_attributes(
        filter_known_questions(answer_log, questions), correct=is_correct()
    )
    solved_items = collect_list(when(col("correct"), col("item_no"))).alias("items")
    takers = answers.groupBy(keys.SHEET_KEY).agg(solved_items)
    takers = takers.withColumn("score", size("items").cast("bigint"))
    per_subject = takers.groupBy(keys.SUBJECT_KEY).agg(
        count("*").alias("n_takers"),
        F.sum("score").alias("score_sum"),
        F.sum(col("score") * col("score")).alias("score_squares"),
    )
    per_question = (
        takers.withColumn("item_no", explode("items"))
        .groupBy(keys.QUESTION_KEY)
        .agg(count("*").alias("solved"), F.sum("score").alias("solvers_score"))
    )
    return (
        questions.select(keys.QUESTION_KEY)
        .join(per_subject, keys.SUBJECT_KEY, "left")
        .join(per_question, keys.QUESTION_KEY, "left")
        .fillna(0)
    )


def _comoment(n: Column, sum_xy: Column, sum_x: Column, sum_y: Column) -> Column:
    """Return n^2 times the covariance, using decimals so that a constant input gives exactly 0."""
    decimal_type = "decimal(19, 0)"
    difference = n.cast(decimal_type) * sum_xy.cast(decimal_type) - sum_x.cast(
        decimal_type
    ) * sum_y.cast(decimal_type)
    return difference.cast("double")
