"""What-if analysis for new runs, different weights or rules, and corrected answer keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from scorehall import keys, rules
from scorehall.functions.marking import (
    matches_key,
    status_total,
    count_subjects_taken,
    verdict,
    weighted_points,
)
from scorehall.functions.numbers import round_for_ranking
from scorehall.functions.text import is_non_empty, equals_ignore_case
from scorehall.operators.boards import get_max_totals
from scorehall.operators.ranking import with_shared_rank
from scorehall.operators.schemes import select_exams_by_scheme, with_scheme
from scorehall.operators.scope import (
    filter_by_exams,
    filter_known_users,
    materialize_exams,
)
from scorehall.operators.versions import (
    get_latest_answer_attributes,
    get_latest_verdicts,
)
from scorehall.operators.weights import (
    merge_weights,
    compute_question_weights,
    with_weight_coverage,
)
from scorehall.sources.scratch import materialize


def ranking_changes(
    exams: DataFrame, rankings: DataFrame, new_scores: DataFrame
) -> DataFrame:
    """Compare the given exams' stored totals and their ranks with those of a new run."""
    stored_totals = get_max_totals(filter_by_exams(rankings, exams))
    change_type = (
        when(~col("has_old"), "added")
        .when(col("new_total").isNull(), "removed")
        .when(round_for_ranking("old_total") == round_for_ranking("new_total"), "same")
        .otherwise("changed")
    )
    return (
        _rank_old_and_new_totals(stored_totals, new_scores)
        .withColumn("change", change_type)
        .drop("has_old")
    )


def find_score_mismatches(refreshed: DataFrame, published: DataFrame) -> DataFrame:
    """Return the refreshed scores that differ from, or are missing in, a full batch run."""
    refresh_scores = refreshed.withColumnsRenamed(
        {"total": "refresh_total", "track": "refresh_track"}
    )
    batch_scores = published.withColumnsRenamed(
        {"total": "batch_total", "track": "batch_track"}
    )
    abs_diff = F.abs(col("refresh_total") - col("batch_total"))
    totals_match = coalesce(abs_diff <= 10**-rules.RANK_DECIMALS, lit(False))
    compared_columns = ["refresh_total", "batch_total", "refresh_track", "batch_track"]
    return (
        refresh_scores.join(batch_scores, keys.SITTING_KEY, "left")
        .filter(~(totals_match & equals_ignore_case("refresh_track", "batch_track")))
        .select("exam_id", "user_id", "scheme", *compared_columns)
    )


def reweighting_impact(
    exams: DataFrame, questions: DataFrame, answer_log: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Show how totals and ranks would change if frozen or manually set weights were recomputed."""
    weighted_exams = select_exams_by_scheme(exams, (rules.WEIGHTED, rules.UMPTKIN))
    frozen_exams, _ = materialize_exams(
        with_weight_coverage(weighted_exams, questions).filter("fully_weighted")
    )
    questions = filter_by_exams(questions, frozen_exams)
    verdicts = materialize(
        get_latest_verdicts(filter_by_exams(answer_log, frozen_exams))
    )
    computed_weights = compute_question_weights(questions, verdicts).withColumnRenamed(
        "weight", "computed"
    )
    sitting_stats = (
        verdicts.join(
            materialize(questions.join(computed_weights, keys.QUESTION_KEY)),
            keys.QUESTION_KEY,
        )
        .groupBy(keys.SITTING_KEY)
        .agg(
            count_if("verdict").alias("n_correct"),
            weighted_points(col("verdict")).alias("stored_points"),
            weighted_points(col("verdict"), "computed").alias("computed_points"),
            count_subjects_taken(),
        )
    )
    sitting_stats = materialize(
        with_scheme(filter_known_users(sitting_stats, candidates), exams)
    )
    comparison = _rank_old_and_new_totals(
        sitting_stats.withColumn("total", status_total("n_correct", "stored_points")),
        sitting_stats.withColumn("total", status_total("n_correct", "computed_points")),
    )
    return comparison.select(
        "exam_id",
        "user_id",
        col("old_total").alias("current_total"),
        col("new_total").alias("reweighted_total"),
        col("old_rank").alias("current_rank"),
        col("new_rank").alias("reweighted_rank"),
    )


def regrade_from_keys(
    exams: DataFrame, questions: DataFrame, answer_log: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Rescore status-scored exams against the current answer keys.

    Weights and divisors are unchanged. Questions without an answer key keep their existing verdicts.
    """
    exams = select_exams_by_scheme(exams, rules.SCORED_BY_STATUS)
    answers_with_keys = filter_by_exams(answer_log, exams).join(
        questions, keys.QUESTION_KEY
    )
    key_verdict = when(is_non_empty("answer_key"), matches_key())
    verdicts = materialize(
        get_latest_answer_attributes(
            answers_with_keys, verdict=verdict(), by_key=key_verdict
        )
    )
    was_correct = col("verdict").eqNullSafe(True)
    is_correct = coalesce("by_key", was_correct)
    sitting_stats = (
        verdicts.join(
            materialize(merge_weights(exams, questions, verdicts)), keys.QUESTION_KEY
        )
        .groupBy(keys.SITTING_KEY)
        .agg(
            count_if(is_correct & ~was_correct).alias("gained"),
            count_if(was_correct & ~is_correct).alias("lost"),
            count_if(was_correct).alias("old_correct"),
            count_if(is_correct).alias("new_correct"),
            weighted_points(was_correct).alias("old_points"),
            weighted_points(is_correct).alias("new_points"),
            count_subjects_taken(),
        )
    )
    return with_scheme(filter_known_users(sitting_stats, candidates), exams).select(
        "exam_id",
        "user_id",
        "gained",
        "lost",
        status_total("old_correct", "old_points").alias("old_total"),
        status_total("new_correct", "new_points").alias("new_total"),
    )


def _rank_old_and_new_totals(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Compute shared ranks for old and new totals together, then pivot to one row per sitting."""
    tagged_totals = [
        totals.select(*keys.SITTING_KEY, "total", lit(side).alias("side"))
        for side, totals in (("old", old_totals), ("new", new_totals))
    ]
    combined = materialize(tagged_totals[0].union(tagged_totals[1]))
    ranked = with_shared_rank(
        combined, ["exam_id", "side"], round_for_ranking("total"), "rank"
    )
    scored_side = when(col("total").isNotNull(), col("side"))
    pivot_columns = (
        F.max(when(scored_side == side, col(metric))).alias(f"{side}_{metric}")
        for metric in ("total", "rank")
        for side in ("old", "new")
    )
    has_old = bool_or(col("side") == "old").alias("has_old")
    return ranked.groupBy("exam_id", "user_id").agg(*pivot_columns, has_old)
