"""Candidate, school and province standings computed from the stored rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    grouping,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    trim,
    try_divide,
    when,
)

from scorehall.functions.numbers import round_for_ranking, stddev_or_null
from scorehall.functions.text import lower_or_empty
from scorehall.operators.boards import get_max_totals, get_non_null_max_totals
from scorehall.operators.ranking import (
    compute_score_positions,
    filter_top_ranked,
    with_positions,
    with_ranks,
    with_shared_rank,
)
from scorehall.sources.scratch import materialize


def rank_stored_totals(rankings: DataFrame) -> DataFrame:
    """Recompute shared and unique ranks from each exam's stored totals."""
    return with_ranks(get_max_totals(rankings), col("total"))


def top_candidates_by_province(
    rankings: DataFrame, candidates: DataFrame, provinces: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top candidates per exam and known province. Ties can yield more than `top_n`."""
    group_key = ["exam_id", "province_id"]
    candidate_totals = (
        rankings.dropna(subset="total")
        .groupBy(*group_key, "user_id")
        .agg(F.max("total").alias("total"))
        .join(provinces, "province_id")
        .join(candidates, "user_id")
        .select(*group_key, "user_id", "province_name", "username", "total")
    )
    return filter_top_ranked(candidate_totals, group_key, top_n, "province_rank")


def institution_standings(rankings: DataFrame) -> DataFrame:
    """Rank the schools in each exam by the exact median of their candidates' totals.

    The median is derived from distributed score positions, so no task has to hold an entire school.
    """
    school_key = ["exam_id", "institution"]
    candidate_totals = (
        rankings.withColumn("institution", trim(lower_or_empty("institution")))
        .filter(col("total").isNotNull() & ~col("institution").isin("", "-"))
        .groupBy(*school_key, "user_id")
        .agg(F.max("total").alias("total"))
    )
    midpoint = (col("field_size") - 1) / 2
    school_stats = (
        compute_score_positions(candidate_totals, school_key, "total")
        .groupBy(school_key)
        .agg(
            F.sum("tied").alias("n_candidates"),
            (F.sum(col("total") * col("tied")) / F.sum("tied")).alias("mean_total"),
            (
                (
                    _total_at_position(floor(midpoint))
                    + _total_at_position(ceil(midpoint))
                )
                / 2
            ).alias("median_total"),
            F.max("total").alias("best_total"),
        )
    )
    rounded_median = round_for_ranking("median_total")
    return with_shared_rank(
        materialize(school_stats), ["exam_id"], rounded_median, "standing"
    )


def regional_rollup(rankings: DataFrame) -> DataFrame:
    """Summarise each exam's totals nationwide, by province, and by track within province."""
    sort_key = struct(
        (-col("total")).alias("shortfall"),
        coalesce("province_id", lit(0)).alias("province_id"),
        lower_or_empty("track").alias("track"),
        "total",
    )
    sittings = rankings.dropna(subset="total").groupBy("exam_id", "user_id")
    best_rows = sittings.agg(F.min(sort_key).alias("best")).select("exam_id", "best.*")
    dimensions = ["exam_id", "province_id", "track"]
    grain = (
        when(grouping("province_id") == 1, "exam")
        .when(grouping("track") == 1, "province")
        .otherwise("track")
    )
    summary = best_rows.groupingSets(
        [dimensions[:1], dimensions[:2], dimensions], *dimensions
    ).agg(
        grain.alias("grain"),
        count("*").alias("n_candidates"),
        avg("total").alias("mean_total"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )
    return summary.select(
        "grain", *dimensions, "n_candidates", "mean_total", "min_total", "max_total"
    )


def score_distribution(rankings: DataFrame, band_width: int = 50) -> DataFrame:
    """Build a histogram of candidate totals per exam, in bands of `band_width` points."""
    floored_total = floor("total")
    band_start = (floored_total - pmod(floored_total, band_width)).alias("band_start")
    exam_window = Window.partitionBy("exam_id")
    return (
        get_non_null_max_totals(rankings)
        .groupBy("exam_id", band_start)
        .agg(count("*").alias("n_candidates"))
        .withColumn(
            "at_or_above",
            F.sum("n_candidates").over(exam_window.orderBy(desc("band_start"))),
        )
        .withColumn(
            "share", col("n_candidates") / F.sum("n_candidates").over(exam_window)
        )
    )


def with_z_scores(totals: DataFrame) -> DataFrame:
    """Add `z`, the z-score of each total within its exam, or 0 if all totals are equal."""
    aggregations = avg("total").alias("mean"), stddev_or_null("total").alias("spread")
    exam_stats = totals.groupBy("exam_id").agg(*aggregations)
    z_score = coalesce(try_divide(col("total") - col("mean"), col("spread")), lit(0.0))
    return totals.join(materialize(exam_stats), "exam_id").select(
        *totals.columns, z_score.alias("z")
    )


def candidate_progress(rankings: DataFrame, recent_exams: int = 3) -> DataFrame:
    """Return each total's percentile and standard score, plus previous and rolling mean percentiles."""
    at_or_below = col("field_size") - col("ahead")
    percentile = 100 * (at_or_below - col("tied") / 2) / col("field_size")
    ranked = with_positions(
        with_z_scores(get_non_null_max_totals(rankings)), ["exam_id"], col("total")
    )
    history_window = Window.partitionBy("user_id").orderBy("exam_id")
    rolling_window = history_window.rowsBetween(1 - recent_exams, Window.currentRow)
    return ranked.withColumn("percentile", percentile).select(
        "exam_id",
        "user_id",
        "total",
        "percentile",
        standard_score(col("z")).alias("standard_score"),
        row_number().over(history_window).cast("bigint").alias("sitting_no"),
        lag("percentile").over(history_window).alias("previous_percentile"),
        avg("percentile").over(rolling_window).alias("recent_percentile"),
    )


def standard_score(z_score: Column) -> Column:
    """Convert a z-score to the reporting scale, with mean 500 and standard deviation 100."""
    return 500 + 100 * z_score


def _total_at_position(position: Column) -> Column:
    """Build an aggregate over score positions that selects the total at a zero-based position."""
    contains_position = position.between(col("ahead"), col("ahead") + col("tied") - 1)
    return F.max(when(contains_position, col("total")))
