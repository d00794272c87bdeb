"""Approximate ranks and counts from mergeable sketches, avoiding the shuffle exact results need."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    rint,
    size,
)

from scorehall import keys
from scorehall.functions.numbers import utc_date
from scorehall.operators.boards import get_non_null_max_totals
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import RANKINGS, Table

CUTOFF_PERCENTILES = (10, 25, 50, 75, 90, 95, 99)

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# Number of quantiles stored per exam. Keeps the error of an estimated rank below 0.5%.
_SUMMARY_POINTS = 400
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

SCORE_SUMMARIES = Table(
    "score_summaries",
    {"exam_id": "bigint", "n_candidates": "bigint", "quantiles": "array<double>"},
)


def score_cutoffs(
    rankings: DataFrame, percentiles: Sequence[int] = CUTOFF_PERCENTILES
) -> DataFrame:
    """Return the approximate total at each percentile of each exam, without interpolation."""
    fractions = lit([percentile / 100 for percentile in percentiles])
    cutoffs = arrays_zip(lit(list(percentiles)), "quantiles")
    per_exam = _compute_quantiles(rankings, fractions)
    exploded = per_exam.select(
        "exam_id", "n_candidates", inline(cutoffs).alias("pct", "cutoff")
    )
    return exploded.select("exam_id", "pct", "n_candidates", "cutoff")


def summarize_scores(store: ResultStore) -> DataFrame:
    """Store and return a fixed number of evenly spaced quantiles of each exam's totals."""
    midpoints = ", ".join(
        f"{(point + 0.5) / _SUMMARY_POINTS}D" for point in range(_SUMMARY_POINTS)
    )
    summaries = _compute_quantiles(store.read(RANKINGS), expr(f"array({midpoints})"))
    store.replace_all(SCORE_SUMMARIES, summaries)
    return store.read(SCORE_SUMMARIES)


def estimate_ranks(
    requests: DataFrame, rankings: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Estimate each requester's rank from the fraction of the exam's quantiles above their total."""
    requesters = requests.select(keys.SITTING_KEY).distinct()
    totals = get_non_null_max_totals(rankings).join(requesters, ["exam_id", "user_id"])
    n_quantiles_above = size(
        F.filter("quantiles", lambda quantile: quantile > col("total"))
    )
    n_candidates_above = rint(
        n_quantiles_above / size("quantiles") * col("n_candidates")
    ).cast("bigint")
    estimated_rank = least(n_candidates_above + 1, "n_candidates").alias(
        "estimated_rank"
    )
    return totals.join(summaries, "exam_id").select(
        *totals.columns, "n_candidates", estimated_rank
    )


def count_distinct_candidates(submissions: DataFrame) -> DataFrame:
    """Count saves and estimate distinct users per exam and day, per exam, per day and overall.

    One HyperLogLog sketch is built per exam and day. The coarser grains merge those sketches.
    """
    dimensions = ["exam_id", "save_date"]
    sketches = (
        submissions.dropna(subset=[*keys.SITTING_KEY, "saved_at"])
        .groupBy("exam_id", utc_date("saved_at").alias("save_date"))
        .agg(
            count("*").alias("saves"),
            hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
        )
    )
    grain = lit(["exam_day", "exam", "day", "all"])[grouping_id().cast("int")]
    aggregates = sketches.cube(*dimensions).agg(
        grain.alias("grain"),
        F.sum("saves").alias("n_saves"),
        hll_sketch_estimate(hll_union_agg("users")).alias("n_candidates"),
    )
    return aggregates.select("grain", *dimensions, "n_saves", "n_candidates")


def _compute_quantiles(rankings: DataFrame, fractions: Column) -> DataFrame:
    quantiles = percentile_approx("total", fractions, _QUANTILE_ACCURACY).alias(
        "quantiles"
    )
    per_exam = get_non_null_max_totals(rankings).groupBy("exam_id")
    return per_exam.agg(count("*").alias("n_candidates"), quantiles)
