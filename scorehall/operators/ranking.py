"""Compute exact ranks without shuffling an entire exam or tie group into one task.

A window partitioned by exam would sort the largest exam on a single core. Instead:

1. rows are counted per distinct score, which aggregates ties on the map side;
2. scores are bucketed into narrow blocks, with a running count inside each block;
3. a running sum of the block totals over the exam is added as each block's offset;
4. the resulting positions are joined back to the rows.

The input is read twice, so pass a stored or materialized DataFrame rather than an expensive plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    log1p,
    pmod,
    row_number,
    signum,
)

from scorehall.functions.numbers import round_for_ranking

# Log-scale blocks span about 0.1% of the score, so outliers don't force the other rows into one.
_BLOCKS_PER_LOG_UNIT = 1024

# Tied rows are numbered in this many independent buckets. A prime also spreads evenly spaced ids.
N_TIE_BUCKETS = 1021


def with_running_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    block_expr: Column,
    value_column: str,
) -> DataFrame:
    """Add each group's exclusive running sum (`ahead`) and total (`field_size`) of `value_column`.

    Args:
        df: One row per distinct `group_by` and `order_by`, none of them null.
        group_by: The columns that identify a group.
        order_by: The columns that order a group's rows, ascending.
        block_expr: An expression that is non-decreasing along `order_by`. It is added as `block`.
        value_column: The column to sum.
    """
    df = df.withColumn("block", block_expr)
    offset_window = Window.partitionBy(*group_by).orderBy("block")
    offsets = (
        df.groupBy(*group_by, "block")
        .agg(F.sum(value_column).alias("in_block"))
        .select(
            *group_by,
            "block",
            (F.sum("in_block").over(offset_window) - col("in_block")).alias(
                "block_offset"
            ),
            F.sum("in_block").over(Window.partitionBy(*group_by)).alias("field_size"),
        )
    )
    block_window = Window.partitionBy(*group_by, "block").orderBy(*order_by)
    return (
        df.withColumn(
            "ahead", F.sum(value_column).over(block_window) - col(value_column)
        )
        .join(offsets, [*group_by, "block"])
        .withColumn("ahead", col("ahead") + col("block_offset"))
        .drop("block_offset")
    )


def compute_score_positions(
    df: DataFrame, group_by: Sequence[str], score: str
) -> DataFrame:
    """Return `ahead`, `tied` and `field_size` for each group and distinct non-null `score`."""
    keyed = df.dropna(subset=score).withColumn(
        "sort_key", _descending_sort_key(col(score))
    )
    positions = _compute_positions(keyed, group_by, ["sort_key"])
    return positions.withColumn(score, 0.0 - col("sort_key")).drop("sort_key", "block")


def with_positions(
    df: DataFrame,
    group_by: Sequence[str],
    score: Column,
    rivals: DataFrame | None = None,
) -> DataFrame:
    """Add the group size (`field_size`) and counts of rows `ahead` of and `tied` with each row.

    Scores sort descending with nulls last. `tied` includes the row itself. `rivals` are additional
    rows that are included in the counts but aren't returned.
    """
    keyed = df.withColumn("sort_key", _descending_sort_key(score))
    population = keyed.select(*group_by, "sort_key")
    if rivals is not None:
        population = population.union(
            rivals.select(*group_by, _descending_sort_key(score))
        )
    positions = _compute_positions(population, group_by, ["sort_key"])
    joined = keyed.join(positions, [*group_by, "sort_key"])
    return joined.select(*df.columns, "ahead", "tied", "field_size")


def with_shared_rank(
    df: DataFrame,
    group_by: Sequence[str],
    score: Column,
    rank_column: str,
    rivals: DataFrame | None = None,
) -> DataFrame:
    """Add `rank_column` with SQL RANK semantics: ties share a rank and leave gaps after it."""
    positioned = with_positions(df, group_by, score, rivals)
    return positioned.select(*df.columns, (col("ahead") + 1).alias(rank_column))


def with_ranks(candidates: DataFrame, score: Column) -> DataFrame:
    """Add `shared_rank` and `unique_rank` within each exam. Expects one row per exam and user.

    Unique ranks run from 1 to n. Ties are broken by a deterministic ordering of the user ids.
    """
    bucket_key = ["exam_id", "sort_key", "tie_part"]
    keyed = candidates.withColumns(
        {
            "sort_key": _descending_sort_key(score),
            "tie_part": pmod("user_id", N_TIE_BUCKETS),
        }
    )
    tie_window = Window.partitionBy("exam_id", "block", "sort_key")
    positions = _compute_positions(
        keyed, ["exam_id"], ["sort_key", "tie_part"]
    ).withColumn("shared_rank", F.min("ahead").over(tie_window) + 1)
    rank_in_bucket = row_number().over(
        Window.partitionBy(bucket_key).orderBy("user_id")
    )
    return keyed.join(positions, bucket_key).select(
        *candidates.columns,
        "shared_rank",
        (col("ahead") + rank_in_bucket).alias("unique_rank"),
    )


def rank_candidates(scores: DataFrame) -> DataFrame:
    """Add `rank_no`, which numbers each exam's candidates from 1 to n by descending total."""
    ranked = with_ranks(scores, round_for_ranking("total"))
    return ranked.select(*scores.columns, col("unique_rank").alias("rank_no"))


def filter_top_ranked(
    df: DataFrame, group_by: Sequence[str], max_rank: int, rank_column: str
) -> DataFrame:
    """Return the rows whose shared rank by `total`, added as `rank_column`, is at most `max_rank`.

    Each task emits only a group's top distinct totals, regardless of how many rows are tied.
    """
    rank_window = Window.partitionBy(*group_by).orderBy(desc("total"))
    top_totals = (
        df.groupBy(*group_by, "total")
        .agg(count("*").alias("tied"))
        .withColumn("distinct_place", row_number().over(rank_window))
        .filter(col("distinct_place") <= max_rank)
        .withColumn(rank_column, F.sum("tied").over(rank_window) - col("tied") + 1)
        .filter(col(rank_column) <= max_rank)
    )
    return df.join(top_totals, [*group_by, "total"]).select(*df.columns, rank_column)


def _descending_sort_key(score: Column) -> Column:
    """Return a double whose ascending order sorts scores descending, with nulls last."""
    return coalesce(0.0 - score.cast("double"), lit(float("inf")))


def _compute_positions(
    keyed: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    counts = keyed.groupBy(*group_by, *order_by).agg(count("*").alias("tied"))
    signed_log = signum("sort_key") * log1p(F.abs("sort_key"))
    return with_running_sum(
        counts, group_by, order_by, floor(signed_log * _BLOCKS_PER_LOG_UNIT), "tied"
    )
