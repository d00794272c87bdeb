"""Linear equating of totals across exams that share a scheme but differ in difficulty.

Each exam is *linked* to the previous one through the candidates who took both. The link is the
linear transform that gives their new totals the mean and standard deviation of their old ones.
Chaining the links leads back to a *base* exam, whose scale is used for the whole chain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    product,
    try_divide,
    when,
)

from scorehall.functions.numbers import stddev_or_null
from scorehall.operators.boards import get_non_null_max_totals
from scorehall.operators.schemes import with_scheme
from scorehall.operators.scope import filter_by_exams
from scorehall.sources.scratch import materialize


def equate_exam_scores(
    exams: DataFrame, rankings: DataFrame, min_common: int = 10
) -> DataFrame:
    """Convert each total in the given exams to an `equated_total` on its `base_exam_id`'s scale.

    An exam starts a new chain if it shares fewer than `min_common` candidates with the previous
    one, or if their totals have zero variance in either exam. Any improvement by the common
    candidates is treated as an easier exam, so equated totals show progress relative to them.
    """
    totals = materialize(get_non_null_max_totals(filter_by_exams(rankings, exams)))
    exam_sequence = with_scheme(totals.select("exam_id").distinct(), exams)
    exam_sequence = materialize(
        exam_sequence.withColumn("previous_id", _over_scheme_window(lag("exam_id")))
    )
    links = _fit_linear_links(totals, exam_sequence).filter(
        col("n_common") >= min_common
    )
    conversions = materialize(
        _compose_links(exam_sequence.join(links, "exam_id", "left"))
    )
    equated_total = (col("total") * col("scale") + col("shift")).alias("equated_total")
    return totals.join(conversions, "exam_id").select(
        *totals.columns, "base_exam_id", equated_total
    )


def _fit_linear_links(totals: DataFrame, exam_sequence: DataFrame) -> DataFrame:
    """Fit the `slope` and `intercept` that map each exam's totals to the previous exam's scale."""
    previous_totals = totals.withColumnsRenamed(
        {"exam_id": "previous_id", "total": "previous_total"}
    )
    slope = try_divide(stddev_or_null("previous_total"), stddev_or_null("total"))
    return (
        totals.join(exam_sequence, "exam_id")
        .join(previous_totals, ["user_id", "previous_id"])
        .groupBy("exam_id")
        .agg(
            count("*").alias("n_common"),
            slope.alias("slope"),
            (avg("previous_total") - slope * avg("total")).alias("intercept"),
        )
    )


def _compose_links(links: DataFrame) -> DataFrame:
    """Compose each exam's link with the earlier links in its chain into one `scale` and `shift`."""
    base_exam_id = _over_scheme_window(
        F.max(when(col("slope").isNull(), col("exam_id")))
    )
    cumulative_window = Window.partitionBy("base_exam_id").orderBy("exam_id")
    shift_increment = col("intercept") * col("scale") / col("slope")
    return (
        links.withColumn("base_exam_id", base_exam_id)
        .withColumn(
            "scale", coalesce(product("slope").over(cumulative_window), lit(1.0))
        )
        .withColumn(
            "shift", coalesce(F.sum(shift_increment).over(cumulative_window), lit(0.0))
        )
        .select("exam_id", "base_exam_id", "scale", "shift")
    )


def _over_scheme_window(expr: Column) -> Column:
    return expr.over(Window.partitionBy("scheme").orderBy("exam_id"))
