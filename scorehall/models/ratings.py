"""Compute season ratings for candidates, adjusted for the field strength of each exam.

Each total's z-score is modelled as the user's skill level minus the exam's field strength, fitted
by least squares with a unit ridge penalty on both. Given the strengths, each level has a
closed-form solution in the user's own results. Substituting it gives a linear system with one
unknown per exam, solved by the conjugate gradient method. The solver's vectors are columns of a
per-exam DataFrame, and only scalar aggregates are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from scorehall.analysis.standings import standard_score, with_z_scores
from scorehall.operators.boards import get_non_null_max_totals
from scorehall.operators.joins import join_hot_keys
from scorehall.sources.scratch import iterate, materialize


def season_ratings(rankings: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Return each user's `rating` as a standard score, using all exams where they have a total."""
    results = materialize(
        with_z_scores(get_non_null_max_totals(rankings)).drop("total")
    )
    strengths = _solve_field_strengths(results, tolerance)
    levels = _estimate_user_levels(
        join_hot_keys(results, strengths, ["exam_id"]), "z + strength"
    )
    return levels.select(
        "user_id", "n_exams", standard_score(col("level")).alias("rating")
    )


def _estimate_user_levels(results: DataFrame, value_expr: str) -> DataFrame:
    """Estimate each user's `level` as the ridge-regularised mean of SQL expression `value_expr`."""
    level = F.sum(expr(value_expr)) / (count("*") + 1)
    return results.groupBy("user_id").agg(
        count("*").alias("n_exams"), level.alias("level")
    )


def _sum_levels_by_exam(results: DataFrame, levels: DataFrame) -> DataFrame:
    """Return each exam's sum of user levels (`level_sum`) and user count plus one (`diagonal`)."""
    by_exam = join_hot_keys(results, levels, ["user_id"]).groupBy("exam_id")
    return by_exam.agg(
        F.sum("level").alias("level_sum"), (count("*") + 1).alias("diagonal")
    )


def _solve_field_strengths(results: DataFrame, tolerance: float) -> DataFrame:
    """Run Jacobi-preconditioned conjugate gradient until scaled residuals are within `tolerance`."""

    def with_matvec_product(state: DataFrame) -> DataFrame:
        directions = join_hot_keys(
            results, state.select("exam_id", "direction"), ["exam_id"]
        )
        level_sums = _sum_levels_by_exam(
            results, _estimate_user_levels(directions, "direction")
        )
        product = expr("diagonal * direction - level_sum")
        return state.join(level_sums, "exam_id").withColumn("product", product)

    def run_iteration(state: DataFrame) -> DataFrame | None:
        max_residual, residual_norm_sq, curvature, product_norm_sq = state.selectExpr(
            "max(abs(residual / diagonal))",
            "sum(residual * residual / diagonal)",
            "sum(direction * product)",
            "sum(product * product / diagonal)",
        ).first()
        if not (max_residual or 0) > tolerance:
            return None
        alpha = residual_norm_sq / curvature
        # Successive residuals are orthogonal, so the next residual norm needs no extra aggregation.
        beta = max(alpha**2 * product_norm_sq / residual_norm_sq - 1, 0.0)
        residual = col("residual") - alpha * col("product")
        strength = col("strength") + alpha * col("direction")
        direction = residual / col("diagonal") + beta * col("direction")
        next_state = state.select("exam_id", strength, residual, direction)
        return with_matvec_product(next_state.toDF(*initial_state.columns))

    initial_state = materialize(
        _sum_levels_by_exam(results, _estimate_user_levels(results, "z"))
    ).selectExpr(
        "exam_id",
        "0D AS strength",
        "level_sum AS residual",
        "level_sum / diagonal AS direction",
    )
    return iterate(with_matvec_product(initial_state), run_iteration).select(
        "exam_id", "strength"
    )
