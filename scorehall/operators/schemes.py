"""Map exams to their marking schemes.

Rows can be heavily skewed toward one exam, so a join on `exam_id` is only used when there are too
many exams to inline in an expression. The result is the same either way.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when

from scorehall import rules
from scorehall.functions.text import lower_or_empty, strip_white_space
from scorehall.operators.joins import join_hot_keys
from scorehall.operators.scope import (
    filter_by_exams,
    isin_null_safe,
    materialize_exams,
    collect_if_small,
)


def classify_exams(exams: DataFrame) -> DataFrame:
    """Derive each exam's `scheme` from its free-text type. Unknown types default to weighted."""
    lookup = create_map(
        *(lit(text) for pair in rules.SCHEME_OF_TYPE.items() for text in pair)
    )
    scheme = coalesce(try_element_at(lookup, "normalized_type"), lit(rules.WEIGHTED))
    normalized = strip_white_space(lower_or_empty("exam_type")).alias("normalized_type")
    return exams.select("exam_id", "exam_type", normalized).withColumn("scheme", scheme)


def select_exams_by_scheme(exams: DataFrame, schemes: Collection[str]) -> DataFrame:
    """Return the exams that use one of `schemes`, materialized with `materialize_exams`."""
    matching_exams, _ = materialize_exams(
        classify_exams(exams).filter(col("scheme").isin(*schemes))
    )
    return matching_exams


def with_scheme(df: DataFrame, exams: DataFrame) -> DataFrame:
    """Add the `scheme` of each row's exam. Exams missing from `exams` default to weighted."""
    schemes = _schemes_by_id(exams)
    if (exam_rows := collect_if_small(schemes)) is None:
        return join_hot_keys(df, schemes, ["exam_id"], "left").fillna(
            {"scheme": rules.WEIGHTED}
        )
    return df.withColumn("scheme", _scheme_lookup_expr(exam_rows))


def filter_by_schemes(
    df: DataFrame, exams: DataFrame, schemes: Collection[str]
) -> DataFrame:
    """Filter to rows of the given exams that use one of `schemes`, and add their `scheme`."""
    matching_exams = _schemes_by_id(exams).filter(col("scheme").isin(*schemes))
    if (exam_rows := collect_if_small(matching_exams)) is None:
        return join_hot_keys(
            filter_by_exams(df, matching_exams), matching_exams, ["exam_id"]
        )
    filtered = df.filter(
        isin_null_safe("exam_id", [exam.exam_id for exam in exam_rows])
    )
    return filtered.withColumn("scheme", _scheme_lookup_expr(exam_rows))


def _schemes_by_id(exams: DataFrame) -> DataFrame:
    return classify_exams(exams).select("exam_id", "scheme").dropna(subset="exam_id")


def _scheme_lookup_expr(exams: list[Row]) -> Column:
    scheme_expr = lit(rules.WEIGHTED)
    for scheme in sorted({exam.scheme for exam in exams} - {rules.WEIGHTED}):
        ids = [exam.exam_id for exam in exams if exam.scheme == scheme]
        scheme_expr = when(isin_null_safe("exam_id", ids), scheme).otherwise(
            scheme_expr
        )
    return scheme_expr
