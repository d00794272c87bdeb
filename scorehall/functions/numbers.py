"""Numeric and timestamp column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    nanvl,
    pmod,
    rint,
    stddev_pop,
    timestamp_micros,
    unix_micros,
    when,
)

from scorehall import rules

MINUTE_MICROS = 60 * 1_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

_FIXED_POINT_SCALE = float(2**20)


def stable_sum(value: Column) -> Column:
    """Sum doubles deterministically, regardless of row order. Returns 0 for empty input.

    A plain sum varies in its low-order bits between runs, so tied totals could rank differently.
    Each value is instead split into a multiple of 2^-20 and a remainder. At the magnitude of exam
    points, both parts sum without rounding error.
    """
    quantized = rint(value * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE
    remainder = nanvl(value - quantized, lit(0.0))
    return coalesce(F.sum(quantized) + F.sum(remainder), lit(0.0))


def round_for_ranking(total_col: str) -> Column:
    """Round a computed total to the precision used to detect ties."""
    return F.round(total_col, rules.RANK_DECIMALS)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to [lower, upper], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with exactly 0."""
    return when(F.abs(value) <= 1e-9, 0.0).otherwise(value)


def stddev_or_null(column: str) -> Column:
    """Compute the population standard deviation, or null if all values are equal."""
    return when(F.min(column) < F.max(column), stddev_pop(column))


def period_number(timestamp_col: str, period_micros: int) -> Column:
    """Return the number of whole periods from the Unix epoch to a timestamp."""
    micros = unix_micros(timestamp_col)
    return call_function(
        "div", micros - pmod(micros, period_micros), lit(period_micros)
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    return timestamp_micros(period_number(timestamp_col, HOUR_MICROS) * HOUR_MICROS)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(period_number(timestamp_col, DAY_MICROS).cast("int"))
