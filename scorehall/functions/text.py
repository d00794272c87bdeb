"""String helpers. Comparisons ignore case but are sensitive to whitespace and accents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

_WHITE_SPACE = r"[\s\p{Z}\x{FEFF}]+"


def strip_white_space(text: Column) -> Column:
    """Remove tabs, line breaks, Unicode spaces and byte order marks from both ends."""
    return regexp_replace(text, rf"\A{_WHITE_SPACE}|{_WHITE_SPACE}\z", "")


def is_non_empty(column: str) -> Column:
    """Return whether a string is neither null nor empty."""
    return col(column).isNotNull() & (col(column) != "")


def lower_or_empty(column: str) -> Column:
    """Lowercase a string, treating null as empty."""
    return lower(coalesce(column, lit("")))


def equals_ignore_case(left: str, right: str) -> Column:
    """Return whether two strings are equal, ignoring case. False if either is null."""
    return coalesce(lower(left) == lower(right), lit(False))


def max_non_empty_text(column: str) -> Column:
    """Return a group's case-insensitive maximum non-empty string in its original case, or null."""
    sort_key = struct(lower(column).alias("folded"), col(column).alias("spelled"))
    return F.max(when(is_non_empty(column), sort_key))["spelled"]
