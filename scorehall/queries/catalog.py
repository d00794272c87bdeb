"""Look up query functions and their reference SQL by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scorehall.queries import (
    accounts,
    audits,
    copying,
    items,
    jobs,
    models,
    refresh,
    scores,
    sheets,
    standings,
    streams,
    weights,
    what_if,
)
from scorehall.queries.inputs import SourceLike

_QUERY_MODULES = (
    jobs,
    refresh,
    streams,
    sheets,
    weights,
    scores,
    standings,
    what_if,
    audits,
    accounts,
    items,
    copying,
    models,
)


class Query(NamedTuple):
    """A query function and its DuckDB reference SQL, if any."""

    run: Callable[[SparkSession, SourceLike], DataFrame]
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take (spark, data), keyed by name."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data"]
    }
