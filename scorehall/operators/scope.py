"""Filter tables by sets of exams or candidates of any size."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit

from scorehall import keys
from scorehall.operators.joins import join_hot_keys, join_null_safe
from scorehall.sources.scratch import materialize

# Maximum number of ids to inline in a scan filter. Affects query plans, but never results.
MAX_LISTED_IDS = 500


@dataclass(frozen=True, eq=False)
class ExamScope:
    """A set of exam ids of any size, with null treated as a regular id.

    Attributes:
        listed: The ids of a small set. Lets scans prune other exams' partitions and row groups.
        rows: The ids of a large set, as a materialized DataFrame applied with a semi-join.
        bounds: A range predicate that covers all ids in `rows` and is pushed down to the scan.
    """

    listed: frozenset[int | None] | None
    rows: DataFrame | None = None
    bounds: Column | None = None

    @classmethod
    def of(cls, exams: "ExamIds | DataFrame") -> "ExamScope":
        """Create a scope from exam ids or from a DataFrame with one row per exam."""
        if isinstance(exams, cls):
            return exams
        if not isinstance(exams, DataFrame):
            if len(exams) <= MAX_LISTED_IDS:
                return cls(frozenset(exams))
            exams = create_exam_ids_df(SparkSession.active(), exams)
        if (exam_rows := collect_if_small(exams.select("exam_id"))) is not None:
            return cls(frozenset(exam.exam_id for exam in exam_rows))
        ids = materialize(exams.select("exam_id"))
        exam_id = col("exam_id")
        id_stats = ids.agg(F.min(exam_id), F.max(exam_id), bool_or(exam_id.isNull()))
        min_id, max_id, has_null = id_stats.first()
        return cls(
            None, ids, exam_id.between(min_id, max_id) | (exam_id.isNull() & has_null)
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose exam is in this scope."""
        if self.listed is not None:
            return rows.filter(isin_null_safe("exam_id", self.listed))
        return join_null_safe(
            rows.filter(self.bounds), self.rows, ["exam_id"], "left_semi"
        )

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose exam is not in this scope."""
        if self.listed is not None:
            return rows.filter(~isin_null_safe("exam_id", self.listed))
        return join_null_safe(rows, self.rows, ["exam_id"], "left_anti")

    def without(self, exam_ids: frozenset[int | None]) -> "ExamScope":
        """Exclude `exam_ids` if that is cheap. A DataFrame-backed scope is returned unchanged."""
        return self if self.listed is None else ExamScope(self.listed - exam_ids)

    def __iter__(self) -> Iterator[int | None]:
        if self.listed is not None:
            return iter(self.listed)
        return (exam.exam_id for exam in self.rows.distinct().toLocalIterator())


ExamIds = ExamScope | Collection[int | None]


def create_exam_ids_df(
    spark: SparkSession, exam_ids: Collection[int | None]
) -> DataFrame:
    """Create a DataFrame with the ids in a single `exam_id` column."""
    return spark.createDataFrame(
        pa.table({"exam_id": pa.array(list(exam_ids), pa.int64())})
    )


def get_exam_scope(rows: DataFrame) -> ExamScope:
    """Return the scope of the distinct exams in `rows`."""
    return ExamScope.of(rows.select("exam_id").distinct())


def materialize_exams(exams: DataFrame) -> tuple[DataFrame, ExamScope]:
    """Materialize a snapshot of a job's exams and return it with its scope.

    The snapshot stays the same throughout the job regardless of its source, and Spark knows
    whether it is small enough to broadcast instead of shuffling answers by exam.
    """
    exams = exams.select("exam_id", "exam_type")
    if (exam_rows := collect_if_small(exams)) is None:
        snapshot = materialize(exams)
    else:
        schema = pa.schema({"exam_id": pa.int64(), "exam_type": pa.string()})
        arrow_table = pa.Table.from_pylist(
            [exam.asDict() for exam in exam_rows], schema
        )
        snapshot = exams.sparkSession.createDataFrame(arrow_table)
    return snapshot, ExamScope.of(snapshot)


def filter_by_exams(rows: DataFrame, exams: DataFrame) -> DataFrame:
    """Filter `rows` to the given exams."""
    return ExamScope.of(exams).keep(rows)


def is_valid_request() -> Column:
    """Return whether a row has both an exam id and a user id. Clients send 0 for a missing id."""
    return (coalesce("exam_id", lit(0)) != 0) & (coalesce("user_id", lit(0)) != 0)


def filter_by_requests(
    rows: DataFrame, requests: DataFrame, exams: ExamScope | None = None
) -> DataFrame:
    """Filter `rows` to the distinct (exam, user) pairs of the valid `requests`.

    The `exams` filter, derived from the requests by default, is pushed down to the scan, as are
    the user ids if there are few. This avoids reading all users' sheets for a single refresh, or
    the whole season's sheets for a spike of requests after one exam.
    """
    sittings = requests.filter(is_valid_request()).select(keys.SITTING_KEY)
    rows = push_down_id_filter(
        (exams or get_exam_scope(sittings)).keep(rows), sittings, "user_id"
    )
    return join_hot_keys(rows, sittings.distinct(), keys.SITTING_KEY, "left_semi")


def push_down_id_filter(rows: DataFrame, ids_df: DataFrame, column: str) -> DataFrame:
    """Before a join with `ids_df`, filter `rows` by its `column` values if there are few."""
    id_rows = collect_if_small(ids_df.select(column).distinct())
    return (
        rows
        if id_rows is None
        else rows.filter(isin_null_safe(column, [row[column] for row in id_rows]))
    )


def filter_known_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Filter `rows` to the given `users`, such as those who still have an account."""
    return rows.join(users.select("user_id"), "user_id", "left_semi").select(
        rows.columns
    )


def collect_if_small(rows: DataFrame) -> list[Row] | None:
    """Collect the rows if there are few enough to inline in a query plan, otherwise return None."""
    collected = rows.take(MAX_LISTED_IDS + 1)
    return collected if len(collected) <= MAX_LISTED_IDS else None


def isin_null_safe(column: str, ids: Collection[int | None]) -> Column:
    """Return whether the value of `column` is in `ids`, treating null as a regular id."""
    id_literals = ", ".join(f"{int(value)}L" for value in ids if value is not None)
    in_ids = expr(
        f"{column} IS NOT NULL AND {column} IN ({id_literals})"
        if id_literals
        else "false"
    )
    return in_ids | col(column).isNull() if None in ids else in_ids
