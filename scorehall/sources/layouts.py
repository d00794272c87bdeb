"""Partition tables so that a few exams or candidates can be read without a full scan.

Tables that are overwritten per exam are partitioned by exam bucket. Tables used for candidate
lookups are partitioned by ranges of user buckets, and each row stores its bucket. Readers prune
partitions to the requested buckets, and Parquet skips the row groups of all other buckets. The
bucket count is fixed, so this works the same way for any number of users.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, pmod

from scorehall.operators.scope import ExamScope
from scorehall.sources import dense
from scorehall.sources.files import partition_name
from scorehall.sources.tables import Table

# Exam ids increase over time, so this many consecutive exams each get a separate partition.
EXAM_BUCKETS = 128
# A thousand users cover 6% of the buckets. A prime count also avoids skew from evenly spaced ids.
USER_BUCKETS = 16_381

# The partition count scales with the row count, so a small write stays in one partition.
_ROWS_PER_USER_FOLDER = 10_000
_MAX_USER_FOLDERS = 256
# 1 MB row groups, so a single-candidate lookup reads about that much.
_SMALL_ROW_GROUPS = {"parquet.block.size": 1 << 20}


def user_bucket() -> Column:
    """Return the bucket for each row's `user_id`. Null ids map to bucket 0."""
    return pmod(coalesce("user_id", lit(0)), lit(USER_BUCKETS)).cast("int")


def write_rows(table: Table, rows: DataFrame, path: str, grouped: bool = False) -> None:
    """Write rows to a new directory with the table's partitioning. Large exams span many tasks.

    The shuffle is skipped if rows are already `grouped`, so each task writes to few partitions.
    """
    rows = table.conform(rows)
    partition_cols = []
    sort_cols = table.sorted_by
    if table.by_exam:
        rows = rows.withColumn("exam_bucket", pmod("exam_id", lit(EXAM_BUCKETS)))
        partition_cols = ["exam_bucket"]
    elif table.by_user:
        rows = _with_user_partition_columns(rows)
        partition_cols = ["user_buckets"]
        sort_cols = ["user_bucket", "user_id"]
    if not grouped:
        rows = rows.hint("rebalance", *partition_cols)
    if sort_cols:
        rows = rows.sortWithinPartitions(*partition_cols, "exam_id", *sort_cols)
    options = dense.write_options() | (_SMALL_ROW_GROUPS if table.by_user else {})
    rows.write.options(**options).parquet(path, partitionBy=partition_cols)


def select_partition_folders(
    table: Table,
    folders: list[str],
    exams: ExamScope | None,
    user_buckets: Sequence[int] | None,
) -> list[str]:
    """Prune partition directories by exams or sorted user buckets. None means no filter."""
    if table.by_user and user_buckets is not None:
        return [
            folder for folder in folders if _contains_any_bucket(folder, user_buckets)
        ]
    if table.by_exam and exams is not None and exams.listed is not None:
        buckets = (exam_id and exam_id % EXAM_BUCKETS for exam_id in exams.listed)
        partitions = {partition_name("exam_bucket", bucket) for bucket in buckets}
        return [folder for folder in folders if folder.rpartition("/")[2] in partitions]
    return folders


def _with_user_partition_columns(rows: DataFrame) -> DataFrame:
    n_partitions = min(rows.count() // _ROWS_PER_USER_FOLDER + 1, _MAX_USER_FOLDERS)
    range_size = -(-USER_BUCKETS // n_partitions)
    first_bucket = user_bucket() - user_bucket() % range_size
    bucket_range = concat_ws("_to_", first_bucket, first_bucket + (range_size - 1))
    return rows.withColumns(
        {"user_bucket": user_bucket(), "user_buckets": bucket_range}
    )


def _contains_any_bucket(folder: str, user_buckets: Sequence[int]) -> bool:
    first_bucket, last_bucket = map(int, folder.rpartition("=")[2].split("_to_"))
    return bisect_left(user_buckets, first_bucket) < bisect_left(
        user_buckets, last_bucket + 1
    )
