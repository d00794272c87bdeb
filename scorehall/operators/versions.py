"""Deduplicate sheets and answers to their latest versions, and assign ids to new versions.

The latest version has the highest id, regardless of timestamp or content, and null is a regular key
value. Deduplication always reduces on the map side, so a key with millions of versions shuffles
only one row per task. Rows to be written to a partitioned table are range-partitioned first, so one
shuffle serves both the deduplication and the write. Large answer logs are range-partitioned too, so
that the partition count scales with the row count, regardless of the session's shuffle partitions.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    from_json,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    try_element_at,
)

from scorehall import keys
from scorehall.functions.marking import verdict
from scorehall.operators.joins import join_null_safe
from scorehall.sources.scratch import materialize

# Number of low bits in `monotonically_increasing_id` that hold the row index within a partition.
PARTITION_BITS = 33
# Ids that differ only in this many low bits fall into the same one of 256 buckets.
_STRETCH_BITS = 56

# Target rows per range partition. Each amounts to about 100 MB per task.
SHEETS_PER_RANGE = 50_000
ANSWERS_PER_RANGE = 1_000_000
# One task can sort this many partitions of answers, so smaller logs aren't worth repartitioning.
_FEW_RANGES = 2


class RangePartitions(NamedTuple):
    """Range-partitioned rows and their partition count. All versions of a key are co-located."""

    rows: DataFrame
    n_partitions: int


def range_partition_sheets(
    submissions: DataFrame, column: str = "exam_id"
) -> RangePartitions:
    """Range-partition sheets by `column` for `latest_submissions`. May drop superseded versions."""
    return _range_partition(
        submissions, column, keys.SHEET_KEY, "submission_id", SHEETS_PER_RANGE
    )


def range_partition_answers(answer_log: DataFrame) -> RangePartitions:
    """Range-partition answers by exam for `latest_answers`. May drop superseded versions."""
    return _range_partition(
        answer_log, "exam_id", keys.ANSWER_KEY_COLUMNS, "answer_id", ANSWERS_PER_RANGE
    )


def keep_latest(rows: DataFrame, key: Sequence[str], *version: str) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `version` columns."""
    window = Window.partitionBy(*key).orderBy(*map(desc, version))
    ranked = rows.withColumn("recency", row_number().over(window))
    return ranked.filter(col("recency") == 1).drop("recency")


def latest_submissions(
    submissions: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest sheet per candidate, exam and subject, even if it is malformed.

    `partition_columns` are columns the input is partitioned by. They must be determined by that key.
    """
    return keep_latest(
        submissions, [*keys.SHEET_KEY, *partition_columns], "submission_id"
    )


def get_sorted_latest_submissions(submissions: DataFrame) -> DataFrame:
    """Return the latest sheets in size-bounded partitions, sorted by exam, user and submission id.

    One shuffle serves both the deduplication and the sort. A second is only needed if an (exam,
    user) pair exceeds the target partition size. Boundaries may then fall between any two sheets.
    """
    sitting_key = ["exam_id", "user_id"]
    n_partitions, max_sitting_rows = _compute_partition_stats(
        submissions, sitting_key, SHEETS_PER_RANGE
    )
    if max_sitting_rows > SHEETS_PER_RANGE:
        latest = latest_submissions(range_partition_sheets(submissions).rows)
        latest = latest.repartitionByRange(n_partitions, *sitting_key, "submission_id")
    else:
        latest = latest_submissions(
            submissions.repartitionByRange(n_partitions, *sitting_key)
        )
    return latest.sortWithinPartitions(*sitting_key, "submission_id")


def latest_answers(answer_log: DataFrame | RangePartitions) -> DataFrame:
    """Return the latest version of each candidate's answer to each question.

    A plain DataFrame is counted first, and range-partitioned if it is large. This bounds the sort
    size per task, regardless of the size of the log or of the row groups in its files.
    """
    if isinstance(answer_log, RangePartitions):
        answer_log = answer_log.rows
    elif answer_log.count() > _FEW_RANGES * ANSWERS_PER_RANGE:
        answer_log = range_partition_answers(answer_log).rows
    return keep_latest(answer_log, keys.ANSWER_KEY_COLUMNS, "answer_id")


def get_latest_answer_attributes(
    answer_log: DataFrame, **attributes: Column
) -> DataFrame:
    """Return the key and the given attributes of each latest answer.

    For numeric or boolean attributes this is cheaper than `latest_answers`: no strings are
    shuffled and nothing is sorted.
    """
    latest = (max_by(name, "answer_id").alias(name) for name in attributes)
    return (
        answer_log.withColumns(attributes).groupBy(keys.ANSWER_KEY_COLUMNS).agg(*latest)
    )


def get_latest_verdicts(answer_log: DataFrame) -> DataFrame:
    """Return each latest answer's key and `verdict`: correct, wrong, or null if not attempted."""
    return get_latest_answer_attributes(answer_log, verdict=verdict())


def filter_known_questions(answer_log: DataFrame, questions: DataFrame) -> DataFrame:
    """Return all answer versions that have a user id and match an existing question."""
    return answer_log.dropna(subset="user_id").join(
        questions, keys.QUESTION_KEY, "left_semi"
    )


def with_new_ids(
    rows: DataFrame,
    name: str,
    last_id: int,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    n_partitions: int | None = None,
) -> DataFrame:
    """Assign unique ids greater than `last_id` that increase with `order_by` within each key.

    `key` and `order_by` together must be unique, so that a retried task assigns the same ids. Rows
    already hash-partitioned by key, or range-partitioned into `n_partitions`, aren't reshuffled.

    Ids are interleaved across partitions. Spark's own spacing of 2^33 per partition would exhaust a
    table's ids within a few thousand runs on a large cluster.
    """
    if n_partitions is None:
        n_partitions = _get_shuffle_partitions(rows.sparkSession)
        rows = rows.repartition(n_partitions, *key)
    sorted_rows = rows.sortWithinPartitions(*key, *order_by)
    return sorted_rows.withColumn(name, _new_id(n_partitions, last_id))


def with_ids_in_scan_order(rows: DataFrame, name: str, last_id: int) -> DataFrame:
    """Assign unique ids greater than `last_id` that increase in each task's scan order.

    The rows must be read from files without a shuffle, so that the order is deterministic.
    """
    return rows.withColumn(name, _new_id(rows.rdd.getNumPartitions(), last_id))


def rebase_ids(
    rows: DataFrame, name: str, last_id: int, bucket_bits: int = _STRETCH_BITS
) -> DataFrame:
    """Shift the unique ids in column `name` to start at `last_id + 1`, preserving their order.

    The mapping is deterministic and doesn't shuffle the rows. Gaps between id buckets are closed,
    such as the one between source ids and store ids. One row per bucket is collected.
    """
    bucket = shiftright(name, bucket_bits)
    bucket_bounds = sorted(rows.groupBy(bucket).agg(F.min(name), F.max(name)).collect())
    offsets = {}
    for bucket_id, min_id, max_id in bucket_bounds:
        offsets[bucket_id] = {"lowest": min_id, "first": last_id + 1}
        last_id += max_id - min_id + 1
    if last_id >= 2**63:
        raise OverflowError(f"there are too few unused values of {name} left")
    lookup = from_json(
        lit(json.dumps(offsets)), "map<string, struct<lowest: long, first: long>>"
    )
    offset = try_element_at(
        lookup.cast("map<long, struct<lowest: long, first: long>>"), bucket
    )
    return rows.withColumn(name, col(name) - offset["lowest"] + offset["first"])


def _range_partition(
    rows: DataFrame, column: str, key: Sequence[str], version: str, target_size: int
) -> RangePartitions:
    """Range-partition to about `target_size` rows each, or down to 1/50 of that to use all cores.

    A sheet's rows stay in one partition. If any sheet exceeds `target_size`, however, hot keys are
    deduplicated first, and partition boundaries may fall between any two keys.
    """
    n_partitions, max_sheet_rows = _compute_partition_stats(
        rows, keys.SHEET_KEY, target_size
    )
    partition_key = keys.SHEET_KEY
    if max_sheet_rows > target_size:
        rows = _deduplicate_hot_keys(rows, key, version, target_size)
        partition_key = key
    range_columns = dict.fromkeys([column, *partition_key])
    return RangePartitions(
        rows.repartitionByRange(n_partitions, *range_columns), n_partitions
    )


def _deduplicate_hot_keys(
    rows: DataFrame, key: Sequence[str], version: str, target_size: int
) -> DataFrame:
    """Drop the superseded versions of any key with more than `target_size` rows.

    There are fewer hot keys, and fewer oversized sheets, than there are partitions. Both are
    therefore broadcast, and the rows are neither shuffled nor sorted.
    """

    def find_hot_keys(df: DataFrame, group_key: Sequence[str]) -> DataFrame:
        sizes = df.groupBy(*group_key).agg(
            count("*").alias("n"), F.max(version).alias("newest")
        )
        return broadcast(materialize(sizes.filter(col("n") > target_size)))

    skewed_rows = join_null_safe(
        rows, find_hot_keys(rows, keys.SHEET_KEY), keys.SHEET_KEY, "left_semi"
    )
    return join_null_safe(
        rows, find_hot_keys(skewed_rows, key), key, "left_anti", f"{version} < newest"
    )


def _compute_partition_stats(
    rows: DataFrame, group_key: Sequence[str], target_size: int
) -> tuple[int, int]:
    """Return the number of partitions to use and the row count of the largest group."""
    sizes = rows.groupBy(*group_key).count().agg(F.sum("count"), F.max("count")).first()
    n_rows, max_group_rows = (size or 0 for size in sizes)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        max(n_rows // target_size + 1, min(n_cores, 50 * n_rows // target_size)),
        max_group_rows,
    )


def _new_id(n_partitions: int, last_id: int) -> Column:
    row_index = monotonically_increasing_id().bitwiseAND(2**PARTITION_BITS - 1)
    return row_index * n_partitions + spark_partition_id() + (last_id + 1)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
