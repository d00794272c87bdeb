"""DataFrame helpers shared by the corpus operators. They use only built-in Spark functions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from scorehall.sources.scratch import materialize

# Broadcast threshold for lookup tables with a few numeric columns: tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name += "_"
    return name


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing columns of the same name."""
    name = unique_column_name(rows, "result")
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def broadcast_if_small(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it is small; otherwise return it as is."""
    return broadcast(lookup) if n_rows <= MAX_BROADCAST_ROWS else lookup


def content_hash(rows: DataFrame) -> Column:
    """Hash all columns to get a deterministic tiebreaker that is independent of partitioning."""
    hash_inputs = []
    for name, dtype in rows.dtypes:
        column = col(f"`{name.replace('`', '``')}`")
        hash_inputs += [
            column.isNull(),
            column.cast("string") if "map<" in dtype else column,
        ]
    return xxhash64(*hash_inputs)


def deduplicate_by_id(rows: DataFrame, id_column: str, priority: Column) -> DataFrame:
    """Keep the row with the highest `priority` for each id, and all rows with a null id.

    Ids are usually unique, in which case only the id column is shuffled, for the uniqueness check.
    """
    non_null_rows = rows.filter(col(id_column).isNotNull())
    if non_null_rows.groupBy(id_column).count().filter("count > 1").count() == 0:
        return rows
    best_row = max_by(F.struct("*"), F.struct(priority, content_hash(rows))).alias(
        "row"
    )
    deduplicated = non_null_rows.groupBy(id_column).agg(best_row).select("row.*")
    return deduplicated.union(rows.filter(col(id_column).isNull()))


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column], name: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row number as column `name`; return the result and its row count.

    Rows are range-partitioned, sorted by `order_by` and materialized, so executor loss cannot change
    the numbering. Each partition is numbered from its own offset, so no task sees all rows. Rows
    that tie on `order_by` can also span partitions, and are numbered in arbitrary order.
    """
    keys = {
        unique_column_name(rows, f"key_{index}"): key
        for index, key in enumerate(order_by)
    }
    partition_column = unique_column_name(rows, f"{name}_part")
    keyed = rows.withColumns(keys).withColumn(partition_column, spark_partition_id())
    ordered = (
        keyed.repartitionByRange(*keys, partition_column)
        .sortWithinPartitions(*keys)
        .drop(*keys)
    )
    id_columns = {
        partition_column: spark_partition_id(),
        name: monotonically_increasing_id(),
    }
    materialized = materialize(ordered.withColumns(id_columns))

    partition_stats = sorted(
        materialized.groupBy(partition_column).agg(F.min(name), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total = 0
    for index, min_id, n_rows in partition_stats:
        offsets[index] = total - min_id
        total += n_rows
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_column)
    return (
        materialized.withColumn(name, col(name) + offset).drop(partition_column),
        total,
    )
