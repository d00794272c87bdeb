"""Shared streaming helpers that apply each micro-batch to the store exactly once.

Streams use no watermark because late rows are never dropped: the highest id wins regardless of
arrival order. Spark's state store holds only hourly counters. Answer sheets, answers and requests
are persisted in tables.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if
from pyspark.sql.streaming import StreamingQuery

from scorehall.operators.joins import join_null_safe
from scorehall.sources.layouts import user_bucket
from scorehall.sources.scratch import materialize
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import Table


def state_table(
    name: str,
    types: Mapping[str, str],
    key: Sequence[str],
    id_column: str | None = None,
) -> Table:
    """Define a stream's state table, bucketed by user for efficient per-candidate lookups."""
    return Table(name, types, id_column, key, by_user=True)


def start_stream(
    store: ResultStore,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Run `apply_batch` on the new and updated rows of each micro-batch, in one transaction.

    The batch id is committed with the changes, so a batch that Spark replays after a restart is
    detected and skipped. The checkpoint is kept in the store under `name`. Losing it resets the
    batch ids, so the stream fails rather than skip new rows or double-count old ones.

    With a trigger `interval` such as "30 seconds" the stream runs until it is stopped. Without one
    it processes all available data and terminates.
    """
    checkpoint = f"streams/{name}"

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(store.root.read_text(f"{checkpoint}/metadata"))["id"]
        last_commit = store.progress.get(name, {"query_id": query_id, "batch_id": -1})
        if last_commit["query_id"] != query_id:
            raise RuntimeError(
                f"{checkpoint} was replaced; restore it or start a new store"
            )
        if batch_id <= last_commit["batch_id"]:
            # Spark still has to compute a replayed batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction():
            apply_batch(batch_df)
            store.progress[name] = {"query_id": query_id, "batch_id": batch_id}

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(apply_once)
        .option("checkpointLocation", store.root.child(checkpoint))
        .trigger(**trigger)
        .start()
    )


def lookup_state(store: ResultStore, table: Table, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a `state_table` that match a row of `keys_df` on all of its columns.

    The scan is pruned to the user buckets and exam id range of `keys_df`, so the cost scales with
    the batch size rather than the size of the affected exams.
    """
    if not store.paths(table):
        return table.empty(store.spark)
    exam = col("exam_id")
    agg_exprs = (
        collect_set(user_bucket()),
        F.min(exam),
        F.max(exam),
        count_if(exam.isNull()) > 0,
    )
    buckets, min_exam_id, max_exam_id, has_null_exam = keys_df.agg(*agg_exprs).first()
    in_range = exam.between(min_exam_id, max_exam_id) | (exam.isNull() & has_null_exam)
    stored_df = store.read_user_buckets(table, buckets).filter(in_range)
    return join_null_safe(stored_df, keys_df, keys_df.columns, "left_semi")


def filter_newer_than_stored(
    store: ResultStore, table: Table, incoming_df: DataFrame, *compare_columns: str
) -> DataFrame:
    """Return the incoming rows that have a new key or a higher id than the stored row.

    `incoming_df` must be materialized and have one row per key. The stored row's `compare_columns`
    are added as `previous_<column>`.
    """
    stored_df = lookup_state(store, table, incoming_df.select(*table.key))
    aliases = (col(column).alias(f"previous_{column}") for column in compare_columns)
    previous_df = stored_df.select(
        *table.key, col(table.id_column).alias("previous_id"), *aliases
    )
    is_newer = col("previous_id").isNull() | (col(table.id_column) > col("previous_id"))
    newer_df = join_null_safe(incoming_df, previous_df, table.key, "left").filter(
        is_newer
    )
    # Don't materialize the first batch: it is usually by far the largest, and there is no stored
    # state to compare it with.
    return materialize(newer_df) if store.paths(table) else newer_df
