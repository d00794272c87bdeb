"""Test the DataFrame helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, input_file_name

from scorehall.llm.batches import map_groups
from scorehall.llm.frames import add_row_numbers, deduplicate_by_id
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import create_docs_df


def test_row_numbers_follow_sort_order_and_hot_key_spans_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = spark.range(0, 30_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key"
    )
    numbered_df, n_rows = add_row_numbers(df, [col("key")], "number")
    actual = (
        numbered_df.withColumn("file", input_file_name())
        .toPandas()
        .sort_values("number")
    )
    assert actual.number.tolist() == list(range(n_rows)) == list(range(30_000))
    assert actual.key.is_monotonic_increasing
    assert actual.file.value_counts(normalize=True).max() < 0.15


def test_deduplicates_by_id_and_keeps_all_null_ids(spark):
    docs_df = create_docs_df(
        spark, ["a", "b", None, "c", "c", "d", "d"], [1, 1, 1, 2, 2, None, None]
    )
    deduplicated_df = deduplicate_by_id(docs_df, "doc_id", col("text"))
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "d"),
        (None, "d"),
        (1, "b"),
        (2, "c"),
    ]


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})

    def count_by_key(batch):
        yield pa.record_batch(
            list(np.unique(batch["key"], return_counts=True)), ["key", "n"]
        )

    df = spark.range(100).selectExpr("CAST(sqrt(id) AS bigint) AS key")
    counts_df = map_groups(df, "key", count_by_key, "key bigint, n bigint")
    assert collect_sorted_rows(counts_df) == [(key, 2 * key + 1) for key in range(10)]
