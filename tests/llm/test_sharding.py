"""Test that sharding is bijective, balanced, and deterministic given the input rows and seed."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map

from scorehall.llm.queries import document_shards
from scorehall.llm.sharding import ShardPermutation, shard_rows, write_shards
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_docs_table,
    has_python_step,
    write_table,
)


@pytest.mark.parametrize("n_rows", [1, 2, 5, 16, 17, 1025])
def test_permutation_is_invertible(spark, n_rows):
    permutation = ShardPermutation(n_rows, 7, seed=3)
    position = col("position")
    permuted_df = spark.range(n_rows).withColumn(
        "position", permutation.position(col("id"))
    )
    inverse = permutation.row_number_at(
        permutation.shard(position), permutation.slot(position)
    )
    row_numbers, positions, recovered = zip(
        *collect_sorted_rows(permuted_df.withColumn("back", inverse))
    )
    assert sorted(positions) == list(range(n_rows))
    assert recovered == row_numbers


def test_permutes_large_row_numbers_without_overflow(spark):
    permutation = ShardPermutation(10**13 + 1, 100_000)
    tail_df = spark.range(10**13 - 99, 10**13 + 1)
    permuted_df = tail_df.withColumn("position", permutation.position(col("id")))
    positions = [position for _, position in collect_sorted_rows(permuted_df)]
    assert len(set(positions)) == 100
    assert 0 <= min(positions) < 10**12 < 9 * 10**12 < max(positions) <= 10**13


def test_sharding_depends_on_seed_but_not_partitioning(spark):
    docs_df = spark.range(2000).selectExpr("id * id AS doc_id")
    baseline = collect_sorted_rows(shard_rows(docs_df, 40))
    assert collect_sorted_rows(shard_rows(docs_df.repartition(7), 40)) == baseline
    assert collect_sorted_rows(shard_rows(docs_df, 40, seed=1)) != baseline
    _, row_numbers, shards, slots = map(np.array, zip(*baseline))
    assert row_numbers.tolist() == list(range(2000))
    assert abs(np.corrcoef(row_numbers, slots)[0, 1]) < 0.1
    assert np.mean(shards[1:] == shards[:-1]) < 0.06


def test_edge_case_rows_are_assigned_slots_and_written_in_order(
    spark, tmp_path, capsys
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "long " * 400_000]
    docs_df = create_docs_df(spark, texts, [n % 7 or None for n in range(len(texts))])
    sharded_df = shard_rows(docs_df.withColumn("a.b", create_map("lang", "text")), 4)
    assert collect_sorted_rows(
        sharded_df, "doc_id", "text", "key_0"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "key_0")
    assert collect_sorted_rows(sharded_df, "slot", "shard") == [
        divmod(n, 4) for n in range(len(texts))
    ]
    assert not has_python_step(sharded_df, capsys)

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(7))


def test_empty_input_returns_no_rows(spark):
    assert shard_rows(create_docs_df(spark, []), 3).collect() == []


def test_query_reports_sizes_and_checksums_of_sharded_texts(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "documents", create_docs_table([None, "é", *["abc"] * 99])
    )
    rows = collect_sorted_rows(document_shards(spark, data_dir))
    assert [row[:3] for row in rows[:3]] == [
        (0, 16, 0),
        (1, 18, 235179326),
        (2, 19, 891568578),
    ]
    assert Counter(Counter(row[4] for row in rows).values()) == {3: 21, 2: 19}
