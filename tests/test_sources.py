"""Test the Parquet, catalog and JDBC sources, and scratch storage for intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from scorehall.sources.readers import CatalogSource, JdbcSource, ParquetSource
from scorehall.sources.scratch import (
    iterate,
    job_scratch,
    materialize,
    get_checkpoint_dir,
)
from scorehall.sources.tables import ANSWER_LOG, EXAMS, RANKINGS
from tests.builders import create_df
from tests.comparison import collect_sorted_rows


class RecordingJdbcSource(JdbcSource):
    """Fake JDBC source that records read options and returns stub data. The URL is a dummy."""

    def __init__(self, spark, table, bounds, **settings):
        super().__init__(spark, "jdbc:example:results", **settings)
        self.table = table
        self.bounds = bounds
        self.reads = []

    def _load(self, **options):
        self.reads.append(options)
        if "query" in options:
            return self.spark.createDataFrame(
                [self.bounds], "lowest bigint, highest bigint"
            )
        return self.table.empty(self.spark)


def make_fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_parquet_source_reads_directory_partitioned_by_exam(spark, tmp_path):
    rankings = create_df(spark, RANKINGS, [(1, 10), (2, 20)])
    rankings.write.parquet(
        str(tmp_path / "stored_rankings.parquet"), partitionBy="exam_id"
    )
    exam_rankings = ParquetSource(spark, tmp_path).read(RANKINGS, [2])
    assert exam_rankings.dtypes == list(RANKINGS.types.items())
    assert collect_sorted_rows(exam_rankings, "exam_id", "user_id") == [(2, 20)]


def test_partitioned_parquet_stream_preserves_exam_ids(spark, tmp_path):
    rankings = create_df(spark, RANKINGS, [(1, 10), (2, 20)])
    rankings.write.parquet(
        str(tmp_path / "stored_rankings.parquet"), partitionBy="exam_id"
    )
    streamed_rows = []
    writer = (
        ParquetSource(spark, tmp_path)
        .stream(RANKINGS)
        .writeStream.trigger(availableNow=True)
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(batch_df.collect())
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted((row.exam_id, row.user_id) for row in streamed_rows) == [
        (1, 10),
        (2, 20),
    ]


def test_catalog_tables_are_conformed_to_declared_schema(spark):
    raw_exams = spark.sql("SELECT 'tka' AS exam_type, 3 AS exam_id, 'ignored' AS note")
    raw_exams.createOrReplaceGlobalTempView("exams")
    exams = CatalogSource(spark, "global_temp").read(EXAMS)
    assert (exams.dtypes, collect_sorted_rows(exams)) == (
        list(EXAMS.types.items()),
        [(3, "tka")],
    )


def test_large_jdbc_table_read_is_partitioned_by_id_range(spark):
    settings = {"relations": {"answer_log": "answers_view"}, "connections": 4}
    source = RecordingJdbcSource(spark, ANSWER_LOG, (5, 900), **settings)
    source.read(ANSWER_LOG)
    assert source.reads[-1] == {
        "dbtable": "answers_view",
        "partitionColumn": "answer_id",
        "lowerBound": 5,
        "upperBound": 900,
        "numPartitions": 4,
    }


@pytest.mark.parametrize("table", [EXAMS, RANKINGS])
def test_small_or_empty_jdbc_table_read_is_unpartitioned(spark, table):
    source = RecordingJdbcSource(spark, table, (None, None))
    source.read(table)
    assert source.reads[-1] == {"dbtable": table.name}


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:/work"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_job_scratch_cleans_up_only_its_own_files(spark):
    preexisting = materialize(spark.range(3))
    with job_scratch(spark):
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists()
        assert scratch_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert not scratch_file.exists()
    assert preexisting.count() == 3


def test_iterate_retains_only_final_state(spark):
    state_files = []

    def count_down(df):
        state_files.append(Path(urlparse(df.inputFiles()[0]).path))
        return df.selectExpr("id - 1 AS id") if df.first().id else None

    assert collect_sorted_rows(iterate(spark.range(3, 4), count_down)) == [(0,)]
    assert [file.exists() for file in state_files] == [False, False, False, True]
