"""Helpers for reading a query's input tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from scorehall.sources.readers import ParquetSource, Source
from scorehall.sources.scratch import create_scratch_folder
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import Table

# A path to a folder of Parquet tables, or any Source, such as a store with the latest results.
SourceLike = str | Source


def open_source(spark: SparkSession, data: SourceLike) -> Source:
    """Return `data` as a Source, wrapping a path in a ParquetSource."""
    return data if isinstance(data, Source) else ParquetSource(spark, data)


def read_table(spark: SparkSession, data: SourceLike, table: Table) -> DataFrame:
    """Read a single table from the source."""
    return open_source(spark, data).read(table)


def read_tables(
    spark: SparkSession, data: SourceLike, *tables: Table
) -> list[DataFrame]:
    """Read multiple tables from the source, in the order given."""
    return [read_table(spark, data, table) for table in tables]


def scratch_store(
    spark: SparkSession, data: SourceLike, start_empty: Collection[Table] = ()
) -> ResultStore:
    """Create a temporary ResultStore over the source, scoped to the Spark application."""
    return ResultStore(
        create_scratch_folder(spark, "store"), open_source(spark, data), start_empty
    )
