"""Modify rows in a directory or catalog table that other tools read without this library.

The table is externally owned, so its partitioning and its column names, order and types are
preserved, including those of unmapped columns. If the table is partitioned by exam (the default for
a new table), only the affected partitions are rewritten. Unpartitioned tables are fully rewritten.

Rows already `grouped` by exam, such as those read from exam partitions, are written without a
shuffle.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, to_json, when
from pyspark.sql.types import LongType, StructField, StructType, VariantType

from scorehall.operators.joins import join_null_safe
from scorehall.operators.scope import ExamIds, ExamScope, get_exam_scope
from scorehall.sources.dense import read_in_small_splits
from scorehall.sources.files import Folder, partition_name
from scorehall.sources.locations import CATALOG, Location, named
from scorehall.sources.swaps import WHOLE_FOLDER, SwappableFolder
from scorehall.sources.tables import Table

# Prefix added to unmapped columns to avoid collisions with internal column names.
UNMAPPED_PREFIX = "own_"

_FORMATS = ("parquet", "orc", "json")


class Destination:
    """An output table at a fixed location, stored with its consumers' column names.

    After an interrupted write, each exam is either fully updated or unchanged. Retrying the same
    call completes the write.
    """

    def __init__(self, spark: SparkSession, table: Table, location: Location):
        self.spark = spark
        self.table = table
        self.location = location
        self._in_catalog = location.format == CATALOG
        self._exam_column = location.name_of("exam_id")
        path, self._format = self._stored_as()
        if self._format not in _FORMATS:
            raise ValueError(f"{location.path} must be stored as one of {_FORMATS}")
        self._folder = SwappableFolder(spark, path)
        was_interrupted = self._folder.recover()
        self._by_exam = self._is_by_exam()
        if was_interrupted:
            self._tell_catalog()

    def read(self) -> DataFrame:
        """Read the current rows using the internal column names and types."""
        return self.table.conform(
            self._renamed(self._as_stored(needs_own_columns=False))
        )

    def read_whole(self) -> DataFrame:
        """Read all columns in their stored types, adding `UNMAPPED_PREFIX` to unmapped ones."""
        return self._renamed(self._as_stored())

    def highest_id(self, outside: ExamIds = ()) -> int:
        """Return the maximum id (at least 0), excluding the exams in `outside`."""
        df = ExamScope.of(outside).drop(self.read())
        return max(df.agg(F.max(self.table.id_column)).first()[0] or 0, 0)

    def replace_exams(
        self,
        df: DataFrame,
        exam_ids: ExamIds,
        join_keys: Sequence[str] = (),
        grouped: bool = False,
    ) -> None:
        """Overwrite the given exams with `df`.

        A new row inherits the unmapped columns of an existing row that matches it on `join_keys`.
        Rows without a match get nulls in those columns.
        """

        def replace(existing_df: DataFrame) -> DataFrame:
            new = self.table.conform(df)
            unmapped_columns = get_unmapped_columns(existing_df)
            if not (join_keys and unmapped_columns):
                return new
            values = struct(*map(named, unmapped_columns))
            inherited = existing_df.groupBy(*join_keys).agg(
                min_by(values, to_json(values)).alias("own")
            )
            return join_null_safe(new, inherited, join_keys, "left").select(
                *new.columns, "own.*"
            )

        # The join that looks up inherited columns does not preserve the grouping by exam.
        grouped = grouped and not (
            join_keys and get_unmapped_columns(self.read_whole())
        )
        self._rewrite(
            ExamScope.of(exam_ids), replace, reads_old=bool(join_keys), grouped=grouped
        )

    def replace_keys(
        self, df: DataFrame, keys_df: DataFrame, grouped: bool = False
    ) -> None:
        """Delete all rows matching `keys_df` and insert `df`, with nulls in unmapped columns."""

        def replace(existing_df: DataFrame) -> DataFrame:
            unmatched_df = join_null_safe(
                existing_df, keys_df, keys_df.columns, "left_anti"
            )
            return unmatched_df.union(
                self.table.conform(df).to(existing_df.schema.toNullable())
            )

        self._rewrite(get_exam_scope(keys_df), replace, grouped=grouped)

    def update(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Update rows matching `updates_df` on `keys` with its non-key columns. Never inserts."""
        columns = [column for column in updates_df.columns if column not in keys]

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            new = updates_df.select(*keys, struct(*columns).alias("new"))
            stored_type = StructType(
                [existing_df.schema[c] for c in columns]
            ).toNullable()
            new = new.to(
                StructType([*new.schema[: len(keys)], StructField("new", stored_type)])
            )
            is_updated = col("new").isNotNull()
            changes = {
                c: when(is_updated, col("new")[c]).otherwise(col(c)) for c in columns
            }
            return (
                join_null_safe(existing_df, new, keys, "left")
                .withColumns(changes)
                .drop("new")
            )

        self._rewrite(get_exam_scope(updates_df), apply_updates)

    def _rewrite(
        self,
        exams: ExamScope,
        transform: Callable[[DataFrame], DataFrame],
        reads_old: bool = True,
        grouped: bool = False,
    ) -> None:
        """Overwrite the given exams with the result of applying `transform` to their rows."""
        if exams.listed == frozenset():
            return
        partition_cols, partitions = [], [WHOLE_FOLDER]
        if self._by_exam:
            partition_cols = [self._exam_column]
            partitions = [
                partition_name(self._exam_column, exam_id) for exam_id in exams
            ]
        try:
            with self._folder.replacing(partitions) as path:
                stored_df = self._as_stored(
                    needs_own_columns=reads_old or not self._by_exam
                )
                existing_df = self._renamed(stored_df)
                df = transform(exams.keep(existing_df)).to(
                    existing_df.schema.toNullable()
                )
                if not self._by_exam:
                    df = df.union(exams.drop(existing_df))
                df = df.toDF(*stored_df.columns)
                if not grouped:
                    df = df.hint("rebalance", *map(named, partition_cols))
                df.write.save(
                    path,
                    self._format,
                    partitionBy=partition_cols,
                    ignoreNullFields=False,
                )
        finally:
            self._tell_catalog()

    def _tell_catalog(self) -> None:
        if self._in_catalog:
            command = (
                "REPAIR TABLE {} SYNC PARTITIONS"
                if self._by_exam
                else "REFRESH TABLE {}"
            )
            self.spark.sql(command.format("IDENTIFIER(?)"), [self.location.path])

    def _stored_as(self) -> tuple[str, str]:
        if not self._in_catalog:
            return self.location.path, self.location.format
        details_df = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [self.location.path]
        )
        details = {name: value for name, value, _ in details_df.collect()}
        if "Num Buckets" in details:
            raise ValueError(
                f"{self.location.path} is bucketed, which new files would not be"
            )
        return details.get("Location", ""), details.get("Provider", "").lower()

    def _as_stored(self, needs_own_columns: bool = True) -> DataFrame:
        """Read the table with its external column names. Inferring a JSON schema costs a scan."""
        uri = self._folder.uri
        scan = partial(
            read_in_small_splits, self.spark, Folder(self.spark, uri).size("")
        )
        if self._in_catalog:
            self.spark.catalog.refreshTable(self.location.path)
            return scan(lambda session: session.table(self.location.path))
        empty_df = self.location.renamed(self.table, self.table.empty(self.spark))
        if not self._folder.entries():
            return empty_df
        types = {}
        if self._format != "json" or needs_own_columns:
            inferred_schema = self.spark.read.load(
                uri, self._format, mergeSchema=True
            ).schema
            types = {field.name: field.dataType for field in inferred_schema}
        if self._format == "json":
            declared_types = {field.name: field.dataType for field in empty_df.schema}
            types = dict.fromkeys(types, VariantType()) | declared_types
        if self._by_exam:
            types[self._exam_column] = LongType()
        schema = StructType([StructField(*field) for field in types.items()])
        return scan(lambda session: session.read.load(uri, self._format, schema))

    def _renamed(self, df: DataFrame) -> DataFrame:
        self.location.require_columns(self.table, df.columns)
        internal_names = {
            self.location.name_of(column): column for column in self.table.columns
        }
        return df.toDF(
            *(internal_names.get(name, UNMAPPED_PREFIX + name) for name in df.columns)
        )

    def _is_by_exam(self) -> bool:
        if self._in_catalog:
            columns = self.spark.catalog.listColumns(self.location.path)
            partition_cols = {column.name for column in columns if column.isPartition}
        elif entries := self._folder.entries():
            partition_cols = {
                entry.partition("=")[0] for entry in entries if "=" in entry
            }
        else:
            return True
        if partition_cols - {self._exam_column}:
            raise ValueError(f"{self.location.path} may be partitioned by exam only")
        return bool(partition_cols)


def get_unmapped_columns(df: DataFrame) -> list[str]:
    """Return the unmapped column names in a result of `Destination.read_whole`."""
    return [column for column in df.columns if column.startswith(UNMAPPED_PREFIX)]
