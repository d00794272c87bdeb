"""Read-only sources of the service's tables: Parquet files, a Spark catalog or a database."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from scorehall.operators.scope import ExamIds, ExamScope
from scorehall.sources.dense import read_in_small_splits
from scorehall.sources.files import Folder
from scorehall.sources.scratch import materialize
from scorehall.sources.tables import Table


class Source(ABC):
    """Base class for data sources. Tables are always read with their declared schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def read(self, table: Table, exam_ids: ExamIds | None = None) -> DataFrame:
        """Read a table, optionally filtered by exam. The filter is pushed down to the scan."""
        exams = None if exam_ids is None else ExamScope.of(exam_ids)
        df = self._open(table, exams).selectExpr(*table.columns)
        return df if exams is None else exams.keep(df)

    def stream(self, table: Table) -> DataFrame:
        """Stream a table's existing rows, followed by new rows as they arrive."""
        raise NotImplementedError(f"{type(self).__name__} can't stream {table.name}")

    @abstractmethod
    def _open(self, table: Table, exams: ExamScope | None) -> DataFrame:
        """Load the table. Implementations may skip rows outside the given exams."""


class ExamFilteredSource(Source):
    """A source filtered to selected exams. Tables without an `exam_id` are read in full."""

    def __init__(self, source: Source, exam_ids: ExamIds):
        super().__init__(source.spark)
        self.source = source
        self.exams = ExamScope.of(exam_ids)

    def stream(self, table: Table) -> DataFrame:
        """Stream the rows of the selected exams."""
        return self.exams.keep(self.source.stream(table))

    def _open(self, table: Table, exams: ExamScope | None) -> DataFrame:
        return self.source.read(table, self.exams if "exam_id" in table.types else None)


class ParquetSource(Source):
    """A directory with one Parquet file or subdirectory per table, named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, path: str, max_batch_bytes: int = 8 << 30):
        super().__init__(spark)
        self.path = str(path).rstrip("/")
        self.max_batch_bytes = max_batch_bytes

    def stream(self, table: Table) -> DataFrame:
        """Stream a table's files in micro-batches of up to `max_batch_bytes`."""
        name = f"{table.name}.parquet"
        folder = Folder(self.spark, self.path)
        # A file stream doesn't accept a single file path, but it does accept a glob matching one.
        pattern = f"{{{name}}}" if folder.has_file(name) else name

        def read(session: SparkSession) -> DataFrame:
            reader = session.readStream.option(
                "maxBytesPerTrigger", self.max_batch_bytes
            )
            return reader.schema(table.schema).parquet(folder.child(pattern))

        return read_in_small_splits(self.spark, folder.size(name), read)

    def _open(self, table: Table, exams: ExamScope | None) -> DataFrame:
        name = f"{table.name}.parquet"
        folder = Folder(self.spark, self.path)

        def read(session: SparkSession) -> DataFrame:
            return session.read.schema(table.schema).parquet(folder.child(name))

        return read_in_small_splits(self.spark, folder.size(name), read)


class CatalogSource(Source):
    """Tables or views in one database of the session's catalog."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database

    def _open(self, table: Table, exams: ExamScope | None) -> DataFrame:
        return table.conform(self.spark.table(f"{self.database}.{table.name}"))


class JdbcSource(Source):
    """Tables in a relational database. Large tables are read over parallel connections.

    A job may scan a table more than once, so read from a snapshot or avoid concurrent writes.

    Args:
        spark: The Spark session. The JDBC driver jar must be on its classpath.
        url: The JDBC URL.
        options: Additional Spark JDBC options, such as `user` and `password`.
        relations: Overrides for tables whose name or columns differ in the database. Each is a
            table, a view or an aliased subquery that renames the columns.
        connections: The number of parallel connections per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        relations: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        super().__init__(spark)
        self.options = {"url": url, "fetchsize": "10000", **(options or {})}
        self.relations = dict(relations or {})
        self.connections = connections

    def _open(self, table: Table, exams: ExamScope | None) -> DataFrame:
        relation = self.relations.get(table.name, table.name)
        if "user_id" not in table.types:
            # Spark has no size estimate for a JDBC table, and needs one to choose a broadcast join.
            return materialize(table.conform(self._load(dbtable=relation)))
        partition_options = self._id_ranges(relation, table.id_column or "user_id")
        return table.conform(self._load(dbtable=relation, **partition_options))

    def _id_ranges(self, relation: str, column: str) -> dict[str, str | int]:
        """Return the JDBC options that range-partition a read on an id column."""
        bounds_query = (
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {relation}"
        )
        lower_bound, upper_bound = self._load(query=bounds_query).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": int(lower_bound),
            "upperBound": int(upper_bound),
            "numPartitions": self.connections,
        }

    def _load(self, **options: str | int) -> DataFrame:
        return (
            self.spark.read.format("jdbc").options(**{**self.options, **options}).load()
        )
