"""Storage locations and column mappings for tables owned by external systems."""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from scorehall.sources.tables import SOURCE_TABLES, Table

CATALOG = "catalog"


@dataclass(frozen=True)
class Location:
    """The storage location and column mapping of an external table.

    Attributes:
        path: A file or directory path, or a table name if the format is "catalog".
        format: "catalog", "csv", "parquet" or another Spark file format.
        columns: A mapping from internal to external column names, where they differ.
    """

    path: str
    format: str = "parquet"
    columns: Mapping[str, str] = field(default_factory=dict)

    def name_of(self, column: str) -> str:
        """Return the external name of an internal column."""
        return self.columns.get(column, column)

    def require_columns(self, table: Table, actual_columns: Collection[str]) -> None:
        """Raise if the mapping has unknown columns, or a required one is missing or duplicated."""
        if unknown := set(self.columns) - set(table.columns):
            raise ValueError(f"{table.name} has no columns {sorted(unknown)} to map")
        expected_columns = map(self.name_of, table.columns)
        if invalid := [
            name for name in expected_columns if list(actual_columns).count(name) != 1
        ]:
            raise ValueError(
                f"{self.path} lacks or repeats the columns {invalid} of {table.name}"
            )

    def renamed(self, table: Table, df: DataFrame) -> DataFrame:
        """Conform `df` to the table's schema and apply the external column names."""
        return table.conform(df).toDF(*map(self.name_of, table.columns))


def read_locations(file: Path) -> dict[Table, Location]:
    """Read a JSON file that maps table names to `Location` fields."""
    tables = {table.name: table for table in SOURCE_TABLES}
    config = json.loads(file.read_text(encoding="utf-8"))
    if unknown := set(config) - set(tables):
        raise ValueError(f"{file} names unknown tables {sorted(unknown)}")
    return {tables[name]: Location(**fields) for name, fields in config.items()}


def named(name: str) -> Column:
    """Return a column reference, quoting the name to allow dots and other special characters."""
    return col(f"`{name.replace('`', '``')}`")
