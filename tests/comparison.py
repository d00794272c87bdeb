"""Helpers for comparing Spark results with DuckDB queries and expected rows."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def open_tables(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `df` has the same schema and rows as the result of a DuckDB query.

    Row order is ignored, and floating-point columns are compared with a tolerance.
    """
    with open_tables(data_dir) as connection:
        expected = _sort_table(connection, connection.sql(sql).to_arrow_table())
        actual = _sort_table(connection, df.toArrow())
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field in expected.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null() == expected_col.is_null(), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif actual_col != expected_col:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted ascending with nulls first, selecting `columns` if given."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _sort_table(connection: duckdb.DuckDBPyConnection, table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order_by = ", ".join(f'"{field.name}"' for field in fields_floats_last)
    return connection.from_arrow(table).order(order_by).to_arrow_table()
