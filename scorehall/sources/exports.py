"""Read a table exported by another system, resolving columns by name and preserving all values.

Each file of a CSV export has a header. Fields may be enclosed in double quotes, inside which quotes
are escaped by doubling and line breaks are literal. An unquoted empty field is null and a quoted
one is an empty string. Timestamps are ISO 8601, in UTC unless they include an offset.
"""

import csv
import operator
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    format_string,
    from_csv,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType

from scorehall.sources.csv_records import split_records
from scorehall.sources.locations import CATALOG, Location, named
from scorehall.sources.tables import Table

CORRUPT_RECORD = "unfit_record"

# Formats in which each file stores its own schema.
_SELF_DESCRIBING_FORMATS = ("parquet", "orc")


def read_export(
    spark: SparkSession,
    location: Location,
    table: Table,
    line_sep: str = "\n",
    every_file: bool = False,
) -> DataFrame:
    """Read records with their source `file`, reporting schema mismatches in `CORRUPT_RECORD`.

    Unmapped columns are dropped. A mapped column missing from any file raises a ValueError.

    If a CSV file has malformed quoting, for example after a truncated record, its record boundaries
    are ambiguous. The whole file is then reported as one corrupt record, to be fixed and reloaded.
    If `every_file` is set, a malformed or empty CSV file raises a ValueError instead.
    """
    if location.format == "csv":
        return _read_csv(spark, location, table, line_sep, every_file)
    if location.format == CATALOG:
        df = spark.table(location.path)
        file = lit(location.path)
    else:
        df = spark.read.load(location.path, location.format, mergeSchema=True)
        file = col("_metadata.file_path")
    location.require_columns(table, df.columns)
    if location.format in _SELF_DESCRIBING_FORMATS:
        _require_columns_in_every_file(df, location, table)

    source_types = dict(df.dtypes)
    values = []
    errors = []
    for column, dtype in table.types.items():
        name = location.name_of(column)
        value = _cast_lossless(named(name), source_types[name], dtype)
        values.append(value.alias(column))
        errors.append(
            lit(source_types[name] != dtype) & named(name).isNotNull() & value.isNull()
        )
    corrupt = when(reduce(operator.or_, errors), to_json(struct("*"))).alias(
        CORRUPT_RECORD
    )
    return df.select(*values, corrupt, file.alias("file"))


def _cast_lossless(value: Column, source_type: str, target_type: str) -> Column:
    """Cast `value` to `target_type`, returning null if the cast would change it."""
    if (source_type, target_type) == ("timestamp_ntz", "timestamp"):
        return concat(value.cast("string"), lit("Z")).try_cast(target_type)
    cast = value.try_cast(target_type)
    may_truncate = target_type in ("int", "bigint") and source_type not in (
        "string",
        target_type,
    )
    return when(cast.try_cast(source_type) == value, cast) if may_truncate else cast


def _require_columns_in_every_file(
    df: DataFrame, location: Location, table: Table
) -> None:
    """Raise if a non-empty file lacks a mapped column, which Spark would read as nulls.

    Columns that are entirely null in a file are read again with a default value. Spark applies the
    default only where a file lacks the column, so no file has to be opened outside the cluster.
    """
    all_null_df = _find_all_null_columns(
        df, [location.name_of(column) for column in table.columns]
    )
    if not (
        columns := [name for (name,) in all_null_df.select("name").distinct().collect()]
    ):
        return
    schema = StructType([_with_default(df.schema[name]) for name in columns])
    filled_df = df.sparkSession.read.load(location.path, location.format, schema)
    missing_df = _find_all_null_columns(df, columns).subtract(
        _find_all_null_columns(filled_df, columns)
    )
    for file, name in missing_df.take(1):
        raise ValueError(f"{file} lacks the column {name} of {table.name}")


def _find_all_null_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return a (`file`, `name`) row for each column that is entirely null in a file."""
    all_null = array_compact(array(*(when(count(named(c)) == 0, c) for c in columns)))
    files_df = df.groupBy(col("_metadata.file_path").alias("file")).agg(
        all_null.alias("names")
    )
    return files_df.select("file", explode("names").alias("name"))


def _with_default(field: StructField) -> StructField:
    dtype = field.dataType.simpleString()
    value = (
        "0"
        if isinstance(field.dataType, NumericType) or dtype == "boolean"
        else "'1970-01-01'"
    )
    metadata = {"EXISTS_DEFAULT": f"CAST({value} AS {dtype})"}
    return StructField(field.name, field.dataType, metadata=metadata)


def _read_csv(
    spark: SparkSession,
    location: Location,
    table: Table,
    line_sep: str,
    every_file: bool,
) -> DataFrame:
    files_df, records_df, n_empty = split_records(spark, location.path, line_sep)
    reason = format_string(
        "the whole file, whose quoting is broken by line %d", "broken_line"
    )
    malformed_df = files_df.dropna(subset="broken_line")
    rejected_df = malformed_df.select(reason.alias(CORRUPT_RECORD), "file")
    if every_file:
        if n_empty:
            raise ValueError(
                f"{n_empty} of the files of {table.name} are empty, without a header"
            )
        for error, file in rejected_df.take(1):
            raise ValueError(f"{table.name} would lose {error}: {file}")
    df = table.empty(spark).unionByName(rejected_df, allowMissingColumns=True)
    for (header,) in (
        files_df.filter("broken_line IS NULL").select("header").distinct().collect()
    ):
        columns = next(csv.reader([header.removeprefix("\ufeff")]))
        matching_df = records_df.filter(col("header") == header)
        df = df.unionByName(
            _parse_csv_records(matching_df, location, table, columns, line_sep)
        )
    return df


def _parse_csv_records(
    records_df: DataFrame,
    location: Location,
    table: Table,
    header: list[str],
    line_sep: str,
) -> DataFrame:
    location.require_columns(table, header)
    mapped_fields = {
        location.name_of(c): f"{c} {dtype}" for c, dtype in table.types.items()
    }
    fields = [
        mapped_fields.get(name, f"unmapped_{i} string") for i, name in enumerate(header)
    ]
    options = {
        "timeZone": "UTC",
        "escape": '"',
        # An explicit line separator stops Spark from normalizing line breaks inside values.
        "multiLine": "true",
        "lineSep": line_sep,
        # This sentinel never occurs in real data, so only unquoted empty fields are read as null.
        "nullValue": uuid.uuid4().hex,
        "columnNameOfCorruptRecord": CORRUPT_RECORD,
    }
    values = from_csv(
        "record", ", ".join([*fields, f"{CORRUPT_RECORD} string"]), options
    )
    return records_df.withColumn("values", values).select(
        *(f"values.{column}" for column in table.columns),
        when(col(f"values.{CORRUPT_RECORD}").isNotNull(), col("record")).alias(
            CORRUPT_RECORD
        ),
        "file",
    )
