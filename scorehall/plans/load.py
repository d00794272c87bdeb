"""Load tables exported by an external system into the store."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    struct,
    to_json,
    unix_micros,
)

from scorehall.concurrency import run_concurrently
from scorehall.sources.exports import CORRUPT_RECORD, read_export
from scorehall.sources.locations import Location
from scorehall.sources.scratch import materialize, materialize_dense
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import COMPUTED_WEIGHTS, QUESTIONS, SUBMISSIONS, Table

MALFORMED_RECORDS = Table(
    "unfit_records", {"file": "string", "record": "string"}, key=["file"]
)
MALFORMED_IMPORTS = Table(
    "unfit_imports",
    {"table_name": "string", **MALFORMED_RECORDS.types},
    key=["table_name"],
)


def load_submission_export(
    store: ResultStore,
    path: str,
    line_sep: str = "\n",
    columns: Mapping[str, str] | None = None,
) -> None:
    """Append submissions from CSV files, skipping those already stored.

    Columns are resolved from each file's header; `columns` maps schema names to header names.
    Payloads are not validated. Records that don't match the schema or lack an id, and files with
    malformed quoting, are quarantined in `MALFORMED_RECORDS`. The load is idempotent.
    """
    location = Location(str(path), "csv", columns or {})
    with store.transaction():
        records = materialize_dense(
            read_export(store.spark, location, SUBMISSIONS, line_sep)
        )
        is_valid = col(CORRUPT_RECORD).isNull() & col("submission_id").isNotNull()

        store.append(
            SUBMISSIONS,
            _filter_new_records(records.filter(is_valid), store.read(SUBMISSIONS)),
        )

        record_text = coalesce(CORRUPT_RECORD, to_json(struct(*SUBMISSIONS.columns)))
        files = records.select("file").distinct()
        store.upsert(
            MALFORMED_RECORDS,
            records.filter(~is_valid).withColumn("record", record_text),
            files,
        )


def import_tables(store: ResultStore, locations: Mapping[Table, Location]) -> DataFrame:
    """Overwrite each stored table from its external location and return reconciliation statistics.

    Individual records that don't match the schema are quarantined in `MALFORMED_IMPORTS`. A table
    is never overwritten by an incomplete export: if a file is empty, lacks a mapped column or has
    malformed quoting, or all of a table's records are malformed, a ValueError is raised and no
    table changes.

    The report has one row per column with its row count, null count, min, max and mean. Strings
    are measured by byte length and timestamps as Unix epoch seconds.
    """

    def import_table(table: Table) -> DataFrame:
        source_df = read_export(store.spark, locations[table], table, every_file=True)
        records = materialize_dense(source_df)
        _require_any_valid_record(table, records)
        store.replace_all(table, records.filter(col(CORRUPT_RECORD).isNull()))
        malformed = records.dropna(subset=CORRUPT_RECORD)
        return malformed.select(lit(table.name), "file", CORRUPT_RECORD).toDF(
            *MALFORMED_IMPORTS.columns
        )

    table_names = explode(lit([table.name for table in locations])).alias("table_name")
    imported_tables = store.spark.range(1).select(table_names)
    with store.transaction():
        malformed_dfs = run_concurrently(
            store.spark, *(partial(import_table, table) for table in locations)
        )
        store.upsert(
            MALFORMED_IMPORTS, reduce(DataFrame.union, malformed_dfs), imported_tables
        )
        if QUESTIONS in locations:
            store.replace_all(COMPUTED_WEIGHTS, COMPUTED_WEIGHTS.empty(store.spark))
    return reduce(
        DataFrame.union,
        (_compute_column_stats(table, store.read(table)) for table in locations),
    )


def _filter_new_records(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new records, deduplicated by id. Compares only ids to avoid shuffling payloads."""
    key = "submission_id"
    existing_ids = materialize(existing.select(key).join(records, key, "left_semi"))
    duplicate_ids = materialize(
        records.groupBy(key).count().filter("count > 1").select(key)
    )
    new_records = records.join(existing_ids, key, "left_anti")
    deduplicated = new_records.join(duplicate_ids, key, "left_semi").dropDuplicates(
        [key]
    )
    return new_records.join(duplicate_ids, key, "left_anti").unionByName(deduplicated)


def _require_any_valid_record(table: Table, records: DataFrame) -> None:
    n_records, n_malformed = records.agg(count("*"), count(CORRUPT_RECORD)).first()
    if 0 < n_malformed == n_records:
        raise ValueError(
            f"none of the {n_records} records for {table.name} fits its schema"
        )


def _compute_column_stats(table: Table, df: DataFrame) -> DataFrame:
    def build_stats(column: str, data_type: str) -> Column:
        measures = {
            "string": octet_length(column),
            "timestamp": unix_micros(column) / 1e6,
        }
        value = measures.get(data_type, col(column)).cast("double")
        return struct(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("n_rows"),
            count_if(col(column).isNull()).alias("n_nulls"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )

    column_stats = array(
        *(build_stats(column, data_type) for column, data_type in table.types.items())
    )
    return df.agg(column_stats.alias("figures")).select(inline("figures"))
