"""Purge data that belongs to deleted accounts."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from scorehall.concurrency import run_concurrently
from scorehall.operators.joins import join_hot_keys
from scorehall.sources.readers import Source
from scorehall.sources.store import ResultStore
from scorehall.sources.tables import (
    CANDIDATES,
    COMPUTED_WEIGHTS,
    PROFILES,
    QUESTIONS,
    REFRESH_REQUESTS,
    RESULT_TABLES,
    SOURCE_TABLES,
    SUBMISSIONS,
    Table,
)

PERSONAL_TABLES = (SUBMISSIONS, *RESULT_TABLES, PROFILES, REFRESH_REQUESTS)

_COUNT_COLUMNS = ["rows_removed", "accounts_removed", "rows_kept", "accounts_kept"]
PURGE_REPORT = Table(
    "purge_report",
    {
        "table_name": "string",
        "exam_id": "bigint",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    },
)


def purge_deleted_accounts(source: Source, target: ResultStore) -> DataFrame:
    """Copy the personal data tables, excluding users with no account, and return a report.

    Stores retain superseded files, so `target` must be new to guarantee that none of its files
    contains a purged row. It replaces the old store, which its owner must delete. An interrupted
    run commits nothing and can be retried.

    Rows with a null user id are retained. Weights, totals and ranks are not recomputed. The report
    counts removed and retained rows and accounts per table and exam.
    """
    if target.version:
        raise ValueError(
            f"{target.root.path} already holds tables; purge into a new store"
        )
    accounts = source.read(CANDIDATES).select("user_id", lit(True).alias("has_account"))
    is_deleted = col("user_id").isNotNull() & col("has_account").isNull()

    def join_accounts(df: DataFrame) -> DataFrame:
        return join_hot_keys(df, accounts, ["user_id"], "left")

    def purge_table(table: Table) -> DataFrame:
        df = source.read(table)
        target.replace_all(table, join_accounts(df).filter(~is_deleted))
        removed = join_accounts(_count_by_sitting(df)).filter(is_deleted)
        return _build_purge_report(
            table, removed, _count_by_sitting(target.read(table))
        )

    with target.transaction():
        counts = run_concurrently(
            target.spark, *(partial(purge_table, table) for table in PERSONAL_TABLES)
        )
        target.replace_all(PURGE_REPORT, reduce(DataFrame.union, counts))
        if isinstance(source, ResultStore):
            _copy_remaining_tables(source, target)
    return target.read(PURGE_REPORT)


def _copy_remaining_tables(source: ResultStore, target: ResultStore) -> None:
    """Copy the source store's remaining tables, keeping supplied and computed weights separate."""
    for table in {*SOURCE_TABLES, COMPUTED_WEIGHTS}.difference(PERSONAL_TABLES):
        if source.paths(table):
            df = source.given_questions() if table is QUESTIONS else source.read(table)
            target.replace_all(table, df)


def _count_by_sitting(df: DataFrame) -> DataFrame:
    """Pre-aggregate to a `count` per exam and user to limit join skew from high-volume users."""
    exam_id_expr = (
        "exam_id" if "exam_id" in df.columns else "CAST(NULL AS bigint) AS exam_id"
    )
    return df.selectExpr(exam_id_expr, "user_id").groupBy("exam_id", "user_id").count()


def _build_purge_report(
    table: Table, removed: DataFrame, retained: DataFrame
) -> DataFrame:
    combined = retained.withColumn("is_kept", lit(True)).union(
        removed.selectExpr(*retained.columns, "false")
    )
    agg_exprs = []
    for condition in (~col("is_kept"), col("is_kept")):
        agg_exprs.append(F.sum(when(condition, col("count")).otherwise(0)))
        agg_exprs.append(count_if(condition & col("user_id").isNotNull()))
    per_exam = combined.groupBy("exam_id").agg(*agg_exprs)
    return per_exam.toDF("exam_id", *_COUNT_COLUMNS).withColumn(
        "table_name", lit(table.name)
    )
