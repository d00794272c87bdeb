"""Read and write *dense* files: sheets and answers, which expand twentyfold in memory.

Spark sizes input splits by bytes on disk. A default 128 MB split would give one task tens of
millions of answers to sort or group, so dense files are read in much smaller splits.
"""

import uuid
from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# About a million answers, or 70 MB of payloads.
SPLIT_BYTES = 4 << 20


def write_options() -> dict[str, str | int]:
    """Return Parquet options for compact files whose row groups allow small splits."""
    return {"compression": "zstd", "parquet.block.size": SPLIT_BYTES}


def read_in_small_splits(
    spark: SparkSession, n_bytes: int, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call `read` on files totaling `n_bytes`, limiting each task to one small split.

    Split size is configured on the session that opens the files, so a separate session is used to
    avoid changing the caller's configuration.
    """
    if n_bytes <= SPLIT_BYTES * spark.sparkContext.defaultParallelism:
        return read(spark)
    view_name = f"scan_{uuid.uuid4().hex}"
    read(_with_small_splits(spark)).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _with_small_splits(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Static configs can't be set, but they are application-wide, so both sessions share them.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", SPLIT_BYTES // 32)
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    if database := spark.catalog.currentDatabase():
        session.catalog.setCurrentDatabase(database)
    return session
