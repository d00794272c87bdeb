"""SparkSession setup for the jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A job has more stages than the default cache holds, so a stream would recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders slow compilation and only benefit sessions that add their own JARs.
    "spark.sql.artifact.isolation.enabled": "false",
}

CLUSTER_SETTINGS = {
    # Late rows are never dropped, so streaming state is unbounded and must spill to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Sheets and answers compress so well that even a few megabytes are worth partitioning.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing local exam partitions on the driver is faster than scheduling a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def build_session(
    app_name: str,
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on `local_cores` threads if set, else on the spark-submit master."""
    builder = SparkSession.builder.appName(app_name).config(map=_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    else:
        builder = builder.config(map=CLUSTER_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
