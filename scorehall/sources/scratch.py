"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from scorehall.sources import dense
from scorehall.sources.files import Folder

# The session and scratch directory of the current job, if any.
_current_job: ContextVar[tuple[SparkSession, str] | None] = ContextVar(
    "job", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="scorehall-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).make_temporary(prefix)


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that `materialize` wrote inside the block."""
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    token = _current_job.set((spark, checkpoint_dir.make_temporary("job")))
    try:
        yield
    finally:
        _current_job.reset(token)
        checkpoint_dir.remove_temporary()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute `df` once, write it to shared storage as Parquet, and return a scan of the files.

    This truncates the lineage like a checkpoint. It also enables column pruning on later reads and
    gives Spark an accurate size when deciding whether to broadcast the result.
    """
    return _write_and_reload(df, *_new_scratch_location(df.sparkSession), compression)


def materialize_dense(df: DataFrame) -> DataFrame:
    """Like `materialize`, but with smaller files and small input splits, for sheets and answers."""
    spark, path = _new_scratch_location(df.sparkSession)
    df.write.options(**dense.write_options()).parquet(path)
    n_bytes = Folder(spark, path).size("")
    return dense.read_in_small_splits(
        spark, n_bytes, lambda session: session.read.schema(df.schema).parquet(path)
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete any intermediate results it materialized."""
    result_location = _new_scratch_location(spark)
    with job_scratch(spark):
        return _write_and_reload(compute(), *result_location)


def iterate(
    initial_df: DataFrame, step: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Apply `step` to its own result until it returns None, and return the last state.

    Each state is materialized, then deleted once the next has been written, so storage use doesn't
    grow with the number of iterations.
    """
    spark, path = _new_scratch_location(initial_df.sparkSession)
    current_dir = Folder(spark, path)
    next_dir = Folder(spark, path)
    state_df = _write_and_reload(
        initial_df, spark, f"{current_dir.make_temporary('state')}/rows"
    )
    while True:
        with job_scratch(spark):
            if (next_df := step(state_df)) is None:
                return state_df
            state_df = _write_and_reload(
                next_df, spark, f"{next_dir.make_temporary('state')}/rows"
            )
        current_dir.remove_temporary()
        current_dir, next_dir = next_dir, current_dir


def _new_scratch_location(spark: SparkSession) -> tuple[SparkSession, str]:
    spark, scratch_dir = _current_job.get() or (
        spark,
        create_scratch_folder(spark, "rows"),
    )
    return spark, f"{scratch_dir}/{uuid.uuid4().hex}"


def _write_and_reload(
    df: DataFrame, spark: SparkSession, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
