"""The folder that all executors share, named by the cluster in ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from colsieve.sources.files import FileSystemClient

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SMALL_BUFFER_OPTIONS = {"parquet.block.size": 1 << 20, "parquet.page.size": 64 << 10}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is set, only local sessions fall back to a temporary directory, deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="colsieve-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_job_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique job path under the shared directory."""
    return (
        output_dir
        or f"{get_shared_dir(spark).rstrip('/')}/{job_name}-{uuid4().hex[:12]}"
    )


def materialize(frame: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage. The result survives executor loss.

    Spark keeps upstream shuffle files until a later garbage collection. When they are as large as
    the input, set ``release_shuffles`` to free their disk space immediately.
    """
    get_shared_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if release_shuffles:
        frame._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


@contextmanager
def split_copy(frame: DataFrame, column: str, parts: int) -> Iterator[DataFrame]:
    """Yield a temporary copy of a DataFrame, partitioned on disk by a low-cardinality ``column``.

    ``parts`` is the number of distinct values in that column. Filters on it benefit from partition
    pruning. Tasks write all partitions concurrently, which avoids a sort or shuffle. Each file is
    read by its own task, so no task gets more rows than it would by filtering the original.
    """
    spark = frame.sparkSession
    temp_dir = get_job_dir(spark, "split")
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        with _temporary_conf(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(parts + 1)
        ):
            frame.write.options(**_SMALL_BUFFER_OPTIONS).partitionBy(column).parquet(
                temp_dir
            )
        with _temporary_conf(
            spark, "spark.sql.files.openCostInBytes", max_partition_bytes
        ):
            yield spark.read.schema(frame.schema).parquet(temp_dir)
    finally:
        FileSystemClient(spark).remove(temp_dir)


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config inside the block and restore the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
