"""Parquet file stream sources and deduplication of redelivered rows."""

from __future__ import annotations

import math
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.sources.files import FileSystemClient
from colsieve.sources.stored import AppendTable

DEFAULT_BATCHES = 3

_FILES_PER_CORE = 4


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read existing and newly arriving Parquet files under ``path`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: str,
    work_dir: str,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay a static table as micro-batches for backfills, with at-least-once delivery.

    The stream always watches both the table and ``work_dir/deliveries``. A file is read in place
    unless the current run has found a split copy of it in the latter, so no file can be missed.
    Only tables with fewer files than ``batches`` are split; a large table is never copied.
    """
    fs = FileSystemClient(spark)
    num_cores = spark.sparkContext.defaultParallelism
    data_files = list(
        islice(fs.data_files(path), batches * num_cores * _FILES_PER_CORE)
    )
    deliveries, split_files = AppendTable(spark, f"{work_dir}/deliveries", schema), []
    for file in data_files if len(data_files) < batches else ():
        file_df = spark.read.schema(schema).parquet(file)
        rows_per_file = math.ceil(file_df.count() / (batches * num_cores))
        deliveries.append(
            file_df, sha256(file.encode()).hexdigest(), fs.stamp(file), rows_per_file
        )
        split_files += file_df.select("_metadata.file_path").take(1)

    # The file stream source accepts a single file only as a glob pattern.
    parent_dir, _, name = path.rpartition("/")
    source_path = path if fs.is_folder(path) else f"{parent_dir}/{{{name}}}"
    stream = read_file_stream(
        spark, source_path, schema, max(1, math.ceil(len(data_files) / batches))
    )
    stream = stream.where(
        ~F.col("_metadata.file_path").isin([row[0] for row in split_files])
    )
    return stream.unionByName(
        read_file_stream(spark, f"{deliveries.path}/*", schema, num_cores)
    )


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Drop rows whose ``key_cols`` values have been seen before.

    Sources have no bound on lateness, so there is no watermark and keys stay in the state store
    indefinitely. Stateful deduplication sends all duplicates of a key to one task with no map-side
    combine, so duplicates within each Arrow batch are dropped before the shuffle. Only the key
    columns leave the JVM for that step.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        batch = pa.Table.from_struct_array(keys).append_column(
            "row", [np.arange(len(keys))]
        )
        first_indices = batch.group_by(key_cols, use_threads=False).aggregate(
            [("row", "min")]
        )["row_min"]
        return pa.array(np.isin(batch["row"], first_indices))

    prefiltered = stream.where(
        is_first_in_batch.asNondeterministic()(F.struct(*key_cols))
    )
    return prefiltered.dropDuplicates(list(key_cols))
