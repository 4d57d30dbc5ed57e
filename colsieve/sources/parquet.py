"""Partitioning helpers for Parquet tables, so that detection uses all available cores."""

from __future__ import annotations

import math
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from colsieve.sources.files import FileSystemClient

_SMALLEST_SPLIT_BYTES = 4 << 20


def is_coarse(spark: SparkSession, path: str) -> bool:
    """Return whether the table has so few input splits that at least half the cores would be idle.

    Only then is a shuffle worth its cost. Larger tables are scanned without repartitioning.
    """
    min_splits = spark.sparkContext.defaultParallelism // 2 + 1
    fs = FileSystemClient(spark)
    files = list(islice(fs.data_files(path), min_splits))
    if not 0 < len(files) < min_splits:
        return not files
    splits_per_file = math.ceil(fs.size(files[0]) / _SMALLEST_SPLIT_BYTES)
    return (
        len(files) * splits_per_file < min_splits
        or len(files) * fs.row_groups(files[0]) < min_splits
    )


def repartition_evenly(df: DataFrame, most_tasks: int | None = None) -> DataFrame:
    """Repartition round-robin into one partition per core, capped at ``most_tasks``."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, most_tasks or num_cores)
    return df.repartition(num_partitions) if num_partitions > 1 else df
