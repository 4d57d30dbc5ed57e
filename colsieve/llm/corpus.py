"""Inputs for the built-in corpus jobs, read from a data directory and a tokenizer directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.estate import DataEstate

NUM_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use every core."""
    return DataEstate(spark, data_dir).read_for_scan("documents")


def held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` (1 for good quality) for the training split."""
    labels = DataEstate(spark, data_dir).read("labels")
    return labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)
