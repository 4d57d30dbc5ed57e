"""Store a tokenized corpus as ORC files sorted by document id.

``tokens/`` holds one file per shard, range-partitioned by document id. ORC stores the token ids as
run-length encoded integers, in stripes that can be read in parallel. Row indexes and Bloom filters
on ``doc_id`` let readers skip stripes and row groups that cannot match a filter. ``shards/`` has
one row per shard with its start offset in the token stream, and is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colsieve.llm.columns import limit_arrow_batch_size, sanitize_text
from colsieve.llm.ragged import iter_batch_slices, to_lists
from colsieve.llm.token_ids import build_document_encoder
from colsieve.operators.joins import MaterializedLookup

_TOKENS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, start long, n_tokens long, n_documents long, first_doc long, last_doc long"


def write_token_store(
    documents: DataFrame,
    tokenizer_path: str | Path,
    store_path: str,
    *,
    end_id: int = 0,
    shards: int | None = None,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each document's ``text``, append ``end_id`` and write the result to a new store.

    Texts are never truncated, and null or empty text encodes to just ``end_id``. Every row is
    stored, sorted by ``doc_id`` (nulls first) with ties broken by a hash of the text. Other columns
    are ignored. Empty input produces an empty store. An existing store is never overwritten.

    If ``shards`` is not set, Spark sizes the shards like any other shuffle partitions.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    encode = build_document_encoder(spark, tokenizer_path, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                ids, offsets = encode(batch["text"][batch_slice])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice],
                        "shard": np.full(len(offsets) - 1, shard, np.int32),
                        "start_in_shard": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_lists(ids, offsets),
                    }
                )
                tokens_written += len(ids)

    # Texts are smaller than their token ids, so shuffle and sort before encoding.
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    partitioned = texts.repartitionByRange(*([shards] if shards else []), *sort_keys)
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": min(index_stride, 10_000),
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_shard, _TOKENS_SCHEMA
    )
    encoded.write.options(**orc_options).orc(f"{store_path}/tokens")
    _build_shard_table(_read_tokens(spark, store_path)).write.orc(
        f"{store_path}/shards"
    )


def read_token_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. Filters on ``doc_id`` are pushed down to ORC.
    """
    shard_offsets = (
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{store_path}/shards")
        .select("shard", "start")
    )
    tokens = MaterializedLookup(shard_offsets, ["shard"]).attach(
        _read_tokens(spark, store_path)
    )
    return tokens.selectExpr(
        "doc_id", "start + start_in_shard AS start", "n_tokens", "token_ids"
    )


def _read_tokens(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{store_path}/tokens")


def _build_shard_table(tokens: DataFrame) -> DataFrame:
    """Compute per-shard statistics and start offsets without reading ``token_ids``.

    The unpartitioned window for the running total only sees one row per shard.
    """
    totals = tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.count("*").alias("n_documents"),
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
    )
    end_offset = F.sum("n_tokens").over(Window.orderBy("shard"))
    return totals.withColumn("start", end_offset - F.col("n_tokens"))
