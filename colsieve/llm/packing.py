"""Bin-pack documents into training sequences, splitting only those that exceed the capacity.

The packing plan covers the whole corpus and is built from a histogram with at most one row per
possible length. Each chunk is then ranked among chunks of the same length and joined to the plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsieve.llm.columns import map_texts
from colsieve.llm.packing_plan import Placement, plan_packing
from colsieve.llm.ragged import lengths_to_offsets, concat_ranges, to_lists
from colsieve.llm.token_ids import compute_checksums, build_document_encoder
from colsieve.sources.shared import materialize

_CHUNK_SCHEMA = "piece int, start long, length long, ids_crc32 long"
_SALT_BUCKETS = 4096


def pack_documents(
    documents: DataFrame,
    tokenizer: str | Path,
    capacity: int = 2048,
    *,
    end_id: int = 0,
    with_ids: bool = True,
    groups: int = 512,
    large_share: float = 1 / 3,
) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) rows and pack them into sequences of up to ``capacity``.

    Each document is encoded as its token ids followed by ``end_id``. Documents longer than a
    sequence are split into full-length chunks and a remainder. Returns one row per chunk:
    ``doc_id``, ``piece`` (zero-based chunk index), ``start`` within the document, ``length``,
    ``ids_crc32``, ``token_ids`` (if ``with_ids``), ``sequence_id`` and ``offset`` within the
    sequence. Sequences are filled contiguously from 0.

    Null or empty text yields a chunk containing only ``end_id``. Rows with a null id and duplicate
    rows are all packed. Chunks of equal length are placed by a hash of their ids and content, so
    the result does not depend on partitioning. Other columns are ignored, and empty input yields
    no chunks.

    Chunks longer than ``large_share * capacity`` are rounded to at most ``groups`` sizes.
    """
    if capacity < 1 or groups < 1:
        raise ValueError("capacity and groups must be at least 1")
    chunks = materialize(
        _chunk_documents(documents, tokenizer, capacity, end_id, with_ids)
    )
    histogram = dict(chunks.groupBy("length").count().collect())
    plan = plan_packing(histogram, capacity, groups, large_share)
    placed = (
        _rank_chunks(chunks, histogram)
        .join(_build_length_lookup(chunks, plan, Placement._fields), "length")
        .withColumn("rank", F.expr("rank - first_rank"))
        .where("rank >= 0 AND rank < n_pieces")
    )
    return placed.selectExpr(
        *chunks.columns,
        "first_sequence + rank DIV per_sequence AS sequence_id",
        "offset + rank % per_sequence * length AS offset",
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate chunks by ``sequence_id`` into ``token_ids``, ``doc_ids`` and ``offsets``."""
    members = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS members"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(members)
        .selectExpr(
            "sequence_id",
            "flatten(members.token_ids) AS token_ids",
            "members.doc_id AS doc_ids",
            "members.offset AS offsets",
        )
    )


def _chunk_documents(
    documents: DataFrame,
    tokenizer: str | Path,
    capacity: int,
    end_id: int,
    with_ids: bool,
) -> DataFrame:
    encode = build_document_encoder(documents.sparkSession, tokenizer, end_id)

    def chunk_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = encode(texts)
        counts = -(-np.diff(offsets) // capacity)
        chunk_index = concat_ranges(np.zeros_like(counts), counts)
        boundaries = np.append(
            np.repeat(offsets[:-1], counts) + chunk_index * capacity, len(ids)
        )
        fields = {
            "piece": chunk_index.astype(np.int32),
            "start": chunk_index * capacity,
            "length": np.diff(boundaries),
            "ids_crc32": compute_checksums(ids, boundaries),
        }
        if with_ids:
            fields["token_ids"] = to_lists(ids, boundaries)
        return to_lists(
            pa.record_batch(fields).to_struct_array(), lengths_to_offsets(counts)
        )

    schema = f"{_CHUNK_SCHEMA}, token_ids array<int>" if with_ids else _CHUNK_SCHEMA
    chunks = map_texts(chunk_texts, f"array<struct<{schema}>>", "text")
    return documents.select("doc_id", F.inline_outer(chunks))


def _rank_chunks(chunks: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign each chunk a zero-based ``rank`` among chunks of the same length.

    To avoid skew, frequent lengths such as the capacity itself are salted into buckets that are
    ranked independently. There are at most ``_SALT_BUCKETS`` more buckets than distinct lengths,
    which bounds the broadcast size.
    """
    bucket_size = math.ceil(sum(histogram.values()) / _SALT_BUCKETS)
    buckets_per_length = [
        (length, math.ceil(count / bucket_size)) for length, count in histogram.items()
    ]
    key_columns = ("doc_id", "piece", "ids_crc32")
    salted = chunks.join(
        _build_length_lookup(chunks, buckets_per_length, ["length", "lanes"]), "length"
    )
    salted = salted.withColumn("lane", F.pmod(F.xxhash64(*key_columns), "lanes"))

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    sizes = salted.groupBy("length", "lane").count()
    offsets = sizes.select(
        "length", "lane", (running_count - F.col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(*key_columns)
    )
    ranked = salted.withColumn("rank", row_number - 1).join(
        F.broadcast(offsets), ["length", "lane"]
    )
    return ranked.withColumn("rank", F.expr("before + rank"))


def _build_length_lookup(
    chunks: DataFrame, rows: Sequence[tuple], names: Sequence[str]
) -> DataFrame:
    """Build a broadcast lookup table of integers, with a size bounded by the capacity alone."""
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return F.broadcast(
        chunks.sparkSession.createDataFrame(pa.table(list(columns), list(names)))
    )
