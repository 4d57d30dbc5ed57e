"""Sort each document's shingles by ascending document frequency across the corpus.

Documents are hash-partitioned into blocks. Each block pre-aggregates its shingle counts and shuffles
them, packed, to the buckets that sum them; each bucket returns a one-byte frequency level per shingle.
This avoids skew: a shingle in half of the corpus produces one entry per block, like any other.

A counter is keyed by its bucket and 32 more bits of the shingle hash. Hash collisions overestimate a
shingle's frequency, which makes filtering slightly less selective but never drops a similar pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from colsieve.llm.columns import limit_arrow_batch_size
from colsieve.llm.prefix_filter import JaccardBounds
from colsieve.llm.ragged import from_strings, lengths_to_offsets, parts, to_binaries
from colsieve.llm.words import distinct, hash_ngrams, hash_words

# Document frequencies are quantized to 128 levels: exact up to 32, then growing by 25% per level.
_MAX_EXACT_COUNT = 32
_FREQUENCY_LEVELS = np.r_[
    1 : _MAX_EXACT_COUNT + 1, (_MAX_EXACT_COUNT + 1) * 1.25 ** np.arange(96)
].astype(np.int64)
_HASH_BITS = 56
_ROW_OVERHEAD_BYTES = 64

_COUNTS_SCHEMA = "bucket long, block long, counters binary, counts binary"
_LEVELS_SCHEMA = "bucket long, block long, levels binary"
_RANKED_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "anchor": pa.int64(),
        "lowest_count": pa.int64(),
        "n_lowest": pa.int64(),
    }
)


def rank_shingles(
    texts: DataFrame, width: int, bounds: JaccardBounds, block_bytes: int
) -> DataFrame:
    """Compute ``n_shingles`` and the similarity join columns for each ``id`` and ``text``.

    The join columns are null for a document that shares too few shingles with the rest of the corpus
    to be similar to any other document:

    - ``digest`` is a fingerprint of the shingle set.
    - ``shared`` lists the shingles that also occur in other documents. Each is encoded as its
      frequency level followed by its hash, so ascending order is a global rarest-first order.
    - ``anchor`` is a blocking key: a shingle that near-duplicates are likely to agree on.
    - ``lowest_count`` is the minimum document frequency, and ``n_lowest`` shingles have exactly that.
    """
    limit_arrow_batch_size(texts.sparkSession)
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(total_bytes / block_bytes), 2 * parallelism)
    ranker = _ShingleRanker(width, bounds, bucket_bits=(n_blocks // 2).bit_length())

    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("id", "text"), n_blocks)
    ).groupBy("block")
    counts_df = blocks.applyInArrow(lambda block: ranker.count(block), _COUNTS_SCHEMA)
    levels_df = counts_df.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, _LEVELS_SCHEMA
    )
    return blocks.cogroup(levels_df.groupBy("block")).applyInArrow(
        lambda block, bucket_levels: ranker.rank(block, bucket_levels),
        from_arrow_schema(_RANKED_SCHEMA),
    )


@dataclass(frozen=True)
class _ShingleRanker:
    width: int
    bounds: JaccardBounds
    bucket_bits: int

    def count(self, block: pa.Table) -> pa.Table:
        """Return one row per bucket with the block's sorted counter keys and their partial counts."""
        counter_keys, counts = np.unique(
            self._counters(self._sets(block)), return_counts=True
        )
        buckets, sizes = np.unique(counter_keys >> 32, return_counts=True)
        offsets = lengths_to_offsets(sizes)
        return pa.table(
            {
                "bucket": buckets,
                "block": pa.repeat(block["block"][0], len(buckets)),
                "counters": to_binaries(counter_keys.astype(np.uint32), offsets),
                "counts": to_binaries(counts.astype(np.uint32), offsets),
            }
        )

    def rank(self, block: pa.Table, bucket_levels: pa.Table) -> pa.Table:
        """Rank the block's shingles. ``bucket_levels`` must align with the keys ``count`` emitted for it."""
        shingle_sets = self._sets(block)
        _, counter_indices = np.unique(
            self._counters(shingle_sets), return_inverse=True
        )
        levels = np.frombuffer(
            b"".join(bucket_levels.sort_by("bucket")["levels"].to_pylist()), np.uint8
        )
        levels = parts(
            levels[counter_indices],
            lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
        )
        rows = map(self._ranked, block["id"].to_pylist(), shingle_sets, levels)
        return pa.Table.from_pylist(list(rows), _RANKED_SCHEMA)

    def _sets(self, block: pa.Table) -> list[np.ndarray]:
        words = hash_words(pc.ascii_lower(block["text"].combine_chunks()))
        return [distinct(shingles) for shingles in hash_ngrams(*words, self.width)]

    def _counters(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        return (np.concatenate(shingle_sets) >> np.uint64(32 - self.bucket_bits)).view(
            np.int64
        )

    def _ranked(
        self, doc_id: int | None, shingles: np.ndarray, levels: np.ndarray
    ) -> dict:
        row = {"id": doc_id, "n_shingles": len(shingles)}
        n_shared = np.count_nonzero(levels)
        if doc_id is None or n_shared < max(
            self.bounds.smallest_partner(len(shingles)), 1
        ):
            return row
        hashes = shingles.view(np.int64) & ((1 << _HASH_BITS) - 1)
        keys = levels.astype(np.int64) << _HASH_BITS | hashes
        sorted_keys = np.sort(keys)
        counts = _FREQUENCY_LEVELS[levels]
        min_count, median_count = _FREQUENCY_LEVELS[
            sorted_keys[[0, len(sorted_keys) // 2]] >> _HASH_BITS
        ]
        # Anchor near the median frequency to exclude both document-specific edits and boilerplate.
        is_near_median = (
            (2 * counts >= median_count) & (counts <= 2 * median_count) & (counts > 1)
        )
        return row | {
            "digest": xxh3_128_digest(shingles),
            "shared": sorted_keys[-n_shared:],
            "anchor": keys[np.where(is_near_median, hashes, 1 << _HASH_BITS).argmin()],
            "lowest_count": min_count,
            "n_lowest": (
                np.count_nonzero(counts == min_count)
                if min_count <= _MAX_EXACT_COUNT
                else 0
            ),
        }


def _aggregate_bucket_counts(messages: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return the frequency levels of each input row's counters."""
    counter_keys, offsets = from_strings(messages["counters"].combine_chunks())
    counts, _ = from_strings(messages["counts"].combine_chunks())
    _, counter_indices = np.unique(counter_keys.view(np.uint32), return_inverse=True)
    totals = np.bincount(counter_indices, counts.view(np.uint32))
    levels = (_FREQUENCY_LEVELS.searchsorted(totals, "right") - 1).astype(np.uint8)
    packed_levels = to_binaries(levels[counter_indices], offsets // 4)
    return messages.select(["bucket", "block"]).append_column("levels", packed_levels)
