"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from colsieve.llm.ragged import lengths_to_offsets, concat_ranges, segment_sums

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flat word hashes and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    non_empty = pc.binary_length(words).to_numpy() > 0
    counts = segment_sums(
        non_empty, lengths_to_offsets(word_lists.value_lengths().to_numpy())
    )
    return hashes[encoded.indices.to_numpy()[non_empty]], lengths_to_offsets(counts)


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> list[np.ndarray]:
    """Hash each text's word n-grams. A text under ``n`` words gives one hash, or none if empty."""
    counts = np.diff(offsets)
    # Zero-pad each text so a short one fills a window without running into the next text.
    starts = lengths_to_offsets(counts + n)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for i in range(n):
        hashes += padded[i : i + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    ngram_counts = np.maximum(counts - n + 1, counts > 0)
    return [hashes[start : start + count] for start, count in zip(starts, ngram_counts)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Much faster than ``np.unique`` for short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
