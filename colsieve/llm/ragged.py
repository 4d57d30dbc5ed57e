"""Utilities for ragged arrays: variable-length segments stored as a flat array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

_BATCH_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, or 0 for an empty segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def parts(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split the values into one view per segment."""
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_id_lists(sequences: Sequence[Sequence[int]]) -> pa.ListArray:
    """Convert Python lists of token ids to an Arrow list array."""
    offsets = lengths_to_offsets(
        np.fromiter(map(len, sequences), np.int64, len(sequences))
    )
    return to_lists(
        np.fromiter(chain.from_iterable(sequences), np.int32, offsets[-1]), offsets
    )


def from_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string or binary array without nulls."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return the raw bytes of each segment as an Arrow binary array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a few megabytes each to bound a task's memory usage. Texts are never split."""
    batch_ids = from_strings(texts)[1][:-1] // _BATCH_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries) if start < end)
