"""Byte-level BPE encoding and decoding from a ranks file, compatible with tiktoken.

Lookup has two tiers. A minimal perfect hash resolves pre-tokens that are already in the vocabulary.
All others are merged from their bytes using a linked list and a min-heap of adjacent pairs, so even
a very long pre-token takes only O(n log n) time.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.llm.columns import map_texts, expand_struct
from colsieve.llm.fragments import FragmentTokenizer
from colsieve.llm.perfect_hash import PerfectHash
from colsieve.llm.pre_tokens import BYTE_LEVEL_PATTERN, PreTokenizer
from colsieve.llm.ragged import to_id_lists, lengths_to_offsets, to_lists
from colsieve.workers import cache_per_worker


class ByteBpe:
    """BPE column functions for ``ranks_path``, a file of ``<base64 token> <rank>`` lines.

    Each match of ``pattern`` is encoded separately, and special tokens are treated as plain text.
    Texts are never truncated; a null or empty text yields no ids. Rows are processed independently,
    so duplicate rows and nulls in other columns are preserved, and empty input gives empty output.
    Ties between merges of equal rank go to the leftmost pair.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str | Path,
        pattern: str = BYTE_LEVEL_PATTERN,
    ):
        lines = filter(
            None, map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        )
        vocabulary = Vocabulary({b64decode(token): int(rank) for token, rank in lines})
        self._codec: Callable[[], _Codec] = cache_per_worker(
            spark, partial(_Codec, vocabulary, PreTokenizer(pattern))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids."""
        get_codec = self._codec
        return map_texts(lambda texts: get_codec().encode(texts), "array<int>", text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes, or null if the array is null or has a null or unknown id."""
        get_codec = self._codec

        @F.arrow_udf("binary")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return decode_udf(token_ids)

    def round_trip(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace ``token_ids`` and their ``decoded`` bytes in a single Python UDF pass."""
        get_codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_codec().decode(ids)], ["token_ids", "decoded"]
            )

        result = map_texts(
            encode_and_decode, "token_ids array<int>, decoded binary", text
        )
        return expand_struct(documents, result)


class Vocabulary:
    """A mapping from tokens to ranks, which serve as both token ids and merge priorities."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._hash = PerfectHash(ranks)
        self._entries = sorted(
            ranks.items(), key=lambda entry: self._hash.slot(entry[0])
        )
        self._byte_ranks = [ranks[bytes([byte])] for byte in range(256)]
        self._pair_ranks = [ranks.get(pair.to_bytes(2)) for pair in range(1 << 16)]

    def tokens_by_id(self) -> pa.Array:
        """Return token bytes indexed by id, with nulls for gaps and a trailing null sentinel."""
        tokens = {rank: token for token, rank in self._entries}
        return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())

    def rank(self, token: bytes) -> int | None:
        stored_token, rank = self._entries[self._hash.slot(token)]
        return rank if stored_token == token else None

    def encode(self, pre_token: bytes) -> list[int]:
        token_id = self.rank(pre_token)
        return self._merge(pre_token) if token_id is None else [token_id]

    def _merge(self, data: bytes) -> list[int]:
        """Apply BPE merges, indexing segments by start offset and skipping stale heap entries."""
        size, get_rank = len(data), self.rank
        ids: list[int | None] = [self._byte_ranks[byte] for byte in data]
        prev_start = list(range(-1, size))
        next_start = list(range(1, size + 2))
        heap = [
            (rank, start, start + 2)
            for start, (left, right) in enumerate(pairwise(data))
            if (rank := self._pair_ranks[left << 8 | right]) is not None
        ]
        heapify(heap)
        while heap:
            rank, start, end = heappop(heap)
            middle = next_start[start]
            if ids[start] is None or next_start[middle] != end:
                continue
            ids[start], ids[middle] = rank, None
            next_start[start], prev_start[end] = end, start
            if start and (rank := get_rank(data[prev_start[start] : end])) is not None:
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(data[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))
        return [token_id for token_id in ids if token_id is not None]


class _Codec:
    """Per-worker state: the vocabulary and a cache of token ids for previously seen fragments."""

    def __init__(self, vocabulary: Vocabulary, pre_tokenizer: PreTokenizer):
        def encode_text(text: str) -> list[int]:
            return [
                token_id
                for pre_token in pre_tokenizer(text)
                for token_id in vocabulary.encode(pre_token)
            ]

        self.encode = FragmentTokenizer(
            lambda uncached: to_id_lists([*map(encode_text, uncached)]), pre_tokenizer
        ).encode
        self._tokens = vocabulary.tokens_by_id()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            id_lists.is_valid(), pc.binary_join(to_lists(tokens, offsets), b""), None
        )
