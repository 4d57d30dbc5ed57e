"""Count byte-level BPE tokens with merges vectorized across pre-tokens.

The pre-tokens of a batch are stored in one flat symbol array. Each pass finds the lowest-ranked
pair in every pre-token and merges all of its occurrences, so the number of passes depends on the
longest pre-token rather than the number of pre-tokens. Pre-tokens are also split into independent
sequences between bytes that no merge rule joins, which limits the passes for very long ones.
"""

from __future__ import annotations

import json
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from colsieve.llm.columns import map_texts, expand_struct
from colsieve.llm.fragments import FragmentTokenizer
from colsieve.llm.pre_tokens import PreTokenizer
from colsieve.llm.ragged import lengths_to_offsets, to_lists
from colsieve.workers import cache_per_worker

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(
    documents: DataFrame, tokenizer_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns using a byte-level BPE tokenizer file.

    BOS and EOS tokens are not added, and a special token in the text counts as one token. Texts are
    never truncated; both counts are 0 for null or empty text. Rows are processed independently, so
    duplicate rows and nulls in other columns are preserved, and empty input gives empty output.
    Existing ``n_bytes`` and ``n_tokens`` columns are replaced.
    """
    merger = ArrayMerger(json.loads(Path(tokenizer_path).read_text("utf-8")))
    tokenizer_factory = partial(
        FragmentTokenizer, merger.encode, merger.pre_tokenize, list(merger.special)
    )
    get_tokenizer = cache_per_worker(documents.sparkSession, tokenizer_factory)

    def compute_counts(texts: pa.Array) -> pa.Array:
        columns = [
            pc.binary_length(texts).cast(pa.int64()),
            pa.array(get_tokenizer().count(texts)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_bytes", "n_tokens"])

    return expand_struct(
        documents, map_texts(compute_counts, "n_bytes long, n_tokens long", text_col)
    )


class ArrayMerger:
    """Apply the merge rules of a byte-level BPE ``definition`` using NumPy arrays."""

    def __init__(self, definition: dict):
        _validate_byte_level_bpe(definition)
        vocabulary = definition["model"]["vocab"]
        pairs = [
            m.split(" ") if isinstance(m, str) else m
            for m in definition["model"]["merges"]
        ]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        _validate_merge_order(left, right, self._merged, max(vocabulary.values()) + 1)

        # Append a sentinel larger than any pair key so searchsorted always returns a valid index.
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        self._byte_ids = np.array(
            [vocabulary[symbol] for symbol in symbol_to_byte], np.int64
        )
        self._never_joined = np.ones((256, 256), bool)
        for left_token, right_token in pairs:
            self._never_joined[
                symbol_to_byte[left_token[-1]], symbol_to_byte[right_token[0]]
            ] = False

        self.special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._split = PreTokenizer()

    def pre_tokenize(self, text: str) -> list[bytes]:
        """Split a text into pre-tokens, keeping each special token intact."""
        segments = self._special_pattern.split(text)
        pre_tokens = self._split(segments[0])
        for i in range(1, len(segments), 2):
            pre_tokens += [segments[i].encode(), *self._split(segments[i + 1])]
        return pre_tokens

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text after applying all merges."""
        pre_tokenized = [self.pre_tokenize(text) for text in texts]
        pre_tokens = [token for tokens in pre_tokenized for token in tokens]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        )
        data = np.frombuffer(b"".join(pre_tokens), np.uint8)
        symbols = self._byte_ids[data]
        active = np.ones(len(data), bool)
        special_ids = {
            content.encode(): token_id for content, token_id in self.special.items()
        }
        for i in [i for i, token in enumerate(pre_tokens) if token in special_ids]:
            symbols[offsets[i]] = special_ids[pre_tokens[i]]
            active[offsets[i] + 1 : offsets[i + 1]] = False
        self._merge(symbols, active, self._sequences(data, offsets))
        text_offsets = offsets[
            lengths_to_offsets([len(tokens) for tokens in pre_tokenized])
        ]
        return to_lists(
            symbols[active].astype(np.int32), lengths_to_offsets(active)[text_offsets]
        )

    def _sequences(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Assign each byte a sequence id such that no merge crosses a sequence boundary."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._never_joined[data[:-1], data[1:]]
        is_start[offsets] = True
        return np.cumsum(is_start[:-1])

    def _merge(
        self, symbols: np.ndarray, active: np.ndarray, sequence_ids: np.ndarray
    ) -> None:
        """Merge pairs in place, overwriting the left symbol and marking the right one inactive.

        ``positions`` indexes the active symbols of unfinished sequences, and ``ranks`` holds the
        rank of the pair starting at each position.
        """
        positions = np.flatnonzero(active)
        ranks = self._pair_ranks(
            symbols, sequence_ids, positions, np.arange(len(positions))
        )
        while len(positions):
            starts = np.flatnonzero(np.diff(sequence_ids[positions], prepend=-1))
            lengths = np.diff(starts, append=len(positions))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            pending = min_ranks < _NO_MERGE
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(pending & (ranks == min_ranks))
            )
            merged = positions[pair_starts]
            symbols[merged] = self._merged[ranks[pair_starts]]
            active[positions[pair_starts + 1]] = pending[pair_starts + 1] = False

            positions = positions[pending]
            ranks = ranks[pending]
            merged = positions.searchsorted(merged)
            affected = np.concatenate([merged[merged > 0] - 1, merged])
            ranks[affected] = self._pair_ranks(
                symbols, sequence_ids, positions, affected
            )

    def _pair_ranks(self, symbols, sequence_ids, positions, indices) -> np.ndarray:
        left = positions[indices]
        right = positions[np.minimum(indices + 1, len(positions) - 1)]
        keys = symbols[left] << 32 | symbols[right]
        key_indices = self._keys.searchsorted(keys)
        is_pair = (left < right) & (sequence_ids[left] == sequence_ids[right])
        return np.where(
            is_pair & (self._keys[key_indices] == keys),
            self._ranks[key_indices],
            _NO_MERGE,
        )


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, where a repeated symbol makes pairs overlap."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_start) % 2 == 0]


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: itself if visible, else a code point from U+0100 up."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(b if b != 32 and chr(b).isprintable() else next(fallback_code_points))
        for b in range(256)
    ]


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "token counting needs a plain byte-level BPE without normalization"
        )


def _validate_merge_order(left, right, merged, vocabulary_size: int) -> None:
    """Check that each merge is ranked after the merges that produce its inputs.

    Merging all occurrences of a pair at once is only correct if it creates no lower-ranked pair.
    """
    ranks = np.arange(len(merged))
    creation_ranks = np.full(vocabulary_size, -1)
    np.maximum.at(creation_ranks, merged, ranks)
    if (np.maximum(creation_ranks[left], creation_ranks[right]) > ranks).any():
        raise ValueError(
            "token counting needs merges that come after those of their parts"
        )
