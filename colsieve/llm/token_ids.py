"""Encode documents as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from colsieve.llm.fragments import FragmentTokenizer
from colsieve.llm.ragged import from_lists, to_id_lists, parts
from colsieve.workers import cache_per_worker

_LATIN_END = 0x250

# Maps texts to a flat array of token ids and the per-text offsets into it.
DocumentEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def build_document_encoder(
    spark: SparkSession, tokenizer_path: str | Path, end_id: int
) -> DocumentEncoder:
    """Build an executor-side function that encodes texts and appends ``end_id`` to each.

    No other tokens are added, and there is no truncation or padding. The tokenizer file is read on
    the driver and broadcast, so workers do not need a local copy.
    """
    get_tokenizer = cache_per_worker(
        spark, partial(LibraryTokenizer, Path(tokenizer_path).read_text("utf-8"))
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = from_lists(get_tokenizer().encode(texts))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode


class LibraryTokenizer(FragmentTokenizer):
    """A single-threaded tokenizer loaded from a JSON ``definition``.

    The library takes three times as long to preprocess a word as to merge it. As a fast path,
    Latin-script words go directly to the model when preprocessing is just a per-character mapping.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        # An rstrip token consumes trailing whitespace, so the two must stay in the same fragment.
        added_tokens = self._library.get_added_tokens_decoder().values()
        special_tokens = [
            token.content + string.whitespace * token.rstrip for token in added_tokens
        ]
        super().__init__(self._encode_new, self._pre_tokenize, special_tokens)

        has_alphabetic_special = any(
            content.strip().isalpha() for content in special_tokens
        )
        self._spelling = {} if has_alphabetic_special else self._letter_spellings()
        letters = "".join(map(chr, self._spelling)).strip()
        self._is_plain_word = re.compile(
            f" [{letters}]+" if letters else "(?!)"
        ).fullmatch

    def _pre_tokenize(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [token for token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _letter_spellings(self) -> dict[int, str]:
        """Build a translation table from a leading space and Latin letters to their model input.

        The table is empty if per-character translation does not reproduce the preprocessing.
        """
        by_letter = {
            c: self._pre_tokenize(c)
            for c in filter(str.isalpha, map(chr, range(_LATIN_END)))
        }
        letters = {
            ord(letter): tokens[0]
            for letter, tokens in by_letter.items()
            if len(tokens) == 1
        }
        table = {ord(" "): "".join(self._pre_tokenize(" a"))[:-1], **letters}
        test_word = " " + "".join(map(chr, letters)) * 2
        return (
            table
            if self._pre_tokenize(test_word) == [test_word.translate(table)]
            else {}
        )

    def _encode_new(self, fragments: list[str]) -> pa.ListArray:
        tokenize = self._library.model.tokenize
        encode = self._library.encode
        return to_id_lists(
            [
                (
                    [token.id for token in tokenize(fragment.translate(self._spelling))]
                    if self._is_plain_word(fragment)
                    else encode(fragment, add_special_tokens=False).ids
                )
                for fragment in fragments
            ]
        )


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the CRC-32 of each segment of ids, encoded as little-endian uint32 values."""
    return pa.array(
        map(zlib.crc32, parts(ids.astype("<i4", copy=False), offsets)), pa.int64()
    )


def ids_crc32(token_ids: Column | str) -> Column:
    """Return the CRC-32 of a token id array column, treating null as an empty array."""

    @F.arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        return compute_checksums(*from_lists(id_lists))

    return crc32(token_ids)
