"""Detect license notices in documents using prioritized signature rules.

A single-pass keyword prefilter selects which rules to run on each text, so most documents need no
regex matching at all.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from colsieve.llm.columns import map_texts, expand_struct
from colsieve.llm.license_signatures import SIGNATURES, Signature
from colsieve.workers import cache_per_worker

# A word is a run of ASCII alphanumeric or non-ASCII bytes. All other bytes map to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "first_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "confidence": pa.float64(),
        "pinned": pa.bool_(),
    }
)
_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "licenses": pa.list_(_DETECTION_TYPE)})


def scan_licenses(
    documents: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    text_col: str = "text",
) -> DataFrame:
    """Add an ``n_words`` column and a ``licenses`` column of detections ordered by position.

    Each detection has a ``label``, a zero-based ``first_word``, ``start`` and exclusive ``end``
    offsets in code points, a ``confidence`` and a flag for whether its signature is ``pinned``.
    Overlapping matches are resolved by highest priority, then by longest match (so a match
    suppresses those it contains), then by signature order. Pinned matches are always kept.

    Texts are never truncated, and a null or empty text has no words and no licenses. Rows are
    scanned independently, so duplicate rows and nulls in other columns have no effect. Empty input
    gives an empty result. Existing columns with the same names as the outputs are overwritten.
    """
    get_matcher = cache_per_worker(
        documents.sparkSession, partial(SignatureMatcher, signatures)
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pa.array([get_matcher().scan(text) for text in encoded], _RESULT_TYPE)

    return expand_struct(
        documents,
        map_texts(scan_batch, from_arrow_type(_RESULT_TYPE).simpleString(), text_col),
    )


class _Match(NamedTuple):
    first_word: int
    end_word: int
    rule: int


class SignatureMatcher:
    """Matches text against compiled license signatures, indexed by keyword."""

    def __init__(self, signatures: Sequence[Signature] = SIGNATURES):
        self._signatures = signatures
        self._patterns = [
            re.compile(f" (?:{signature.pattern})(?= )") for signature in signatures
        ]
        self._rules_of: dict[bytes, list[int]] = {}
        for rule_id, signature in enumerate(signatures):
            for keyword in signature.keywords:
                self._rules_of.setdefault(keyword.encode(), []).append(rule_id)
        self._keywords = frozenset(self._rules_of)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and license detections for a UTF-8 encoded text."""
        normalized = text.translate(_BYTE_NORMALIZATION_TABLE)
        words = normalized.split()
        keywords = self._keywords.intersection(words)
        rule_ids = {
            rule_id for keyword in keywords for rule_id in self._rules_of[keyword]
        }
        if not rule_ids:
            return len(words), []
        selected = self._resolve(self._matches(words, rule_ids), len(words))
        return len(words), self._located(selected, normalized) if selected else []

    def _matches(self, words: list[bytes], rule_ids: set[int]) -> list[_Match]:
        joined = b" ".join([b"", *words, b""]).decode()
        matches = []
        for rule_id in rule_ids:
            word_index = char_offset = 0
            for regex_match in self._patterns[rule_id].finditer(joined):
                word_index += joined.count(" ", char_offset, regex_match.start())
                char_offset = regex_match.start()
                matches.append(
                    _Match(word_index, word_index + regex_match[0].count(" "), rule_id)
                )
        return matches

    def _resolve(self, matches: list[_Match], n_words: int) -> list[_Match]:
        def precedence_key(match: _Match) -> tuple[int, ...]:
            priority = self._signatures[match.rule].priority
            return (
                -priority,
                match.first_word - match.end_word,
                match.rule,
                match.first_word,
            )

        def get_labelled_words(match: _Match) -> set[tuple[str | None, int]]:
            label = self._signatures[match.rule].label
            return {
                (label, word_index)
                for word_index in range(match.first_word, match.end_word)
            }

        selected = [match for match in matches if self._signatures[match.rule].pinned]
        pinned_words = set().union(*map(get_labelled_words, selected))
        covered = np.zeros(n_words, bool)
        for match in sorted(matches, key=precedence_key):
            span_covered = covered[match.first_word : match.end_word]
            if not span_covered.any():
                span_covered[:] = True
                if self._signatures[match.rule].label and pinned_words.isdisjoint(
                    get_labelled_words(match)
                ):
                    selected.append(match)
        return sorted(selected)

    def _located(self, matches: list[_Match], normalized: bytes) -> list[tuple]:
        in_word = np.frombuffer(normalized.decode().encode("utf-32-le"), "<u4") != ord(
            " "
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        return [
            (
                signature.label,
                first,
                starts[first],
                ends[end - 1],
                signature.priority / 100,
                signature.pinned,
            )
            for first, end, rule_id in matches
            for signature in [self._signatures[rule_id]]
        ]
