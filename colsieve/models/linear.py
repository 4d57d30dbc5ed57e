"""An NER tagger that classifies each word using hashed features of the word and its neighbours."""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from itertools import accumulate, chain, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa

from colsieve.models.bio import OUTSIDE, tags_to_spans
from colsieve.models.tagger import Span

ENTITY_TYPES = ("PERSON", "LOCATION", "ORGANIZATION")
TAGS = (
    OUTSIDE,
    *(f"{prefix}-{entity_type}" for entity_type in ENTITY_TYPES for prefix in "BI"),
)

_WORD, _SHAPE, _LAST2, _LAST3, _LAST4 = range(5)

# Each template is a word attribute and an offset relative to the word being classified.
FEATURE_TEMPLATES = (
    *((_WORD, offset) for offset in (-2, -1, 0, 1, 2)),
    *((_SHAPE, offset) for offset in (-2, -1, 0, 1, 2)),
    *((_LAST3, offset) for offset in (-1, 0, 1)),
    *((_LAST2, offset) for offset in (0, 1)),
    (_LAST4, 0),
)

# Number of hash buckets per attribute. Each template has its own block of feature indices.
_BUCKETS = {_WORD: 2_048, _SHAPE: 128, _LAST2: 256, _LAST3: 1_024, _LAST4: 2_048}
*_BLOCK_STARTS, FEATURE_COUNT = accumulate(
    (_BUCKETS[attr] for attr, _ in FEATURE_TEMPLATES), initial=0
)

_ACCENTS = r"\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}"
_TOKEN_PATTERN = re.compile(rf"\s*(?:[\w{_ACCENTS}]+|\S)")
_DIGIT_NORMALIZATION_TABLE = str.maketrans("123456789", "0" * 9)


@dataclass(frozen=True)
class WordBatch:
    """The words and punctuation marks of a batch of texts, with a row of features for each."""

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


def extract_word_features(texts: list[str]) -> WordBatch:
    """Split texts into words and extract features. Each block's first index is for padding."""
    tokenized = [
        _TOKEN_PATTERN.findall(text.rstrip().translate(_DIGIT_NORMALIZATION_TABLE))
        for text in texts
    ]
    text_idx = np.repeat(np.arange(len(texts)), [len(words) for words in tokenized])
    encoded = pa.array(chain.from_iterable(tokenized), pa.string()).dictionary_encode()
    descriptors = [_describe(word) for word in encoded.dictionary.to_pylist()]
    table = np.array(descriptors, np.int64).reshape(-1, 7)
    codes = encoded.indices.to_numpy()
    raw_length = table[codes, 0]
    length = table[codes, 1]
    bucket_counts = np.array(list(_BUCKETS.values()))
    attrs = (1 + table[:, 2:] % (bucket_counts - 1)).astype(np.int32).T[:, codes]
    cumulative_length = np.cumsum(raw_length)
    end = (
        cumulative_length
        - (cumulative_length - raw_length)[np.searchsorted(text_idx, text_idx)]
    )

    padding = max(abs(offset) for _, offset in FEATURE_TEMPLATES)
    attrs = np.pad(attrs, ((0, 0), (padding, padding)))
    padded_text_idx = np.pad(text_idx, padding, constant_values=-1)
    features = np.empty((len(FEATURE_TEMPLATES), len(codes)), np.int32)
    for block, (attr, offset) in enumerate(FEATURE_TEMPLATES):
        shifted = slice(padding + offset, padding + offset + len(codes))
        features[block] = _BLOCK_STARTS[block] + attrs[attr, shifted] * (
            padded_text_idx[shifted] == text_idx
        )
    return WordBatch(text_idx, end - length, end, features.T)


def _describe(raw_word: str) -> tuple[int, ...]:
    """Return a word's length with and without leading whitespace, and its attribute hashes."""
    word = raw_word.lstrip()
    normalized = unicodedata.normalize("NFKC", word)
    categories = "".join(
        category for category, _ in groupby(map(unicodedata.category, normalized))
    )
    shape = ("spaced" if len(word) < len(raw_word) else "joined") + categories
    normalized = normalized.lower()
    attrs = (normalized, shape, normalized[-2:], normalized[-3:], normalized[-4:])
    return len(raw_word), len(word), *(crc32(attr.encode()) for attr in attrs)


class LinearTagger:
    """Tag words using the weights of a multinomial logistic regression over ``TAGS``."""

    def __init__(self, weights: np.ndarray, intercepts: np.ndarray):
        self._weights = np.ascontiguousarray(weights.T, np.float32)
        self._intercepts = intercepts.astype(np.float32)

    def __call__(self, texts: list[str]) -> list[list[Span]]:
        words = extract_word_features(texts)
        logits = np.tile(self._intercepts, (len(words.features), 1))
        for feature in words.features.T:
            logits += self._weights.take(feature, axis=0)
        tags = logits.argmax(axis=1)
        # Words tagged O are only needed when they close an entity span.
        indices = np.flatnonzero((tags > 0) | (np.roll(tags, 1) > 0))
        probs = 1 / np.exp(
            logits[indices] - logits[indices, tags[indices]][:, None]
        ).sum(axis=1)
        columns = (words.text_no[indices], words.start[indices], words.end[indices])
        tagged = (*columns, np.array(TAGS, object)[tags[indices]], probs)
        return tags_to_spans(len(texts), zip(*(column.tolist() for column in tagged)))
