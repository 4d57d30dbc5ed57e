"""Document-level text statistics for any language with whitespace-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from colsieve.llm.ragged import from_strings, parts
from colsieve.llm.words import distinct, hash_ngrams, hash_words

# Byte classes whose relative frequency is computed for each text.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "line_breaks": "\n",
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "symbols": "#*$%&^~@+=\\",
    "markup": "|<>{}[]_/",
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "byte_entropy",
    *_BYTE_CLASSES,
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
)


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, with all zeros for texts without words.

    Fractions are square-root transformed to spread out the small values where texts differ most.
    """
    words, offsets = hash_words(texts)
    documents = zip(
        parts(*from_strings(texts)),
        parts(words, offsets),
        hash_ngrams(words, offsets, 3),
    )
    stats = np.zeros((len(texts), len(STATISTICS)), np.float32)
    for row, (doc_bytes, doc_words, trigrams) in zip(stats, documents):
        if len(doc_words):
            byte_freqs = np.bincount(doc_bytes, minlength=256) / len(doc_bytes)
            nonzero_freqs = byte_freqs[byte_freqs > 0]
            row[:2] = np.log([1 + len(doc_words), len(doc_bytes) / len(doc_words)])
            row[2] = -nonzero_freqs @ np.log2(nonzero_freqs)
            row[3:] = np.sqrt(
                [
                    *byte_freqs @ _BYTE_CLASS_MATRIX,
                    *_compute_repetition_stats(doc_bytes, doc_words, trigrams),
                ]
            )
    return stats


def _compute_repetition_stats(
    doc_bytes: np.ndarray, words: np.ndarray, trigrams: np.ndarray
) -> list[float]:
    sorted_words = np.sort(words)
    run_ends = np.flatnonzero(sorted_words[1:] != sorted_words[:-1])
    lines = [line for line in doc_bytes.tobytes().split(b"\n") if line.strip()]
    return [
        1 - (len(run_ends) + 1) / len(words),
        np.diff(np.concatenate([[-1], run_ends, [len(words) - 1]])).max() / len(words),
        np.count_nonzero(words[1:] == words[:-1]) / len(words),
        1 - len(distinct(trigrams)) / len(trigrams),
        1 - len(set(lines)) / len(lines),
    ]
