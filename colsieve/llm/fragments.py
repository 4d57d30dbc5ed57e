"""Tokenize each distinct fragment of a corpus once per worker instead of once per occurrence.

Common pre-tokenizers never merge a word with the whitespace or punctuation that follows it. Texts
can be split at these boundaries by inspecting bytes alone, and concatenating the fragments' tokens
gives the tokens of the full text. Each tokenizer is checked for this property at load time; if the
check fails, texts are not split.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colsieve.llm.ragged import (
    from_strings,
    to_id_lists,
    segment_sums,
    to_binaries,
    to_lists,
)

_CACHE_BYTES = 64 << 20
_OTHER, _SPACE, _PUNCTUATION = range(3)

# Covers every character class on both sides of every boundary type.
_PROBE_TEXT = "".join(
    map(
        "".join,
        product(
            ["ab", "É", "7", ".", "'", "語"],
            [" ", "  ", "\n", "\r\n", " \n ", "\t", " \u00a0", *string.punctuation],
            ["s", "é", "7", "."],
        ),
    )
)


class FragmentTokenizer:
    """Tokenizer that caches token ids per fragment and calls ``encode`` only on cache misses.

    ``pre_tokenize`` returns the pre-tokens within which ``encode`` applies merges. Texts are never
    split inside any of the ``special_tokens``.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], pa.ListArray],
        pre_tokenize: Callable[[str], Sequence],
        special_tokens: Iterable[str] = (),
        cache_bytes: int = _CACHE_BYTES,
    ):
        self._encode = encode
        self._cache_bytes = cache_bytes
        self._known = pa.array([], pa.string())
        self._ids = to_id_lists([])

        protected_chars = set("".join(special_tokens))
        self._kind = np.zeros(256, np.uint8)
        for byte_class, characters in (
            (_SPACE, string.whitespace),
            (_PUNCTUATION, string.punctuation),
        ):
            self._kind[[ord(c) for c in characters if c not in protected_chars]] = (
                byte_class
            )
        self._cut_after = _build_boundary_table()
        fragments = self._split(pa.array([_PROBE_TEXT]))[0].to_pylist()
        if list(chain.from_iterable(map(pre_tokenize, fragments))) != list(
            pre_tokenize(_PROBE_TEXT)
        ):
            self._kind[:] = _OTHER

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        ids, fragment_indices, offsets = self._look_up(texts)
        ordered_ids = ids.take(fragment_indices)
        return to_lists(ordered_ids.values, ordered_ids.offsets.to_numpy()[offsets])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        ids, fragment_indices, offsets = self._look_up(texts)
        return segment_sums(ids.value_lengths().to_numpy()[fragment_indices], offsets)

    def _split(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts into a flat array of fragments and return it with each text's offsets into it."""
        data, text_offsets = from_strings(texts)
        byte_classes = self._kind[data]
        candidates = np.flatnonzero(byte_classes[2:].astype(bool)) + 2
        allowed_classes = self._cut_after[
            data[candidates - 2].astype(np.uint16) << 8 | data[candidates - 1]
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = allowed_classes & byte_classes[candidates]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binaries(data, boundaries).view(pa.string()), boundaries.searchsorted(
            text_offsets
        )

    def _look_up(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return token ids per distinct fragment, each fragment's dictionary index, and text offsets."""
        fragments, offsets = self._split(texts)
        encoded = fragments.dictionary_encode()
        distinct = encoded.dictionary

        # Use the cache as the probe side to avoid building a hash table over it.
        batch_indices = pc.index_in(self._known, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            new_fragments = distinct.take(misses)
            new_ids = self._encode(
                new_fragments.to_numpy(zero_copy_only=False).tolist()
            )
            self._known = pa.concat_arrays([self._known, new_fragments])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        ids = self._ids.take(cache_indices)
        if self._known.nbytes + self._ids.nbytes > self._cache_bytes:
            self._known, self._ids = distinct, ids
        return ids, encoded.indices.to_numpy(), offsets


def _build_boundary_table() -> np.ndarray:
    """Map the two preceding bytes to a bitmask of the byte classes that start a new fragment.

    Whitespace starts a fragment after any non-whitespace character, and punctuation after a letter
    or digit. Letters that gain a combining mark when lowercased, such as the dotted capital I, are
    excluded from the punctuation rule.
    """
    table = np.full((256, 256), _SPACE, np.uint8)
    for character in map(chr, range(0x3001)):
        *leading_bytes, last_byte = character.encode()
        suffix_index = (leading_bytes[-1] if leading_bytes else slice(None), last_byte)
        if character.isspace():
            table[suffix_index] = _OTHER
        elif character.lower().isalnum() and len(leading_bytes) < 2:
            table[suffix_index] = _SPACE | _PUNCTUATION
    return table.ravel()
