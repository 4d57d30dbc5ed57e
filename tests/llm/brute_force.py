"""Reference implementations of the corpus operators, using brute force or tokenizer libraries."""

from __future__ import annotations

import re
import struct
import zlib
from base64 import b64decode
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cache
from itertools import combinations

import tiktoken
from tokenizers import Tokenizer

from colsieve.llm.corpus import resolve_tokenizer_path
from colsieve.llm.pre_tokens import BYTE_LEVEL_PATTERN


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = words(ascii_lower(text))
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def groups(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each node's connected component id (the smallest member id) and its degree."""
    components = [{i} for i in range(len(ids))]
    degrees = Counter()
    for a, b in combinations(range(len(ids)), 2):
        if None not in (ids[a], ids[b]) and is_linked(a, b):
            degrees.update((a, b))
            if components[a] is not components[b]:
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    return [(min(ids[m] for m in components[i]), degrees[i]) for i in range(len(ids))]


def jaccard_groups(
    rows: Sequence[tuple], width: int = 5, percent: int = 75
) -> list[tuple]:
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], width) for row in rows]

    def is_similar(a: int, b: int) -> bool:
        overlap = len(sets[a] & sets[b])
        return 0 < 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)

    return [
        (i, len(shingle_set), *group)
        for i, shingle_set, group in zip(ids, sets, groups(ids, is_similar))
    ]


def text_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_common_notices(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    """Return the word count and (word index, label) matches of the three most common notices."""
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = {
        "mit": ["under", "the", "mit", "license"],
        "apache-2": ["apache", "license", "version", "2"],
        "cc-by-nc": ["cc", "by", "nc"],
    }
    return len(tokens), [
        (i, label)
        for i in range(len(tokens))
        for label, phrase in phrases.items()
        if tokens[i : i + len(phrase)] == phrase
    ]


def find_formatted_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def library_encoder(name: str) -> Callable[[str | None], list[int]]:
    path = resolve_tokenizer_path(name)
    if path.suffix == ".json":
        tokenizer = Tokenizer.from_file(str(path))
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def crc32(ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def split_into_chunks(rows: Sequence[tuple], capacity: int) -> list[tuple]:
    """Return (doc id, chunk index, start, length, checksum) for every chunk to pack."""
    encode = library_encoder("word_bpe_49k.json")
    chunks = []
    for doc_id, text, *_ in rows:
        ids = [*encode(text), 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), crc32(chunk)))
    return chunks


def count_sequences(placements: Sequence[tuple[int, int, int]], capacity: int) -> int:
    """Count sequences from (sequence, offset, length) tuples; raise on gap, overlap or overflow."""
    sequence_lengths = Counter()
    for sequence, offset, length in sorted(placements):
        if offset != sequence_lengths[sequence] or offset + length > capacity:
            raise AssertionError(
                f"a piece does not fit at {offset} of sequence {sequence}"
            )
        sequence_lengths[sequence] += length
    return len(sequence_lengths)
