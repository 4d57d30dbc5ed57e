"""Tests that token counting, encoding and decoding match the reference tokenizer libraries."""

from __future__ import annotations

import json
import random
import string
import sys
from unittest.mock import patch

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from colsieve.llm.byte_bpe import ByteBpe, Vocabulary
from colsieve.llm.corpus import resolve_tokenizer_path
from colsieve.llm.fragments import FragmentTokenizer
from colsieve.llm.perfect_hash import PerfectHash
from colsieve.llm.pre_tokens import PreTokenizer
from colsieve.llm.token_counts import ArrayMerger, count_tokens
from colsieve.llm.token_ids import LibraryTokenizer
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import library_encoder
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    parts = [
        *"aaetsAZ019   \n\t'.,!=<|_",
        *"éàß×©語😀\u0338\u0301  \u3000\x85",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3_000)]
    latin_chars = [*map(chr, range(0x41, 0x260)), *" " * 150]
    texts += ["".join(rng.choices(latin_chars, k=100)) for _ in range(300)]
    texts += ["".join(f" {c}. a{c}'s {c}  {c}\n" for c in map(chr, range(0x3100)))]
    texts += [
        prose(rng, 40_000),
        prose(rng, 3_000).replace(" ", ""),
        "=" * 999,
        " " * 500 + "x",
    ]
    return [*EDGE_CASE_ROWS, *enumerate(texts, 100)]


ROWS = make_edge_case_rows()
TEXTS = [text or "" for _, text in ROWS]


def definition(name: str) -> dict:
    return json.loads(resolve_tokenizer_path(name).read_text("utf-8"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(name):
    tokenizer = LibraryTokenizer(json.dumps(definition(name)))
    texts = pa.array(TEXTS)
    ids = [
        *tokenizer.encode(texts[:1_500]).to_pylist(),
        *tokenizer.encode(texts[1_500:]).to_pylist(),
    ]
    assert ids == [*map(library_encoder(name), TEXTS)]


def test_falls_back_to_full_text_encoding_with_add_prefix_space():
    prefix_space_config = definition("byte_bpe_50k.json")
    prefix_space_config["pre_tokenizer"]["add_prefix_space"] = True
    expected_encodings = Tokenizer.from_str(
        json.dumps(prefix_space_config)
    ).encode_batch(TEXTS[:200])
    ids = LibraryTokenizer(json.dumps(prefix_space_config)).encode(
        pa.array(TEXTS[:200])
    )
    assert ids.to_pylist() == [encoding.ids for encoding in expected_encodings]


def test_vectorized_merge_matches_library_on_cache_overflow():
    merger = ArrayMerger(definition("byte_bpe_50k.json"))
    tokenizer = FragmentTokenizer(
        merger.encode, merger.pre_tokenize, merger.special, 30_000
    )
    batches = (
        tokenizer.encode(pa.array(TEXTS[i : i + 300]))
        for i in range(0, len(TEXTS), 300)
    )
    ids = [token_ids for batch in batches for token_ids in batch.to_pylist()]
    assert ids == [*map(library_encoder("byte_bpe_50k.json"), TEXTS)]


def test_long_word_is_merged_correctly_in_few_passes():
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=300_000))
    merger = ArrayMerger(definition("byte_bpe_50k.json"))
    with patch.object(
        merger, "_pair_ranks", wraps=merger._pair_ranks
    ) as pair_ranks_spy:
        assert merger.encode([word]).to_pylist() == [
            library_encoder("byte_bpe_50k.json")(word)
        ]
    assert pair_ranks_spy.call_count < 200


def test_pre_tokenizer_matches_library_across_unicode():
    reference = Tokenizer.from_file(
        str(resolve_tokenizer_path("byte_bpe_50k.json"))
    ).pre_tokenizer
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(map(chr, code_points))
    expected = [
        text[start:end].encode() for _, (start, end) in reference.pre_tokenize_str(text)
    ]
    assert PreTokenizer()(text) == expected


def test_count_tokens_on_edge_case_rows(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    encode = library_encoder("byte_bpe_50k.json")
    counts_df = count_tokens(documents(spark, ROWS, "n_tokens"), path)
    expected = [
        (i, text, len(encode(text)), len((text or "").encode())) for i, text in ROWS
    ]
    assert_rows_equal(counts_df, expected)
    assert count_tokens(documents(spark, []), path).collect() == []


def test_array_merger_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        ArrayMerger(definition("word_bpe_49k.json"))
    reversed_merges_config = definition("byte_bpe_50k.json")
    reversed_merges_config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="parts"):
        ArrayMerger(reversed_merges_config)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark):
    codec = ByteBpe(spark, resolve_tokenizer_path(BPE_RANKS_FILE))
    encode = library_encoder(BPE_RANKS_FILE)
    df = documents(spark, ROWS, "token_ids")
    expected = [(i, text, encode(text), (text or "").encode()) for i, text in ROWS]
    assert_rows_equal(codec.round_trip(df), expected)
    encoded_df = df.withColumn("token_ids", codec.encode("text"))
    assert_rows_equal(
        encoded_df.withColumn("decoded", codec.decode("token_ids")), expected
    )
    assert codec.round_trip(documents(spark, [])).collect() == []


def test_codec_handles_invalid_input(spark):
    codec = ByteBpe(spark, resolve_tokenizer_path(BPE_RANKS_FILE))
    id_lists = [[0, 0], [], None, [0, None], [-1], [10**6]]
    decoded_df = spark.createDataFrame(zip(id_lists), "ids array<int>").select(
        codec.decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"!!",
        b"",
        None,
        None,
        None,
        None,
    ]
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF') AS text")
    assert codec.round_trip(invalid_df).first().decoded == "a\ufffd".encode()


def test_exact_vocabulary_match_takes_precedence_over_merges():
    vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"xyz": 300, b"aa": 256}
    )
    assert vocabulary.encode(b"xyz") == [300]
    assert vocabulary.encode(b"xyzaaa") == [*b"xyz", 256, *b"a"]


@pytest.mark.parametrize("size", [1, 2, 7, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = [str(i).encode() for i in range(size)]
    table = PerfectHash(keys)
    assert sorted(map(table.slot, keys)) == list(range(size))
    assert 0 <= table.slot(b"stranger") < size
