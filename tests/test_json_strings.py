"""Tests that deeply nested JSON is parsed and validated as strictly as shallow JSON."""

from __future__ import annotations

from colsieve.functions.json_strings import extract_json_strings
from tests.helpers import plain, make_text_df

NESTING_DEPTH = 20_000


def read(spark, documents: list[str]) -> list[tuple]:
    result_df = make_text_df(spark, documents).select(extract_json_strings("text"))
    return [plain(row[0]) for row in result_df.collect()]


def nested(inner: str) -> str:
    return '{"a": [' * NESTING_DEPTH + inner + "]}" * NESTING_DEPTH


def test_deeply_nested_json_yields_same_strings_as_shallow_json(spark):
    inner = (
        r"""{"k": "lost", "k": ["]}\\", [0], {}], "n": [1e5, null], "q\"{": "\u00e9"}"""
    )
    [(shallow_strings, _), (deep_strings, error)] = read(spark, [inner, nested(inner)])
    assert error is None and len(shallow_strings) == 2
    assert deep_strings == tuple(
        ("$" + ".a[]" * NESTING_DEPTH + path[1:], value)
        for path, value in shallow_strings
    )


def test_malformed_deeply_nested_json_is_rejected(spark):
    malformed_fragments = ["[1,]", "{[]: 1}", "[}", "1 []", '"open', "NaN", "]"]
    documents = [
        *map(nested, malformed_fragments),
        nested("1")[:-1],
        nested("1") + "]",
        nested("1") + "{}",
    ]
    assert read(spark, documents) == [((), "not valid JSON")] * len(documents)
