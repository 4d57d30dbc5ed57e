"""Extract string values from JSON documents with an unknown schema.

Spark's JSON functions need a schema or one pass per nesting level, and they accept trailing text
after the closing brace. A small Arrow UDF parses any depth strictly in a single pass.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


def extract_json_strings(document: Column | str) -> Column:
    """Return a struct of the document's ``strings``, each with its ``json_path``, and ``problem``.

    Paths look like ``$.friends[].name``. Non-null input that is not a single valid JSON object
    yields no strings and an error message in ``problem``.
    """
    entry_type = pa.struct([("json_path", pa.string()), ("string_value", pa.string())])
    result_type = pa.struct(
        [("strings", pa.list_(entry_type)), ("problem", pa.string())]
    )

    @F.arrow_udf(
        "strings array<struct<json_path: string, string_value: string>>, problem string"
    )
    def read_json(documents: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
        return pa.array(
            [_read(decoder, text) for text in documents.to_pylist()], result_type
        )

    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in a filter.
    return read_json.asNondeterministic()(F.make_valid_utf8(document))


def _read(decoder: json.JSONDecoder, text: str | None) -> tuple[list, str | None]:
    if text is None:
        return [], None
    try:
        document = _decode(decoder, text)
    except ValueError:
        return [], "not valid JSON"
    return (
        (list(_iter_strings(document)), None)
        if isinstance(document, dict)
        else ([], "not an object")
    )


def _decode(decoder: json.JSONDecoder, text: str):
    try:
        return decoder.decode(text)
    except RecursionError:
        return _decode_iteratively(decoder, text)


def _decode_iteratively(decoder: json.JSONDecoder, text: str):
    """Decode deeply nested JSON without recursion.

    Each object or array is decoded at its closing bracket and replaced in its parent's text by
    the placeholder ``[n]``, where ``n`` is its index among the nodes decoded so far.
    """
    decoded, buffer_stack, position = [], [[]], 0

    def resolve_placeholder(value):
        return decoded[int(value[0])] if isinstance(value, list) else value

    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            buffer_stack[-1].append(text[position : token.start()])
            buffer_stack.append([])
            position = token.start()
        elif token[0] in "]}" and len(buffer_stack) > 1:
            node = decoder.decode(
                "".join([*buffer_stack.pop(), text[position : token.end()]])
            )
            for key in list(node) if isinstance(node, dict) else range(len(node)):
                node[key] = resolve_placeholder(node[key])
            buffer_stack[-1].append(f"[{len(decoded)}]")
            decoded.append(node)
            position = token.end()
    if len(buffer_stack) > 1:
        raise ValueError("a bracket is never closed")
    return resolve_placeholder(
        decoder.decode("".join([*buffer_stack[0], text[position:]]))
    )


def _iter_strings(document: dict) -> Iterator[tuple[str, str]]:
    stack = [("$", document)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, str):
            yield _replace_lone_surrogates(path), _replace_lone_surrogates(node)
        elif isinstance(node, dict):
            stack.extend((f"{path}.{key}", value) for key, value in node.items())
        elif isinstance(node, list):
            stack.extend((f"{path}[]", value) for value in node)


def _replace_lone_surrogates(text: str) -> str:
    return (
        text
        if text.isascii()
        else _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
