"""Helpers for building expressions as SQL strings.

A compiled registry contains hundreds of operators. Passing it to Spark as one SQL string takes a
single JVM call, whereas building the same tree from ``Column`` objects takes a second or more.
"""

from __future__ import annotations

from collections.abc import Iterable


def string(value: str) -> str:
    """Hex-encode a string literal so quotes, backslashes, ``${variable}`` and configs are safe."""
    return f"string(X'{value.encode().hex()}')"


def float32(value: float | None) -> str:
    """Return a 32-bit float literal."""
    return "float(NULL)" if value is None else f"float('{float(value)}')"


def name(column: str) -> str:
    """Quote a column name as an identifier, so that dots and spaces are treated literally."""
    return "`" + column.replace("`", "``") + "`"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND, short-circuiting from left to right."""
    return "(" + (" AND ".join(conditions) or "true") + ")"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, short-circuiting from left to right."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def empty(element_type: str) -> str:
    """Return an empty array of the given element type."""
    return f"CAST(array() AS array<{element_type}>)"


def concat(arrays: Iterable[str], element_type: str) -> str:
    """Concatenate the arrays, or return a typed empty array if there are none."""
    parts = list(arrays)
    return f"concat({', '.join(parts)})" if parts else empty(element_type)


def first_matching_element(cases: Iterable[tuple[str, str]], element_type: str) -> str:
    """Return an array with the element of the first true ``(condition, element)`` case, if any."""
    branches = " ".join(
        f"WHEN {condition} THEN array({element})" for condition, element in cases
    )
    return f"CASE {branches} ELSE {empty(element_type)} END"


def matching_elements(cases: Iterable[tuple[str, str]], element_type: str) -> str:
    """Return an array with the elements of all true ``(condition, element)`` cases."""
    return concat(
        (first_matching_element([case], element_type) for case in cases), element_type
    )
