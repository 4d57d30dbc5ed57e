"""Small text expressions shared by the scans."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def context_text() -> Column:
    """Format a value as ``'<table> <column>: <value>'`` to give the detector context."""
    return F.expr("concat(table_name, ' ', column_name, ': ', string_value)")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def shape(text: Column | str) -> Column:
    """Return the format mask: 'A' for A-Z, 'a' for a-z, '9' for 0-9, other characters unchanged."""
    return F.translate(
        text,
        ascii_uppercase + ascii_lowercase + "0123456789",
        "A" * 26 + "a" * 26 + "9" * 10,
    )


def outline(text: Column | str) -> Column:
    """Return a coarser format mask that collapses each run to 'A', 'a' or '9', in any script."""
    for pattern, symbol in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{Nd}+", "9"),
    ):
        text = F.regexp_replace(text, pattern, symbol)
    return text


def digest(key: Column | str) -> Column:
    """Return the MD5 hex digest of the key as a string, for deterministic pseudorandom ordering."""
    return F.md5((F.col(key) if isinstance(key, str) else key).cast("string"))
