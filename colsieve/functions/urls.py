"""Expressions for parsing URL query parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_query_params(url: Column | str) -> Column:
    """Split a URL's query string (between the first ``?`` and the fragment) on ``&``."""
    return F.split(F.regexp_extract(url, r"\A[^#?]*+\?([^#]*+)", 1), "&")


def percent_decode(value: Column) -> Column:
    """URL-decode a parameter value once, or return it unchanged if any escape is malformed."""
    is_malformed = value.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(is_malformed, value).otherwise(F.try_url_decode(value))
