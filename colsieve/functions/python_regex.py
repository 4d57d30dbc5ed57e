"""Python fallback for regexes that could overflow the JVM stack on long input.

Python's engine keeps its backtracking state on the heap, so no input can overflow the stack. A
search that times out or runs out of memory fails only for the affected value.
"""

from __future__ import annotations

import re
import signal
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

TIMEOUT_CONFIG_KEY = "spark.colsieve.regexSeconds"
DEFAULT_TIMEOUT_SECONDS = 10

_SEARCH_RESULT_TYPE = pa.struct(
    {"matches": pa.list_(pa.string()), "gaps": pa.list_(pa.string())}
)


def search_in_python(
    text: Column, regexes: Mapping[str, str], timeout_seconds: float
) -> Column:
    """Return a struct with each named regex's ``matches`` and ``gaps``, or with an ``error``."""
    result_type = pa.struct(
        {"error": pa.string(), **dict.fromkeys(regexes, _SEARCH_RESULT_TYPE)}
    )
    compiled = {name: re.compile(regex, re.ASCII) for name, regex in regexes.items()}

    def search(value: str) -> dict:
        try:
            signal.setitimer(signal.ITIMER_VIRTUAL, timeout_seconds)
            try:
                return {
                    name: _found(pattern, value) for name, pattern in compiled.items()
                }
            finally:
                signal.setitimer(signal.ITIMER_VIRTUAL, 0)
        except (TimeoutError, MemoryError) as error:
            return {"error": type(error).__name__}

    @F.arrow_udf(from_arrow_type(result_type))
    def search_regexes(texts: pa.Array) -> pa.Array:
        signal.signal(signal.SIGVTALRM, _raise_timeout)
        return pa.array(
            [search(value) if value else {} for value in texts.to_pylist()], result_type
        )

    return search_regexes(F.make_valid_utf8(text))


def _found(pattern: re.Pattern, text: str) -> dict[str, list[str]]:
    matches, gaps, position = [], [], 0
    for match in pattern.finditer(text):
        if match[0]:
            matches.append(match[0])
            gaps.append(text[position : match.start()])
            position = match.end()
    return {"matches": matches, "gaps": gaps}


def _raise_timeout(*_) -> None:
    raise TimeoutError
