"""``catalog.schema.table`` glob patterns, where ``*`` matches any sequence of characters."""

from __future__ import annotations

import re
from dataclasses import dataclass

from colsieve.functions import sql
from colsieve.keys import TABLE_KEY


@dataclass(frozen=True)
class TablePattern:
    """A three-segment pattern. Each segment must match the entire name, case-sensitively."""

    catalog: str
    schema: str
    table: str

    @staticmethod
    def is_well_formed(pattern: str | None) -> bool:
        """Return whether the pattern has exactly three non-empty, dot-separated segments."""
        segments = (pattern or "").split(".")
        return len(segments) == 3 and all(segments)

    @classmethod
    def parse(cls, pattern: str) -> TablePattern:
        if not cls.is_well_formed(pattern):
            raise ValueError(
                f"expected a pattern like 'catalog.schema.*', got {pattern!r}"
            )
        return cls(*pattern.split("."))

    def condition(self) -> str:
        """Build a SQL predicate that selects rows whose table matches the pattern.

        Uses ``LIKE`` so that segments without wildcards are pushed down to the file scan.
        """
        segments = (self.catalog, self.schema, self.table)
        like_patterns = (
            re.sub("[%_!]", r"!\g<0>", segment).replace("*", "%")
            for segment in segments
        )
        return sql.all_of(
            f"{column} LIKE {sql.string(like)} ESCAPE '!'"
            for column, like in zip(TABLE_KEY, like_patterns)
        )


def segment_matches(segment: str, name: str) -> bool:
    """Return whether a pattern segment matches a catalog, schema or table name."""
    return (
        re.fullmatch(".*".join(map(re.escape, segment.split("*"))), name, re.DOTALL)
        is not None
    )
