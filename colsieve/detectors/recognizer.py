"""A single registry entry and the Spark SQL expressions that find its hits in prefiltered text."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from colsieve.detectors.base import DEFAULT_LANGUAGE
from colsieve.functions import checksums, sql
from colsieve.functions.jvm_regex import InvalidRegex
from colsieve.functions.matching import TEXT_COL, Matcher

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Recognizer:
    """Detects one entity type using either a regex with an optional checksum or a deny list.

    Deny list terms are inlined in the query. If the list grows with the data, join it to the
    texts with ``operators.mentions.find_term_matches`` instead.
    """

    recognizer_name: str
    entity_type: str
    score: float | None = 1.0
    regex: str | None = None
    check_kind: str | None = None
    deny_list: Sequence[str | None] | None = None
    context_words: Sequence[str | None] | None = None
    lang: str = DEFAULT_LANGUAGE
    origin: str = "custom"
    enabled: bool = True

    @cached_property
    def matcher(self) -> Matcher | None:
        """The matcher, or ``None`` if the regex is invalid or there is no regex and no terms."""
        if self.regex is None:
            terms = [term for term in self.deny_list or () if term]
            return Matcher.of_terms(terms) if terms else None
        try:
            return Matcher.of_regex(self.regex)
        except InvalidRegex as error:
            _log.warning(
                "recognizer %s matches nothing: %s", self.recognizer_name, error
            )
            return None

    @property
    def is_checked(self) -> bool:
        """Whether a match must pass a checksum to count as a hit. Always false for deny lists."""
        return self.regex is not None and self.check_kind is not None

    def accepts(self, match: str) -> str:
        """Return a SQL predicate for whether ``match`` passes validation and counts as a hit."""
        return checksums.passes_checksum(
            self.check_kind if self.is_checked else None, match
        )

    def occurs(self) -> str:
        """Return a SQL predicate for whether the text contains a match, ignoring the checksum."""
        return self.matcher.occurs(self.matcher.subject)

    def matches(self) -> str:
        """Return SQL for the array of matched strings. Evaluate only where ``occurs`` is true."""
        return self.matcher.matches(self.matcher.subject)

    def fires(self) -> str:
        """Return a SQL predicate for whether the text contains a hit."""
        if not self.is_checked:
            return self.occurs()
        has_valid_match = (
            f"exists({self.matches()}, _match -> {self.accepts('_match')})"
        )
        return sql.all_of([self.occurs(), has_valid_match])

    def hits(self) -> str:
        """Return SQL for the array of valid matches. Evaluate only where ``occurs`` is true."""
        if not self.is_checked:
            return self.matches()
        return f"filter({self.matches()}, _match -> {self.accepts('_match')})"

    def fires_in_context(self, word_count: int) -> str:
        """Return a SQL predicate for a hit within ``word_count`` words after a context word."""
        words = [
            w for w in self.context_words or () if w and w.isascii() and w.isalpha()
        ]
        if not words:
            return "false"
        word_re = f"(?i)(?<![a-z])(?:{'|'.join(words)})(?![a-z])"
        context_re = sql.string(
            rf"{word_re}(?:[^a-z]++[a-z]++){{0,{word_count - 1}}}+[^a-z]*+\z"
        )
        # Single pass over the matches, keeping only the trailing words in the accumulator. A null
        # accumulator means a hit was found in context.
        normalized = (
            "regexp_replace(concat(_seen, _step.gap, _step.found), '[^A-Za-z]+', ' ')"
        )
        segments = f"arrays_zip({self.matcher.gaps(TEXT_COL)}, {self.matches()})"
        aggregate_sql = f"""aggregate(
            CAST({segments} AS array<struct<gap: string, found: string>>), '',
            (_seen, _step) -> IF(
                concat(_seen, _step.gap) RLIKE {context_re} AND {self.accepts("_step.found")},
                NULL, substring_index({normalized}, ' ', {-word_count - 1})))"""
        has_context_word = f"{TEXT_COL} RLIKE {sql.string(word_re)}"
        return sql.all_of([self.occurs(), has_context_word, f"{aggregate_sql} IS NULL"])
