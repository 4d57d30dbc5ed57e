"""Compile regexes and term lists to Spark SQL expressions over a text column.

One pass of the JVM regex engine over a text costs about the same regardless of the pattern.
``prefilter_text`` therefore makes a single pass for all matchers, and each matcher then searches
only the remaining text.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsieve.functions import jvm_regex, sql
from colsieve.functions.jvm_regex import WORD_BOUNDARY, WORD_START, RegexFragment
from colsieve.functions.python_regex import (
    DEFAULT_TIMEOUT_SECONDS,
    TIMEOUT_CONFIG_KEY,
    search_in_python,
)

# Columns added by ``prefilter_text``.
TEXT_COL = "_text"
PREFILTERED_COL = "_screened"
SEARCH_RESULT_COL = "_searched"

_MAX_FLAT_ALTERNATIVES = 8
_MIN_RARITY = 2


@dataclass(frozen=True)
class Matcher:
    """Finds the leftmost, non-overlapping, non-empty matches of a regex.

    ``cue`` is the suffix used for prefiltering: the one that starts with the rarest characters,
    such as the part of an email regex from '@' onward. The methods take and return SQL strings.
    ``occurs`` is the cheapest; evaluate the others only on rows where it is true.
    """

    regex: RegexFragment
    cue: RegexFragment | None

    @classmethod
    def of_regex(cls, regex: str) -> Matcher:
        """Build a matcher from an ASCII-mode Python regex. Raises ``InvalidRegex`` if invalid."""
        translated, suffixes = jvm_regex.translate(regex)
        if not translated.is_safe:
            return PythonMatcher(translated, None, regex)
        return cls(translated, min(suffixes, key=_estimate_frequency, default=None))

    @classmethod
    def of_terms(cls, terms: Iterable[str]) -> Matcher:
        """Build a matcher for the longest literal term that has no adjacent word characters."""
        return cls.of_regex(rf"(?<!\w){_build_trie_regex(sorted(set(terms)))}(?!\w)")

    @property
    def subject(self) -> str:
        """The column to search: the prefiltered text if there is a cue, otherwise the full text."""
        return PREFILTERED_COL if self.cue else TEXT_COL

    def occurs(self, text: str) -> str:
        """Build a predicate for whether the text has a match, with the cheapest checks first."""
        conditions = [
            f"octet_length({text}) >= {self.regex.shortest}",
            *self._byte_search(text),
        ]
        if self.cue == self.regex or (self.cue and len(conditions) == 1):
            conditions.append(
                f"{text} RLIKE {sql.string(_build_prefilter_regex([self.cue]))}"
            )
        if self.cue != self.regex:
            conditions.append(f"{text} RLIKE {sql.string(self._search())}")
        return sql.all_of(conditions)

    def matches(self, text: str) -> str:
        """Return SQL for the matched substrings, in order."""
        return f"regexp_extract_all({text}, {sql.string(self._search())}, 2)"

    def gaps(self, text: str) -> str:
        """Return SQL for the substrings between each match and the previous one (or the start)."""
        return f"regexp_extract_all({text}, {sql.string(self._search())}, 1)"

    def _search(self) -> str:
        """Build a regex capturing a gap and the next match, tried only where a match can start."""
        first_chars = self.regex.first
        source = self.regex.source
        skip = f"(?>[^{_escape_chars(first_chars)}]*)" if first_chars else ""
        step = (
            r"(?s:\w+|.)"
            if source.startswith((WORD_START, WORD_BOUNDARY))
            else "(?s:.)"
        )
        return rf"(?d)\G({skip}(?>{step}{skip})*?)({source})"

    def _byte_search(self, text: str) -> list[str]:
        rarity, literal, count = max(
            (
                (n * sum(map(_estimate_rarity, part)), part, n)
                for part, n in self.regex.literals.items()
            ),
            default=(0, "", 0),
        )
        if rarity < _MIN_RARITY:
            return []
        conditions = [f"contains({text}, {sql.string(literal)})"]
        if count > 1:
            prefix = f"substring_index({text}, {sql.string(literal)}, {count})"
            conditions.append(f"octet_length({prefix}) < octet_length({text})")
        return conditions


@dataclass(frozen=True)
class PythonMatcher(Matcher):
    """Fallback matcher for regexes that could overflow the JVM stack.

    It reads the results of the Python search that ``prefilter_text`` runs. If that search failed
    for a row, the expressions raise an error rather than report no match.
    """

    pattern: str

    @property
    def name(self) -> str:
        return f"regex_{sha256(self.pattern.encode()).hexdigest()[:16]}"

    def could_occur(self, text: str) -> str:
        """Build a cheap predicate that rules out texts missing a required literal."""
        return sql.all_of(self._byte_search(text))

    def occurs(self, text: str) -> str:
        return f"(size({self.matches(text)}) > 0)"

    def matches(self, text: str) -> str:
        return self._found("matches")

    def gaps(self, text: str) -> str:
        return self._found("gaps")

    def _found(self, field: str) -> str:
        result_sql = (
            f"coalesce({SEARCH_RESULT_COL}.{self.name}.{field}, {sql.empty('string')})"
        )
        raise_sql = (
            f"raise_error(concat('a regex search failed: ', {SEARCH_RESULT_COL}.error))"
        )
        return f"IF({SEARCH_RESULT_COL}.error IS NULL, {result_sql}, {raise_sql})"


def search_error_sql(matchers: Iterable[Matcher]) -> str | None:
    """Return SQL for a row's search error (null on success), or ``None`` if no matcher can fail."""
    return (
        f"{SEARCH_RESULT_COL}.error"
        if any(isinstance(m, PythonMatcher) for m in matchers)
        else None
    )


def prefilter_text(
    df: DataFrame, text: Column, matchers: Collection[Matcher]
) -> DataFrame:
    """Add the text as ``TEXT_COL`` and, minus the words before the first cue, ``PREFILTERED_COL``.

    No match can start in the dropped words, so a matcher with a cue finds the same matches in both
    columns. Most texts contain no cue and are reduced to an empty string. If any matcher needs the
    Python fallback, its results are added as ``SEARCH_RESULT_COL``.
    """
    cues = [matcher.cue for matcher in matchers if matcher.cue]
    cue_position = (
        f"regexp_instr({TEXT_COL}, {sql.string(_build_prefilter_regex(cues))})"
        if cues
        else "0"
    )
    # The position is in UTF-16 code units. Used as a byte offset, it can never overshoot the cue.
    prefix = f"string(substr(binary({TEXT_COL}), 1, _cue - 1))"
    word_start = f"_cue - octet_length(substring_index({prefix}, ' ', -1))"
    remaining_text = (
        f"IF(_cue > 0, string(substr(binary({TEXT_COL}), {word_start})), '')"
    )
    with_cue_df = df.withColumn(TEXT_COL, text).selectExpr(
        "*", f"{cue_position} AS _cue"
    )
    prefiltered_df = with_cue_df.selectExpr(
        "* EXCEPT (_cue)", f"{remaining_text} AS {PREFILTERED_COL}"
    )
    if not (
        python_matchers := [
            matcher for matcher in matchers if isinstance(matcher, PythonMatcher)
        ]
    ):
        return prefiltered_df
    candidate_text = F.expr(
        f"IF({sql.any_of(m.could_occur(TEXT_COL) for m in python_matchers)}, {TEXT_COL}, NULL)"
    )
    timeout_seconds = float(
        df.sparkSession.conf.get(TIMEOUT_CONFIG_KEY, str(DEFAULT_TIMEOUT_SECONDS))
    )
    search_result = search_in_python(
        candidate_text, {m.name: m.pattern for m in python_matchers}, timeout_seconds
    )
    return prefiltered_df.withColumn(
        SEARCH_RESULT_COL, F.explode_outer(F.array(search_result))
    )


def may_match(matchers: Iterable[Matcher]) -> str:
    """Build a SQL predicate for whether ``prefilter_text`` left any text for the matchers."""
    subject_cols = sorted({matcher.subject for matcher in matchers})
    return sql.any_of(f"octet_length({column}) > 0" for column in subject_cols)


def _build_prefilter_regex(cues: Sequence[RegexFragment]) -> str:
    """Combine all cues into one regex led by a character class, which the JVM finds fastest."""
    sources = [cue.source for cue in cues]
    branches = [source for source in sources if not source.startswith(WORD_START)]
    word_branches = [
        source.removeprefix(WORD_START) for source in sources if source not in branches
    ]
    if word_branches:
        branches.append(f"{WORD_START}(?:{'|'.join(word_branches)})")
    first_chars = frozenset().union(*(cue.first for cue in cues))
    return f"(?d)[{_escape_chars(first_chars)}](?<=(?={'|'.join(branches)})(?s:.))"


def _estimate_rarity(char: str) -> float:
    """Return a heuristic score for how rare a character is in typical values."""
    if char == " ":
        return 0.5
    return 1 if char.islower() else 1.5 if char in ".,:_-" else 4


def _estimate_frequency(piece: RegexFragment) -> float:
    return sum(_estimate_rarity(char) ** -2 for char in piece.first)


def _escape_chars(chars: frozenset[str]) -> str:
    return jvm_regex.escape("".join(sorted(chars)))


def _build_trie_regex(terms: list[str]) -> str:
    """Build a longest-match-first trie regex from sorted terms, so that long lists stay fast."""
    if len(terms) <= _MAX_FLAT_ALTERNATIVES:
        return (
            "(?:" + "|".join(map(re.escape, sorted(terms, key=len, reverse=True))) + ")"
        )
    prefix = commonprefix(terms)
    suffixes = (term[len(prefix) :] for term in terms)
    branches = [
        re.escape(head) + _build_trie_regex([suffix[1:] for suffix in group])
        for head, group in groupby(suffixes, key=lambda suffix: suffix[:1])
    ]
    return f"{re.escape(prefix)}(?:{'|'.join(reversed(branches))})"
