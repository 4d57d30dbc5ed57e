"""Detect and redact credentials in text using known formats and entropy.

A long run of characters from one class is a candidate. Its Shannon entropy is computed over a sliding
window, updated incrementally from the counts of the incoming and outgoing characters. A candidate is
a secret if its maximum window entropy reaches the threshold and it does not match the allow list.

All logic uses row-level Spark expressions, so it needs no shuffle and no Python on the executors.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsieve.llm.columns import (
    let,
    prefix_scan,
    struct_of,
    sanitize_text,
    expand_struct,
)


@dataclass(frozen=True)
class SecretFormat:
    """A known secret format, detected as the leftmost non-overlapping matches of ``pattern``.

    Capture ``group`` must have at least ``least_length`` characters. ``hint`` is a cheaper prefilter
    regex; texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    hint: str
    group: int = 0
    least_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Matches runs of ``alphabet`` in which any ``window`` reaches ``least_entropy`` bits per character."""

    kind: str
    alphabet: str
    window: int
    least_entropy: float


SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        "([A-Za-z0-9+/_.=-]+)",
        r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}""",
        group=2,
        least_length=8,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{12,}", "AKIA"),
    SecretFormat("hex", "[0-9a-f]{32,}", "[0-9a-f]{32}"),
)

# Each threshold is about 2.5 standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 2.9),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 20, 3.35),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.65
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"\A[0-9+/_-]++\z",  # numbers and dates
    r"\A[a-z+/_-]++\z|\A[A-Z+/_-]++\z",  # all-lowercase or all-uppercase words and paths
    r"\A(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,5}(?![a-z])|[+/_-])++[0-9]{0,4}\z",  # code identifiers
    r"\A[/_-]?(?:(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]{0,4}+(?:[/_-]|\z))++\z",  # slugs with numbers
    r"(?i)\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z",  # UUIDs
    r"\Asha(?:1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|changeme|xxxxxx|abcdefgh|01234567|12345678",  # placeholders
)

_MATCHES_TYPE = "array<struct<start: int, end: int, value: string>>"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class SecretScanner:
    """Scan text for secrets by known format and by entropy.

    Matches of ``formats`` are always reported; entropy matches are dropped if another span contains
    them. ``allow_list`` holds regexes that exclude a candidate if they match anywhere in it. Offsets
    are in code points and ends are exclusive. Texts are never truncated, and a null or empty text
    has no secrets. Rows are scanned independently, so duplicate rows and nulls in other columns do
    not affect the result, and empty input produces empty output.
    """

    formats: Sequence[SecretFormat] = SECRET_FORMATS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace ``secrets``: (``kind``, ``start``, ``end``) spans sorted by start, then kind."""
        return expand_struct(
            documents, struct_of(secrets=let(sanitize_text(text), self._spans))
        )

    def redact(
        self,
        documents: DataFrame,
        text: str = "text",
        mark: str = "[REDACTED]",
        length: str | None = None,
    ) -> DataFrame:
        """Replace each contiguous range of secrets with one ``mark`` and update the ``length`` column.

        Rows without secrets, including those with null text, are left unchanged.
        """

        def redact_text(clean_text: Column) -> Column:
            return let(
                self._spans(clean_text),
                lambda spans: F.when(
                    F.size(spans) > 0, _redact_spans(clean_text, spans, mark)
                ),
            )

        def build_updates(new_text: Column) -> Column:
            updates = {text: new_text} | (
                {length: F.length(new_text)} if length else {}
            )
            return struct_of(
                **{name: F.coalesce(value, name) for name, value in updates.items()}
            )

        return expand_struct(
            documents, let(let(sanitize_text(text), redact_text), build_updates)
        )

    def _spans(self, text: Column) -> Column:
        span_arrays = [
            _ranked(_find_format_matches(text, fmt), rank)
            for rank, fmt in enumerate(self.formats)
        ]
        if self.classes:
            span_arrays.append(self._random_spans(text))
        kinds = F.lit([detector.kind for detector in (*self.formats, *self.classes)])
        reported = let(F.sort_array(F.concat(*span_arrays)), self._without_covered)
        sortable = F.transform(
            reported, lambda s: struct_of(start=s.start, rank=s.rank, end=s.end)
        )
        return F.transform(
            F.sort_array(sortable),
            lambda span: struct_of(
                kind=F.get(kinds, span.rank), start=span.start, end=span.end
            ),
        )

    def _random_spans(self, text: Column) -> Column:
        """Find high-entropy spans. One pass extracts the long runs, and each class scans only those."""
        allow_regex = (
            "|".join(f"(?:{pattern})" for pattern in self.allow_list) or "(?!)"
        )

        def find_class_spans(
            run: Column, char_class: CharacterClass, rank: int
        ) -> Column:
            high_entropy = F.filter(
                _matches(
                    run.value, _build_run_regex(char_class.alphabet, char_class.window)
                ),
                lambda match: ~match.value.rlike(allow_regex)
                & (
                    max_window_entropy(
                        match.value, char_class.alphabet, char_class.window
                    )
                    >= char_class.least_entropy
                ),
            )
            return _ranked(high_entropy, rank, run.start)

        def scan_run(run: Column) -> Column:
            ranked_classes = enumerate(self.classes, len(self.formats))
            return F.concat(
                *(
                    find_class_spans(run, char_class, rank)
                    for rank, char_class in ranked_classes
                )
            )

        alphabet = "".join(char_class.alphabet for char_class in self.classes)
        runs = _matches(
            text,
            _build_run_regex(
                alphabet, min(char_class.window for char_class in self.classes)
            ),
        )
        return F.flatten(
            F.transform(
                F.filter(runs, lambda run: ~run.value.rlike(allow_regex)), scan_run
            )
        )

    def _without_covered(self, spans: Column) -> Column:
        """Drop entropy spans that are contained in another span.

        Spans are sorted by start, then longest first, so only earlier spans need to be checked.
        """

        def filter_spans(running_max_end: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span.rank < len(self.formats))
                | (i == 0)
                | (span.end > F.get(running_max_end, i - 1)),
            )

        return let(prefix_scan(spans.end, F.greatest), filter_spans)


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits per character, of any ``window`` in a string of ``alphabet``.

    For character counts c, the entropy is log2(window) - sum(c log2 c) / window. The sum is updated
    incrementally, two terms per step. The counts are stored as the code points of a string, so that
    one count can be updated without looping over the others.
    """
    if not 0 < window < 256:
        raise ValueError(f"a window must have between 1 and 255 characters: {window}")
    terms = [count * math.log2(count or 1) for count in range(window + 1)]

    def update_count(histogram: Column, symbol: Column, delta: int) -> Column:
        count = F.ascii(F.substring(histogram.counts, symbol, 1))
        term_lookup = F.lit(terms)
        return struct_of(
            counts=F.overlay(histogram.counts, F.char(count + delta), symbol),
            total=histogram.total
            + F.get(term_lookup, count + delta)
            - F.get(term_lookup, count),
        )

    def slide_window(state: Column, step: Column) -> Column:
        def update_minimum(histogram: Column) -> Column:
            min_total = F.least(state.lowest, F.when(step.full, histogram.total))
            return struct_of(tally=histogram, lowest=min_total)

        after_eviction = F.nvl2(
            step.leaving, update_count(state.tally, step.leaving, -1), state.tally
        )
        return let(
            let(
                after_eviction,
                lambda histogram: update_count(histogram, step.entering, 1),
            ),
            update_minimum,
        )

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: struct_of(
                entering=symbol,
                leaving=F.get(symbols, i - window),
                full=i >= window - 1,
            ),
        )

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.position(char, F.lit(alphabet))
    )
    empty_histogram = struct_of(
        counts=F.repeat(F.char(F.lit(0)), len(alphabet)), total=F.lit(0.0)
    )
    initial_state = struct_of(tally=empty_histogram, lowest=F.lit(terms[window]))
    min_total = F.aggregate(
        let(symbols, build_steps),
        initial_state,
        slide_window,
        lambda state: state.lowest,
    )
    return math.log2(window) - min_total / window


def _build_run_regex(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _find_format_matches(text: Column, secret_format: SecretFormat) -> Column:
    matches = _matches(text, secret_format.pattern)
    if secret_format.least_length:
        matches = F.filter(
            matches,
            lambda match: F.length(
                F.regexp_extract(
                    match.value, secret_format.pattern, secret_format.group
                )
            )
            >= secret_format.least_length,
        )
    return F.when(text.rlike(secret_format.hint), matches).otherwise(
        F.array().cast(_MATCHES_TYPE)
    )


def _matches(text: Column, pattern: str) -> Column:
    """Return each regex match with its offsets, derived from the cumulative match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values,
            prefix_scan(strides, operator.add),
            lambda value, end: struct_of(
                start=end - F.length(value), end=end, value=value
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(
            F.array().cast(_MATCHES_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _ranked(matches: Column, rank: int, offset: Column | int = 0) -> Column:
    """Convert matches to spans that sort by start, then longest first, then by the rank of their kind."""
    return F.transform(
        matches,
        lambda match: struct_of(
            start=match.start + offset,
            shortness=match.start - match.end,
            rank=F.lit(rank),
            end=match.end + offset,
        ),
    )


def _redact_spans(text: Column, spans: Column, mark: str) -> Column:
    """Redact the spans by joining the gaps between them with ``mark``.

    Gaps are sliced from fixed-width UTF-32, so slicing does not have to scan from the start. The
    decoder drops a leading byte order mark, so one is prepended to each gap.
    """

    def extract_gaps(inputs: Column) -> Column:
        def extract_gap(start: Column, i: Column) -> Column:
            next_start = F.get(spans, i).start
            end = F.nvl(next_start, (F.length(inputs.wide) / 4).cast("int"))
            gap_bytes = F.substring(inputs.wide, 4 * start + 1, 4 * (end - start))
            decoded = F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")
            return F.when((i == 0) | next_start.isNull() | (end > start), decoded)

        return F.transform(F.concat(F.array(F.lit(0)), inputs.reach), extract_gap)

    gap_inputs = struct_of(
        wide=F.encode(text, "UTF-32"), reach=prefix_scan(spans.end, F.greatest)
    )
    return F.array_join(let(gap_inputs, extract_gaps), mark)
