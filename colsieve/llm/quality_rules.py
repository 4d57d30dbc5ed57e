"""Filter out low-quality documents with interpretable rules, some fixed and some learned from labels.

Counts and rules are row-level Spark expressions, so they need no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsieve.llm.columns import let, struct_of, sanitize_text, expand_struct
from colsieve.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules

BASE_RULES = (
    Rule((Condition("n_words", "<", 50),)),
    Rule((Condition("repeat_word_share", ">", 0.5),)),
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NGRAM_SIZE = 3

# Ratios that rules can test in addition to the word count, as (numerator, denominator).
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


@dataclass(frozen=True)
class QualityRules:
    """A decision list: the first matching rule rejects a document, which is kept if none matches.

    Texts are never truncated. All counts and ratios are 0 for a null or empty text, so the base
    rules reject it. Threshold comparisons are strict. Rows are evaluated independently, so duplicate
    rows and nulls in other columns do not affect the result, and empty input produces empty output.
    """

    learned: Sequence[Rule] = ()
    base: Sequence[Rule] = BASE_RULES

    def apply(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``text_counts`` columns, ``base_failed``, ``kept`` and ``failed_rule``."""
        rules = [*self.base, *self.learned]
        counts_df = expand_struct(documents, text_counts(text))
        rule_index = first_matching_rule(rules, build_measures(F.col))
        return counts_df.withColumns(
            {
                "base_failed": F.coalesce(rule_index < len(self.base), F.lit(False)),
                "kept": rule_index.isNull(),
                "failed_rule": F.get(
                    F.lit([*map(str, rules)]).cast("array<string>"), rule_index
                ),
            }
        )

    def filter(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Return the documents that no rule rejects, with columns unchanged."""
        rules = [*self.base, *self.learned]
        rule_index = let(
            text_counts(text),
            lambda c: first_matching_rule(rules, build_measures(c.getField)),
        )
        return documents.where(rule_index.isNull())


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 20_000,
    base: Sequence[Rule] = BASE_RULES,
) -> QualityRules:
    """Learn rules to reject low-quality documents (``label`` 0 rather than 1) that pass ``base``.

    At most ``sample_size`` labelled documents are sampled by a hash of ``doc_id``, which bounds both
    the label broadcast and the rows collected to the driver. No rules are learned if there are no
    labels.
    """
    valid_labels = labels.where("label IN (0, 1)").select("doc_id", "label")
    sort_keys = (F.xxhash64("doc_id"), "doc_id", "label")
    matched_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
    sampled_labels = F.broadcast(matched_labels.orderBy(*sort_keys).limit(sample_size))
    sampled_df = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    evaluated_df = QualityRules(base=base).apply(sampled_df)
    measures = build_measures(F.col)
    train_df = (
        evaluated_df.where("kept")
        .withColumns(measures)
        .select("doc_id", "label", *measures)
    )
    # Limit again, since duplicate ids can fan out the join beyond the sample size.
    rows = train_df.orderBy(*sort_keys, *measures).take(sample_size)
    columns = (
        np.array([row[1:] for row in rows], float).reshape(-1, len(measures) + 1).T
    )
    return QualityRules(
        tuple(learn_rules(dict(zip(measures, columns[1:])), columns[0] == 0)), base
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the full text. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: words, and the code points in them
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, ``n_digits`` and ``n_punctuation``
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once
    """

    def build_counts(words: Column, lines: Column, special_chars: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(special_chars, f"[^{char_class}]+", ""))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
            "n_punctuation": count_chars(".,;:!?"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct_of(**{name: count.cast("long") for name, count in counts.items()})

    def tokenize_and_count(clean_text: Column) -> Column:
        tokens = struct_of(
            words=F.regexp_extract_all(clean_text, F.lit(_WORD_PATTERN), 0),
            lines=F.filter(
                F.split(clean_text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
            # Strip lowercase letters and spaces so that the text is cheap to scan repeatedly.
            marks=F.regexp_replace(clean_text, "[a-z ]+", ""),
        )
        return let(tokens, lambda t: build_counts(t.words, t.lines, t.marks))

    return let(sanitize_text(text), tokenize_and_count)


def build_measures(get_count: Callable[[str], Column]) -> dict[str, Column]:
    """Build the measures that rules can test, given a lookup of ``text_counts`` fields by name."""
    ratios = {
        name: get_count(numerator) / F.greatest(get_count(denominator), F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return {"n_words": get_count("n_words"), **ratios}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting by hash finds the candidates, and only those few are then sorted and compared by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_NGRAM_SIZE)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(
            start.cast("long")
        )

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct_of(text=F.concat_ws(" ", *get_ngram(start)), start=start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_NGRAM_SIZE)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE), pack_hash_and_start
    )
    candidates = F.transform(
        _find_duplicates(keys, lambda key: F.shiftright(key, 32)), resolve_ngram
    )
    duplicates = _find_duplicates(candidates, lambda candidate: candidate.text)
    n_covered = let(F.sort_array(duplicates.start), count_covered_words)
    return F.when(F.size(words) > _NGRAM_SIZE, n_covered).otherwise(0)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all elements whose key is not unique. Sorting the elements must order them by key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
