"""An NER tagger that matches terms from a lexicon table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from string import ascii_letters, digits

import ahocorasick
from pyspark.sql import DataFrame

from colsieve.limits import MAX_LEXICON_TERMS
from colsieve.models.tagger import NameModel, Span
from colsieve.sources.settings import read_settings

_WORD_CHARS = frozenset(ascii_letters + digits + "_")


def lexicon_model(lexicon: DataFrame) -> NameModel:
    """Build a model from the lexicon's ``term``, ``ner_label`` and ``confidence`` columns.

    Every worker holds the whole lexicon in memory. If the term list grows with the data, join it
    to the texts with ``operators.mentions.find_term_matches`` instead.
    """
    entries = lexicon.where("term != ''").select("term", "ner_label", "confidence")
    rows = [tuple(row) for row in read_settings(entries, MAX_LEXICON_TERMS)]
    return NameModel("LexiconTagger", partial(LexiconTagger, rows))


class LexiconTagger:
    """Tag the leftmost-longest, non-overlapping term matches with no adjacent word character."""

    def __init__(self, entries: Iterable[tuple[str, str, float]]):
        self._terms = ahocorasick.Automaton()
        for term, label, confidence in entries:
            self._terms.add_word(term, (len(term), label, confidence))
        self._terms.make_automaton()

    def __call__(self, texts: list[str]) -> list[list[Span]]:
        if not len(self._terms):
            return [[] for _ in texts]
        return [self._spans(text) for text in texts]

    def _spans(self, text: str) -> list[Span]:
        matches = []
        for last_idx, (length, label, confidence) in self._terms.iter(text):
            start, end = last_idx + 1 - length, last_idx + 1
            if text[end : end + 1] not in _WORD_CHARS and (
                start == 0 or text[start - 1] not in _WORD_CHARS
            ):
                matches.append((start, end, label, confidence))
        if len(matches) < 2:
            return matches
        matches.sort(key=lambda span: (span[0], -span[1]))
        spans = matches[:1]
        for span in matches[1:]:
            if span[0] >= spans[-1][1]:
                spans.append(span)
        return spans
