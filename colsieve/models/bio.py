"""Decode BIO word tags such as ``B-PER``, ``I-PER`` and ``O`` into entity spans."""

from __future__ import annotations

from collections.abc import Iterable

from colsieve.models.tagger import Span

OUTSIDE = "O"

# Text index, word start and end offsets, tag and tag probability.
TaggedWord = tuple[int, int, int, str, float]


def tags_to_spans(text_count: int, words: Iterable[TaggedWord]) -> list[list[Span]]:
    """Group ordered words into spans per text, scoring each span by its mean word probability."""
    spans = [[] for _ in range(text_count)]
    open_span, word_count = None, 0
    for text_idx, start, end, tag, prob in words:
        if tag == OUTSIDE:
            open_span = None
            continue
        prefix, _, label = tag.rpartition("-")
        if open_span == (text_idx, label) and prefix not in ("B", "S"):
            start, _, _, mean_prob = spans[text_idx].pop()
            prob = (mean_prob * word_count + prob) / (word_count + 1)
            word_count = word_count + 1
        else:
            open_span, word_count = (text_idx, label), 1
        spans[text_idx].append((start, end, label, prob))
    return spans
