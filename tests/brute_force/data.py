"""An in-memory dataset loaded from Parquet files, with naive reference detectors."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict, namedtuple
from functools import cache
from pathlib import Path
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

CRM_TABLES = (
    "member_snapshots",
    "receipt_lines",
    "service_notes",
    "web_visits",
    "point_balances",
)
WORD_CHARS = set(ascii_letters + digits + "_")
LABEL_TO_ENTITY_TYPE = {
    "LOC": "LOCATION",
    "LOCATION": "LOCATION",
    "PER": "PERSON",
    "PERSON": "PERSON",
    "ORG": "ORGANIZATION",
}

Hit = namedtuple("Hit", "source entity_type score start end text")


class Value(namedtuple("Value", "column text row")):
    @property
    def table(self):
        return self.column[:3]

    @property
    def named(self):
        return (
            None
            if self.text is None
            else f"{self.column[2]} {self.column[3]}: {self.text}"
        )


def to_float32(number):
    return float(np.float32(number))


def md5(key):
    return hashlib.md5(str(key).encode()).hexdigest()


def lower(text):
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def only_digits(text):
    return re.sub("[^0-9]", "", text)


def four_names(row):
    return row.table_catalog, row.table_schema, row.table_name, row.column_name


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def has_word_boundaries(text, start, end):
    return (start == 0 or text[start - 1] not in WORD_CHARS) and text[
        end : end + 1
    ] not in WORD_CHARS


def is_valid_regex(regex):
    try:
        return bool(re.compile(regex, re.ASCII))
    except re.error:
        return False


def find_regex_spans(regex, text):
    if not is_valid_regex(regex):
        return []
    return [match.span() for match in re.finditer(regex, text, re.ASCII) if match[0]]


def find_term_spans(terms, text):
    lengths = _get_term_lengths(terms)
    spans, pos = [], 0
    while pos < len(text):
        ends = (
            pos + n
            for n in lengths
            if pos + n <= len(text) and text[pos : pos + n] in terms
        )
        at_boundary = pos == 0 or text[pos - 1] not in WORD_CHARS
        end = at_boundary and next(
            (end for end in ends if has_word_boundaries(text, pos, end)), None
        )
        if end:
            spans.append((pos, end))
        pos = end or pos + 1
    return spans


@cache
def _get_term_lengths(terms):
    return sorted({len(term) for term in terms if term}, reverse=True)


def passes(check_kind, match):
    numbers = [int(digit) for digit in only_digits(match)]
    if check_kind == "luhn":
        doubled = [sum(divmod(2 * number, 10)) for number in numbers[-2::-2]]
        return bool(numbers) and (sum(numbers[::-2]) + sum(doubled)) % 10 == 0
    if check_kind == "licence" and len(numbers) >= 7:
        a, b, c, d, e, f, g = numbers[-7:]
        return (a + c + e + 2 * (b + d + f)) % 10 == g
    if check_kind == "mod97" and re.fullmatch("[0-9A-Z]{4,}", match):
        return (
            int("".join(str(int(char, 36)) for char in match[4:] + match[:4])) % 97 == 1
        )
    return check_kind is None


def find_recognizer_hits(recognizer, text):
    if recognizer.regex is None:
        spans = find_term_spans(frozenset(recognizer.deny_list or ()), text)
    else:
        spans = find_regex_spans(recognizer.regex, text)
        spans = [(a, b) for a, b in spans if passes(recognizer.check_kind, text[a:b])]
    return [
        Hit(recognizer, recognizer.entity_type, recognizer.score, a, b, text[a:b])
        for a, b in spans
    ]


def max_score_by_type(hits):
    groups = group_by(hits, lambda hit: hit.entity_type)
    return {
        entity_type: max(hit.score for hit in group)
        for entity_type, group in groups.items()
    }


Finding = namedtuple("Finding", "value_count score max_score")


def report(values, detect):
    """Aggregate the hits from ``detect(value)`` into ``{(*column, entity_type): Finding}``."""
    values = [value for value in values if value.text is not None]
    totals = Counter(value.column for value in values)
    scores_by_key = defaultdict(list)
    for value in values:
        for entity_type, score in max_score_by_type(detect(value)).items():
            scores_by_key[*value.column, entity_type].append(score)
    return {
        key: Finding(len(scores), sum(scores) / totals[key[:-1]], max(scores))
        for key, scores in scores_by_key.items()
    }


def in_band(finding, lower_bound=0.1, upper_bound=0.8):
    return finding.max_score > 0.5 and lower_bound < finding.score < upper_bound


class ReferenceDataset:
    def __init__(self, data_dir: Path):
        self.folder = str(data_dir)

    @cache
    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet")

    @cache
    def rows(self, name):
        return [SimpleNamespace(**row) for row in self.table(name).to_pylist()]

    def once(self, name):
        """Return the table's rows, deduplicated by key (the first column)."""
        return list({self.key(row): row for row in self.rows(name)}.values())

    @staticmethod
    def key(row):
        return next(iter(vars(row).values()))

    def string_columns(self, name):
        return [
            field.name for field in self.table(name).schema if field.type == pa.string()
        ]

    def values(self, tables=CRM_TABLES, schema=("retail", "crm"), rows=None):
        return [
            Value((*schema, table, column), getattr(row, column), row)
            for table in tables
            for column in self.string_columns(table)
            for row in (rows or self.rows)(table)
        ]

    def cells(self, once=False, nulls=False):
        rows = self.once("cell_values") if once else self.rows("cell_values")
        values = (Value(four_names(row), row.string_value, row) for row in rows)
        return [value for value in values if nulls or value.text is not None]

    @cache
    def hits(self, text, threshold=0.1, enabled=True):
        return [
            hit
            for r in self.rows("recognizers")
            if text is not None and r.enabled == enabled and r.lang == "en"
            if r.score is not None and r.score >= to_float32(threshold)
            for hit in find_recognizer_hits(r, text)
        ]

    def hits_of_type(self, text, entity_type):
        return [hit for hit in self.hits(text) if hit.entity_type == entity_type]

    @cache
    def _lexicon(self):
        entries = {entry.term: entry for entry in self.rows("tagger_lexicon")}
        return entries, frozenset(entries)

    @cache
    def tags(self, text):
        """Return all lexicon matches, using the raw NER label as the entity type."""
        entries, terms = self._lexicon()
        matches = [
            (entries[text[a:b]], a, b) for a, b in find_term_spans(terms, text or "")
        ]
        return [
            Hit(e, e.ner_label, to_float32(round(e.confidence, 2)), a, b, e.term)
            for e, a, b in matches
        ]

    def names(self, text, label_map=LABEL_TO_ENTITY_TYPE):
        tags = (tag for tag in self.tags(text) if tag.entity_type in label_map)
        return [tag._replace(entity_type=label_map[tag.entity_type]) for tag in tags]

    def hits_and_names(self, text):
        return self.hits(text) + [
            name for name in self.names(text) if name.score >= 0.1
        ]

    def pattern_report(self, values):
        return report(values, lambda value: self.hits(value.named))
