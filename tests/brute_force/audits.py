"""Reference implementations for free-text spans and recognizer, rule and settings audits."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

from tests.brute_force.data import (
    CRM_TABLES,
    max_score_by_type,
    to_float32,
    four_names,
    group_by,
    in_band,
    is_valid_regex,
    lower,
    passes,
    find_regex_spans,
    report,
    has_word_boundaries,
)
from tests.brute_force.scans import get_sampled_rows

NAME_TYPES = ["LOCATION", "PERSON", "ORGANIZATION"]


def _group_cells_by_column(data):
    return group_by(data.cells(), lambda value: value.column).items()


def _rank_most_common(counts, limit):
    return enumerate(
        sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:limit], 1
    )


def note_detection_lists(data):
    for note in data.once("service_notes"):
        yield note.note_id, sorted(max_score_by_type(data.hits(note.body)).items())


def recognizer_spans(data):
    for note in data.once("service_notes"):
        for h in data.hits(note.body):
            name = h.source.recognizer_name
            yield note.note_id, name, h.start, h.end, h.entity_type, h.score, h.text


def overlapping_span_resolution(data):
    for note in data.once("service_notes"):
        regions = []
        for hit in sorted(data.hits(note.body), key=lambda hit: hit.start):
            if not regions or all(other.end <= hit.start for other in regions[-1]):
                regions.append([])
            regions[-1].append(hit)
        for hits in regions:
            best = min(
                hits, key=lambda hit: (-hit.score, hit.start - hit.end, hit.entity_type)
            )
            end = max(hit.end for hit in hits)
            yield note.note_id, hits[0].start, end, best.entity_type, best.score, len(
                hits
            )


def model_raw_spans(data):
    for note in data.once("service_notes"):
        for idx, t in enumerate(data.tags(note.body), 1):
            yield note.note_id, idx, t.start, t.end, t.text, t.entity_type, t.source.confidence


def model_span_results(data):
    for note in data.once("service_notes"):
        ordered = sorted(
            data.names(note.body), key=lambda name: NAME_TYPES.index(name.entity_type)
        )
        for idx, n in enumerate(ordered, 1):
            explanation = (
                "LexiconTagger",
                f"Identified as {n.source.ner_label} by LexiconTagger",
            )
            yield note.note_id, idx, n.entity_type, n.start, n.end, n.score, n.score, *explanation


def model_language_routing(data):
    notes_by_lang = group_by(
        data.once("service_notes"), lambda n: "en" if n.lang is None else n.lang
    )
    for lang, group in notes_by_lang.items():
        span_counts = [len(data.names(note.body)) for note in group]
        if lang == "en":
            yield lang, "scanned", len(group), sum(map(bool, span_counts)), sum(
                span_counts
            )
        else:
            yield lang, "no_model", len(group), None, None


def entity_request_resolution(data):
    notes = data.once("service_notes")
    detections = [
        (name.entity_type, note.note_id)
        for note in notes
        for name in data.names(note.body)
    ]
    spans = group_by(detections, lambda span: span[0])
    for request in data.rows("scan_requests"):
        supported = [
            entity for entity in request.entities or NAME_TYPES if entity in NAME_TYPES
        ]
        for idx, entity in enumerate(
            supported if request.lang in (None, "en") else [], 1
        ):
            yield request.request_id, idx, entity, len(spans[entity]), len(
                set(spans[entity])
            )


def known_name_mentions(data):
    rows = group_by(
        data.rows("member_snapshots"), lambda row: (row.full_name or "").strip(" ")
    )
    ids_by_name = {
        name: {row.member_id for row in group}
        for name, group in rows.items()
        if " " in name
    }
    for note, (name, member_ids) in product(
        data.once("service_notes"), ids_by_name.items()
    ):
        if name in (note.body or ""):
            starts = (
                match.start()
                for match in re.finditer(f"(?={re.escape(name)})", note.body)
            )
            if any(
                has_word_boundaries(note.body, start, start + len(name))
                for start in starts
            ):
                yield note.note_id, name, len(member_ids), note.member_id in member_ids


def recognizer_listing(data):
    for r in data.rows("recognizers"):
        term_count = len({term for term in r.deny_list or () if term})
        kind = (
            "pattern" if r.regex is not None else "deny_list" if term_count else "inert"
        )
        if r.enabled and r.lang == "en":
            meets_threshold = r.score is not None and r.score >= 0.1
            yield r.recognizer_name, r.origin, r.entity_type, kind, term_count, r.score, meets_threshold


def removed_recognizer_impact(data):
    for column, values in _group_cells_by_column(data):
        matched, missed = Counter(), Counter()
        for value in values:
            hits = data.hits(value.named, enabled=False)
            hit_keys = {(hit.source.recognizer_name, hit.entity_type) for hit in hits}
            matched.update(hit_keys)
            missed.update(() if data.hits(value.named) else hit_keys)
        yield from (
            (*column, *key, n, missed[key], n / len(values))
            for key, n in matched.items()
        )


def deny_list_hits(data):
    hit_counts, value_counts = Counter(), Counter()
    for value in data.values():
        term_hits = [hit for hit in data.hits(value.named) if hit.source.regex is None]
        keys = [
            (*value.column[2:], hit.source.recognizer_name, hit.text)
            for hit in term_hits
        ]
        hit_counts.update(keys)
        value_counts.update(set(keys))
    return [(*key, n, value_counts[key]) for key, n in hit_counts.items()]


def checksum_audit(data):
    checksum_recognizers = [
        r for r in data.rows("recognizers") if None not in (r.regex, r.check_kind)
    ]
    for (column, values), r in product(
        _group_cells_by_column(data), checksum_recognizers
    ):
        outcomes = [
            [
                passes(r.check_kind, value.text[a:b])
                for a, b in find_regex_spans(r.regex, value.text)
            ]
            for value in values
        ]
        total = sum(map(len, outcomes))
        valid = sum(map(sum, outcomes))
        if total:
            yield *column, r.recognizer_name, total, valid, valid / total, sum(
                map(any, outcomes)
            )


def undetected_value_shapes(data):
    for column, values in _group_cells_by_column(data):
        undetected = [
            v.text
            for v in values
            if re.search("[0-9]", v.text) and not data.hits(v.text)
        ]
        shapes = (
            re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", t)))
            for t in undetected
        )
        for rank, (shape, n) in _rank_most_common(Counter(shapes), 3):
            yield *column, rank, shape, n, n / len(values)


def most_tagged_names(data):
    names = [
        key
        for value in data.values()
        for key in {
            (*value.column[2:], n.entity_type, n.text) for n in data.names(value.text)
        }
    ]
    for key, group in group_by(names, lambda name: name[:3]).items():
        for rank, entry in _rank_most_common(Counter(name[3] for name in group), 10):
            yield *key, rank, *entry


def rule_listing(data):
    rules = sorted(
        data.rows("regex_rules"), key=lambda r: (r.origin != "default", r.rule_id)
    )
    for position, r in enumerate(rules, 1):
        is_duplicate = sum(other.rule_name == r.rule_name for other in rules) > 1
        yield r.rule_id, position, r.rule_name, r.origin, r.description, r.definition, is_duplicate


def rule_self_check(data):
    for rule in data.rows("regex_rules"):
        positives, negatives = (
            [
                bool(find_regex_spans(rule.definition, text))
                for text in texts or ()
                if text is not None
            ]
            for texts in (rule.match_example, rule.nomatch_example)
        )
        example_count = len(positives + negatives)
        failures = (positives.count(False), negatives.count(True))
        if not is_valid_regex(rule.definition):
            yield rule.rule_id, "invalid", example_count, None, None
        else:
            status = (
                "failed" if any(failures) else "passed" if example_count else "untested"
            )
            yield rule.rule_id, status, example_count, *failures


def rule_scan(data):
    valid_rules = [
        rule for rule in data.rows("regex_rules") if is_valid_regex(rule.definition)
    ]
    for (column, values), rule in product(_group_cells_by_column(data), valid_rules):
        if matched := sum(
            bool(find_regex_spans(rule.definition, value.text)) for value in values
        ):
            yield *column, rule.rule_id, rule.rule_name, matched, matched / len(values)


def custom_rule_scan(data):
    rules = {"BRAND_NAME": r"(\b[A-Z]+[A-Za-z\s]+\b)", "CATEGORY_CODE": r"\b\d{3}\b"}
    for table, (name, regex) in product(CRM_TABLES, rules.items()):
        for column in data.string_columns(table):
            texts = [
                t for row in data.rows(table) if (t := getattr(row, column)) is not None
            ]
            matched = sum(bool(find_regex_spans(regex, text)) for text in texts)
            yield table, column, name, len(texts), matched, (
                matched / len(texts) if texts else None
            )


def threshold_sweep(data):
    detections = [
        (entity_type, score, value.column)
        for value in data.cells()
        for entity_type, score in max_score_by_type(data.hits(value.named, 0)).items()
    ]
    for entity_type, group in group_by(
        detections, lambda detection: detection[0]
    ).items():
        for percent in (0, 10, 40, 60, 100):
            columns = [
                column
                for _, score, column in group
                if score >= to_float32(percent / 100)
            ]
            yield percent, entity_type, len(columns), len(set(columns))


def repeat_policy_comparison(data):
    def find_strict_hits(value):
        hits = data.hits(value.named)
        return hits if len(max_score_by_type(hits)) == len(hits) else []

    strict_findings = report(data.cells(), find_strict_hits)
    for key, (n, score, _) in data.pattern_report(data.cells()).items():
        strict_count, strict_score, _ = strict_findings.get(key, (0, 0.0, None))
        yield *key, n, n - strict_count, score, strict_score


def context_word_boost(data):
    def find_boosted_hits(value):
        for hit in data.hits(value.named):
            preceding_words = re.findall("[a-z]+", lower(value.named[: hit.start]))[-5:]
            if any(
                word and lower(word) in preceding_words
                for word in hit.source.context_words or ()
            ):
                yield hit._replace(score=to_float32(min(1, hit.score + 0.35)))

    boosted_findings = report(data.cells(), find_boosted_hits)
    findings = report(
        data.cells(), lambda value: [*data.hits(value.named), *find_boosted_hits(value)]
    )
    for key, finding in findings.items():
        yield *key, boosted_findings.get(key, [0])[0], finding.score, finding.max_score


def name_prefix_effect(data):
    for column, values in _group_cells_by_column(data):
        prefixed = Counter(
            entity
            for value in values
            for entity in max_score_by_type(data.hits(value.named))
        )
        raw = Counter(
            entity
            for value in values
            for entity in max_score_by_type(data.hits(value.text))
        )
        for entity in prefixed | raw:
            if prefixed[entity] != raw[entity]:
                prefix_only = (prefixed[entity], raw[entity]) == (len(values), 0)
                yield *column, entity, len(values), prefixed[entity], raw[
                    entity
                ], prefix_only


def sample_miss_audit(data):
    cells = [
        cell for _, rows in get_sampled_rows(data, 100) for row in rows for cell in row
    ]
    sample = data.pattern_report(cells)
    for key, finding in data.pattern_report(data.cells()).items():
        yield *key, finding.score, (
            sample[key].score if key in sample else 0.0
        ), key not in sample


def band_tuning(data):
    findings = data.pattern_report(data.cells())
    populated_columns = {value.column for value in data.cells()}
    ground_truth = {
        four_names(column): column.steward_label != "NONE"
        for column in data.rows("catalog_columns")
        if column.steward_label is not None and four_names(column) in populated_columns
    }
    for low, high in product((5, 10, 30), (80, 85, 101)):
        flagged = {
            key[:4] for key, f in findings.items() if in_band(f, low / 100, high / 100)
        }
        confusion_matrix = Counter(
            (column in flagged, sensitive) for column, sensitive in ground_truth.items()
        )
        yield low, high, *(
            confusion_matrix[case] for case in product((True, False), repeat=2)
        )


def get_labeled_spans(text):
    labels = (label for label in text.spans if label and None not in label.values())
    return [
        (label["entity_type"], label["start_pos"], label["end_pos"]) for label in labels
    ]


def overlaps_same_type(span, other_spans):
    entity_type, start, end = span
    return any(
        entity_type == other_type and max(start, a) < min(end, b)
        for other_type, a, b in other_spans
    )


def _get_labeled_texts(data):
    return [text for text in data.rows("labeled_texts") if text.spans is not None]


def allow_list_impact(data):
    label_matches = defaultdict(list)
    for text in _get_labeled_texts(data):
        for hit in data.hits(text.body):
            span = hit.entity_type, hit.start, hit.end
            label_matches[hit.entity_type, hit.text].append(
                overlaps_same_type(span, get_labeled_spans(text))
            )
    allow_list = {
        hit
        for hit, matches in label_matches.items()
        if len(matches) >= 3 and not any(matches)
    }
    findings = defaultdict(list)
    for value in data.cells(once=True):
        for entity_type, hits in group_by(
            data.hits(value.text), lambda hit: hit.entity_type
        ).items():
            findings[*value.column, entity_type].append(
                [(entity_type, hit.text) in allow_list for hit in hits]
            )
    for key, cells in findings.items():
        if any(map(any, cells)):
            yield *key, len(cells), sum(map(any, cells)), sum(
                not all(cell) for cell in cells
            )


def detector_quality(data):
    for detector, detect in (("pattern", data.hits), ("model", data.names)):
        predicted = Counter()
        correct = Counter()
        labeled = Counter()
        recalled = Counter()
        for text in _get_labeled_texts(data):
            predictions = [
                (hit.entity_type, hit.start, hit.end) for hit in detect(text.body)
            ]
            labels = get_labeled_spans(text)
            predicted.update(span[0] for span in predictions)
            correct.update(
                span[0] for span in predictions if overlaps_same_type(span, labels)
            )
            labeled.update(span[0] for span in labels)
            recalled.update(
                span[0] for span in labels if overlaps_same_type(span, predictions)
            )
        for t in predicted | labeled:
            precision = correct[t] / predicted[t] if predicted[t] else None
            recall = recalled[t] / labeled[t] if labeled[t] else None
            yield detector, t, predicted[t], correct[t], labeled[t], recalled[
                t
            ], precision, recall


def learned_score_calibration(data):
    outcomes = [
        (
            n.entity_type,
            round(n.score * 100),
            overlaps_same_type((n.entity_type, n.start, n.end), get_labeled_spans(t)),
        )
        for t in _get_labeled_texts(data)
        for n in data.names(t.body)
    ]

    def precision(block):
        return Fraction(sum(row[3] for row in block), sum(row[2] for row in block))

    for group in group_by(sorted(outcomes), lambda outcome: outcome[0]).values():
        blocks = []
        for key, spans in group_by(group, lambda outcome: outcome[:2]).items():
            blocks.append([(*key, len(spans), sum(span[2] for span in spans))])
            while len(blocks) > 1 and precision(blocks[-2]) > precision(blocks[-1]):
                blocks[-2:] = [blocks[-2] + blocks[-1]]
        yield from (
            (*row, float(precision(block))) for block in blocks for row in block
        )
