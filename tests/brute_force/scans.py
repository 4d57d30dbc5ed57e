"""Reference implementations for scan reports, requests, inventories and persisted results."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import count

from colsieve.detectors.predefined import NATIONAL_RECOGNIZERS, PREDEFINED_RECOGNIZERS
from tests.brute_force.data import (
    CRM_TABLES,
    Value,
    max_score_by_type,
    to_float32,
    four_names,
    group_by,
    find_recognizer_hits,
    in_band,
    lower,
    md5,
    report,
    find_term_spans,
)

WAREHOUSE = (
    """region nation customer supplier part orders lineitem events documents embeddings
    pages benchmark labels conversations""".split()
)


def _scores(findings, keep=lambda finding: True):
    return [(*key, f.score, f.max_score) for key, f in findings.items() if keep(f)]


def _to_counted_rows(findings):
    return [(*key, *finding) for key, finding in findings.items()]


def _get_sample_values(data):
    def sample_rows(table):
        return sorted(data.rows(table), key=lambda row: md5(data.key(row)))[:100]

    return data.values(rows=sample_rows)


def _name_report(data, values):
    return report(values, lambda value: data.names(value.named))


def pattern_scan_report(data):
    return _scores(data.pattern_report(_get_sample_values(data)))


def pattern_scan_flagged(data):
    return _scores(data.pattern_report(_get_sample_values(data)), in_band)


def pattern_scan_all_rows(data):
    return _to_counted_rows(data.pattern_report(data.values()))


def warehouse_scan(data):
    return _to_counted_rows(
        data.pattern_report(data.values(WAREHOUSE, ("testdata", "sf")))
    )


def builtin_recognizer_scan(data):
    generic_recognizers = [
        r
        for r in PREDEFINED_RECOGNIZERS
        if r.recognizer_name not in NATIONAL_RECOGNIZERS
    ]

    def detect(value):
        hits = (
            hit
            for recognizer in generic_recognizers
            for hit in find_recognizer_hits(recognizer, value.named)
        )
        return [hit._replace(score=to_float32(hit.score)) for hit in hits]

    return _to_counted_rows(report(data.values(), detect))


def single_mention_scan(data):
    def detect(value):
        hits = data.hits_and_names(value.named)
        return hits if len(hits) == len(max_score_by_type(hits)) else []

    return _to_counted_rows(report(data.values(), detect))


def sample_column_counts(data):
    counts = Counter(
        value.column for value in _get_sample_values(data) if value.text is not None
    )
    columns = (
        ("retail", "crm", t, name)
        for t in CRM_TABLES
        for name in data.string_columns(t)
    )
    return [(*column, counts[column]) for column in columns]


def model_scan_report(data):
    return _scores(_name_report(data, _get_sample_values(data)))


def model_scan_flagged(data):
    return _scores(
        _name_report(data, _get_sample_values(data)),
        lambda f: in_band(f, upper_bound=0.85),
    )


def model_scan_all_rows(data):
    return _to_counted_rows(_name_report(data, data.values()))


def nested_field_scan(data):
    values = []
    for row in data.rows("member_snapshots"):
        flattened = [
            (f"alt_contact.{field}", text)
            for field, text in (row.alt_contact or {}).items()
        ]
        flattened += [("interests[]", text) for text in row.interests or ()]
        values += [
            Value(("", "", "member_snapshots", path), text, row)
            for path, text in flattened
        ]
    return [row[3:] for row in _to_counted_rows(data.pattern_report(values))]


def detector_error_counts(data):
    for table in CRM_TABLES:
        for column in data.string_columns(table):
            texts = [getattr(row, column) for row in data.rows(table)]
            texts = [f"{table} {column}: {text}" for text in texts if text is not None]
            scannable = [text for text in texts if len(text) <= 10_000]
            detected = sum(bool(data.hits(text)) for text in scannable)
            yield table, column, len(texts), len(texts) - len(scannable), detected


def combined_scan_report(data):
    return _to_counted_rows(
        report(data.cells(), lambda value: data.hits_and_names(value.named))
    )


def model_label_group_override(data):
    label_map = {"ORG": "ORGANIZATION", "ORGANIZATION": "ORGANIZATION", "MISC": "MISC"}
    return _scores(
        report(data.cells(), lambda value: data.names(value.named, label_map))
    )


def value_detections(data):
    for value in data.cells(once=True):
        for entity_type, score in max_score_by_type(data.hits(value.named)).items():
            yield value.row.cell_id, entity_type, *value.column, value.text, score


def _flagged(data):
    return {
        key
        for key, finding in data.pattern_report(data.cells()).items()
        if in_band(finding)
    }


def risk_rollup(data):
    flagged = {key[:4] for key in _flagged(data)}
    for depth, level in enumerate(["all", "catalog", "schema", "table"]):
        groups = group_by(data.cells(nulls=True), lambda value: value.column[:depth])
        for group_key, values in (groups or ({} if depth else {(): []})).items():
            columns = {value.column for value in values}
            non_null_count = sum(value.text is not None for value in values)
            detected = sum(bool(data.hits(value.named)) for value in values)
            group_key += (None,) * (3 - depth)
            yield level, *group_key, len(columns), len(
                columns & flagged
            ), non_null_count, detected


def finding_evidence(data):
    cells_by_column = group_by(data.cells(), lambda value: value.column)
    for *column, entity_type in _flagged(data):
        value_counts = Counter(
            (value.text, value.named) for value in cells_by_column[tuple(column)]
        )
        scored = [
            (max_score_by_type(data.hits(prefixed)), n, text)
            for (text, prefixed), n in value_counts.items()
        ]
        ranked = sorted(
            (-s[entity_type], -n, text) for s, n, text in scored if entity_type in s
        )
        for rank, (score, n, text) in enumerate(ranked[:3], 1):
            yield *column, entity_type, rank, text, -score, -n


def distinct_brands(data):
    return {(row.brand_desc,) for row in data.rows("receipt_lines")}


def snapshot_preview(data):
    return map(vars, sorted(data.rows("member_snapshots"), key=data.key)[:20])


def long_values(data):
    return [(*value.column, value.text) for value in data.values()]


def _is_string_column(column):
    return lower(column.data_type) == "string"


def _group_catalog_by_table(data):
    return group_by(data.rows("catalog_columns"), lambda column: four_names(column)[:3])


def string_column_discovery(data):
    for table, columns in _group_catalog_by_table(data).items():
        ordered = sorted(
            columns, key=lambda column: (column.ordinal_position, column.column_id)
        )
        names = [column.column_name for column in ordered if _is_string_column(column)]
        yield *table, names, len(columns) - len(names), not names


def get_sampled_rows(data, size):
    """Yield each table with the cells, grouped by row, of its first ``size`` rows in hash order."""
    for table, values in group_by(
        data.cells(nulls=True), lambda value: value.table
    ).items():
        rows = group_by(values, lambda value: value.row.row_id)
        yield table, [rows[row_id] for row_id in sorted(rows, key=md5)[:size]]


def table_row_sample(data):
    for table, rows in get_sampled_rows(data, 100):
        for rank, cells in enumerate(rows, 1):
            yield *table, cells[0].row.row_id, rank, len(
                {cell.row.cell_id for cell in cells}
            )


def column_profile(data):
    for column, values in group_by(
        data.cells(nulls=True), lambda value: value.column
    ).items():
        texts = [value.text for value in values if value.text is not None]
        blank_count = sum(not text.strip(" \t\r\n") for text in texts)
        lengths = [len(text) for text in texts]
        length_stats = (
            (max(lengths), sum(lengths) / len(lengths)) if texts else (None, None)
        )
        yield *column, len(values), len(texts), blank_count, len(
            set(texts)
        ), *length_stats


def scan_coverage(data):
    cataloged = {
        four_names(column)
        for column in data.rows("catalog_columns")
        if _is_string_column(column)
    }
    rows_by_column = dict(group_by(data.once("cell_values"), four_names))
    max_captured_at = max(
        (row.captured_at for row in data.rows("cell_values")), default=None
    )
    for column in cataloged | set(rows_by_column):
        rows = rows_by_column.get(column, [])
        non_null_count = sum(row.string_value is not None for row in rows)
        last_captured_at = max((row.captured_at for row in rows), default=None)
        if column not in cataloged:
            status = "not_listed"
        elif not non_null_count:
            status = "all_null" if rows else "not_extracted"
        else:
            status = (
                "stale"
                if max_captured_at - last_captured_at > timedelta(days=90)
                else "covered"
            )
        yield *column, status, non_null_count, last_captured_at


def _is_valid_pattern(pattern):
    return re.fullmatch(r"[^.]+\.[^.]+\.[^.]+", pattern or "") is not None


def _matches_wildcard(piece, name):
    if not piece.startswith("*"):
        return piece[:1] == name[:1] and (
            not piece or _matches_wildcard(piece[1:], name[1:])
        )
    return any(
        _matches_wildcard(piece[1:], name[offset:]) for offset in range(len(name) + 1)
    )


def _request_selects_table(request, table):
    pattern = request.from_tables
    return _is_valid_pattern(pattern) and all(
        map(_matches_wildcard, pattern.split("."), table)
    )


def table_selection(data):
    for table, columns in _group_catalog_by_table(data).items():
        for request in data.rows("scan_requests"):
            if _request_selects_table(request, table):
                yield request.request_id, *table, len(columns)


def _get_validation_errors(request):
    checks = {
        "bad_pattern": _is_valid_pattern(request.from_tables),
        "bad_sample_size": request.sample_size is None or request.sample_size >= 1,
        "bad_threshold": request.score_threshold is None
        or 0 <= request.score_threshold <= 1,
        "unsupported_language": request.lang in (None, "en"),
    }
    return [error for error, is_valid in checks.items() if not is_valid]


def scan_request_validation(data):
    table_counts = Counter(row[0] for row in table_selection(data))
    for request in data.rows("scan_requests"):
        matched = table_counts[request.request_id]
        yield request.request_id, [
            *_get_validation_errors(request),
            "ok" if matched else "no_tables",
        ][0], matched


def requested_scans(data):
    for request in data.rows("scan_requests"):
        if _get_validation_errors(request):
            continue
        threshold = 0.1 if request.score_threshold is None else request.score_threshold
        values = [
            cell
            for table, rows in get_sampled_rows(data, request.sample_size)
            if _request_selects_table(request, table)
            for cells in rows
            for cell in cells
        ]
        for row in _scores(
            report(values, lambda value: data.hits(value.named, threshold))
        ):
            if not request.entities or row[4] in request.entities:
                yield request.request_id, *row


def current_cells_merge(data):
    versions_by_cell = group_by(
        data.rows("cell_values"), lambda row: (*four_names(row), row.row_id)
    )
    for cell_key, versions in versions_by_cell.items():
        latest = max(versions, key=lambda row: (row.captured_at, row.cell_id))
        yield *cell_key, latest.cell_id, latest.string_value, latest.captured_at


def report_upsert(data):
    scans = group_by(
        data.cells(nulls=True), lambda v: v.row.loaded_at >= datetime(2024, 7, 1)
    )
    rescanned = {value.table for value in scans[True]}
    first, second = (
        _scores(data.pattern_report(scans[is_rescan])) for is_rescan in (False, True)
    )
    return [(*row, 1) for row in first if row[:3] not in rescanned] + [
        (*row, 2) for row in second
    ]


def incremental_scan(data):
    def get_quarter_start(value):
        return date(
            value.row.loaded_at.year, (value.row.loaded_at.month - 1) // 3 * 3 + 1, 1
        )

    cumulative_values = []
    for quarter, batch in sorted(
        group_by(data.cells(nulls=True), get_quarter_start).items()
    ):
        cumulative_values += batch
        updated_columns = {value.column for value in batch}
        findings = _to_counted_rows(data.pattern_report(cumulative_values))
        yield from ((quarter, *row) for row in findings if row[:4] in updated_columns)


def resumable_scan(data):
    for table, values in group_by(
        data.cells(nulls=True), lambda value: value.table
    ).items():
        non_null_count = sum(value.text is not None for value in values)
        detection_count = sum(
            len(max_score_by_type(data.hits(value.named))) for value in values
        )
        yield *table, 1 if table[0] == "prod" else 2, non_null_count, detection_count


def column_tag_merge(data):
    findings_by_column = group_by(
        data.pattern_report(data.cells()).items(), lambda item: item[0][:4]
    )
    for column in filter(_is_string_column, data.rows("catalog_columns")):
        findings = findings_by_column[four_names(column)]
        candidates = [(-f.score, key[4]) for key, f in findings if in_band(f, 0.1, 9)]
        proposed = min(candidates)[1] if candidates else None
        label = column.steward_label
        if label is not None:
            yield column.column_id, proposed, label, "steward", proposed not in (
                None,
                label,
            )
        else:
            yield column.column_id, proposed, proposed, (
                "scan" if candidates else "none"
            ), False


def progressive_sample_scan(data, first_size=100):
    for column, values in group_by(
        data.cells(once=True), lambda value: value.column
    ).items():
        ordered = sorted(values, key=lambda value: md5(value.row.cell_id))
        prev_rate = None
        for step in count(1):
            sample = ordered[: first_size * 2 ** (step - 1)]
            detected = sum(bool(data.hits(value.named)) for value in sample)
            hit_rate = Fraction(detected, len(sample))
            exhausted = len(sample) == len(ordered)
            if exhausted or (
                prev_rate is not None and abs(hit_rate - prev_rate) <= Fraction(1, 200)
            ):
                yield *column, step, len(sample), detected, exhausted
                break
            prev_rate = hit_rate


def stream_scan_report(data):
    return _to_counted_rows(data.pattern_report(data.cells(once=True)))


def stream_note_detections(data):
    for note in data.once("service_notes"):
        for entity_type, score in max_score_by_type(
            data.hits_and_names(note.body)
        ).items():
            yield note.note_id, entity_type, note.member_id, note.written_at, score


def stream_daily_hits(data):
    values = [
        v for v in data.values(["web_visits"], rows=data.once) if v.text is not None
    ]
    daily_groups = group_by(
        values, lambda v: (v.row.visited_at and v.row.visited_at.date(), v.column[3])
    )
    for key, group in daily_groups.items():
        counts = Counter(
            entity
            for value in group
            for entity in max_score_by_type(data.hits(value.named))
        )
        yield from ((*key, entity, n, n / len(group)) for entity, n in counts.items())


def stream_card_incidents(data):
    card_cells = [
        v for v in data.cells(once=True) if data.hits_of_type(v.text, "CREDIT_CARD")
    ]
    for column, values in group_by(card_cells, lambda value: value.column).items():
        incidents = []
        for event_time in sorted(value.row.captured_at for value in values):
            if not incidents or event_time - incidents[-1][-1] > timedelta(hours=24):
                incidents.append([])
            incidents[-1].append(event_time)
        yield from ((*column, times[0], times[-1], len(times)) for times in incidents)


def stream_untagged_alerts(data):
    columns = data.rows("catalog_columns")
    tagged_columns = {
        four_names(column)
        for column in columns
        if column.steward_label not in (None, "NONE")
    }
    confident_detections = [
        (*value.column, entity_type, value.row.captured_at, value.row.cell_id)
        for value in data.cells(once=True)
        for entity_type, score in max_score_by_type(data.hits(value.text)).items()
        if score > 0.5 and value.column not in tagged_columns
    ]
    for key, cells in group_by(
        sorted(confident_detections), lambda cell: cell[:5]
    ).items():
        if len(cells) >= 3:
            yield *key, len(cells), cells[2][6], cells[2][5]


def sampled_combined_scan(data):
    findings = report(
        _get_sample_values(data), lambda value: data.hits_and_names(value.named)
    )
    return [(*key, f.score, f.max_score, in_band(f)) for key, f in findings.items()]


def erasure_aware_scan(data):
    current_values = (Value(row[:4], row[6], None) for row in current_cells_merge(data))
    return _to_counted_rows(data.pattern_report(current_values))


def brand_aware_name_scan(data):
    descriptions = (line.brand_desc or "" for line in data.rows("receipt_lines"))
    brands = frozenset(
        re.sub(r"\A[0-9]+ - ", "", text.strip(" \t\r\n")) for text in descriptions
    )

    def find_non_brand_names(value):
        names = data.names(value.named)
        spans = find_term_spans(brands, value.named) if names else []
        brand_end_by_pos = {
            pos: end for start, end in spans for pos in range(start, end)
        }
        return [
            name for name in names if brand_end_by_pos.get(name.start, 0) < name.end
        ]

    non_brand_findings = report(data.values(), find_non_brand_names)
    for key, finding in _name_report(data, data.values()).items():
        yield *key, finding.value_count, *non_brand_findings.get(key, (0, 0.0))[:2]


def _get_flagged_schema_findings(data):
    return [
        key
        for key, finding in data.pattern_report(data.values()).items()
        if in_band(finding)
    ]


def flagged_column_values(data):
    flagged = {key[:4] for key in _get_flagged_schema_findings(data)}
    value_counts = Counter(
        value._replace(row=None) for value in data.values() if value.column in flagged
    )
    for value, occurrences in value_counts.items():
        yield *value.column[2:], value.text, occurrences, sorted(
            max_score_by_type(data.hits(value.named))
        )


def flagged_row_preview(data):
    for *_, table, column, entity_type in _get_flagged_schema_findings(data):
        values = (value for value in data.values([table]) if value.column[3] == column)
        rows = {
            data.key(v.row): v.row
            for v in values
            if data.hits_of_type(v.named, entity_type)
        }
        for key in sorted(rows)[:20]:
            cells = [
                (name, getattr(rows[key], name)) for name in data.string_columns(table)
            ]
            yield table, column, entity_type, key, cells
