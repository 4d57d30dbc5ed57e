"""Reference implementations for PII exposure, encoded payload and lineage queries."""

from __future__ import annotations

import json
import re
from collections import Counter
from itertools import combinations
from urllib.parse import unquote_plus

from tests.brute_force.data import (
    Value,
    max_score_by_type,
    group_by,
    lower,
    only_digits,
    report,
)


def _find_emails(data):
    return [
        (lower(hit.text), value)
        for value in data.cells()
        for hit in data.hits_of_type(value.text, "EMAIL_ADDRESS")
    ]


def card_number_locations(data):
    for value in data.values(rows=data.once):
        cards = [
            only_digits(hit.text)
            for hit in data.hits_of_type(value.text, "CREDIT_CARD")
        ]
        last_four = sorted({card[-4:] for card in cards})
        if cards:
            yield *value.column[2:], data.key(value.row), len(cards), len(
                set(cards)
            ), last_four


def email_domain_exposure(data):
    hits = [
        (address, value.column)
        for address, value in _find_emails(data)
        if "@" in address
    ]
    for key, group in group_by(
        hits, lambda hit: (*hit[1][:2], hit[0].split("@")[-1])
    ).items():
        yield *key, len(group), *(
            len(set(field_values)) for field_values in zip(*group)
        )


def member_exposure(data):
    values = data.values(
        ["receipt_lines", "service_notes", "web_visits"], rows=data.once
    )
    detections = [
        (v.row.member_id, entity, v)
        for v in values
        for entity in max_score_by_type(data.hits(v.text))
    ]
    for key, group in group_by(detections, lambda entry: entry[:2]).items():
        locations = sorted({".".join(value.column[2:]) for *_, value in group})
        if key[0] is not None:
            yield *key, len(group), locations, max(
                value.row.loaded_at for *_, value in group
            )


def row_entity_pairs(data):
    for table, values in group_by(
        data.cells(nulls=True), lambda value: value.table
    ).items():
        rows, pair_counts = group_by(values, lambda value: value.row.row_id), Counter()
        for cells in rows.values():
            entity_types = {
                hit.entity_type for cell in cells for hit in data.hits(cell.text)
            }
            pair_counts.update(combinations(sorted(entity_types), 2))
        yield from (
            (*table, *pair, n, n / len(rows)) for pair, n in pair_counts.items()
        )


def snapshot_drift(data):
    values_by_day = group_by(
        data.values(["member_snapshots"]), lambda value: value.row.snapshot_date
    )
    reports = {
        day: data.pattern_report(values_by_day[day]) for day in sorted(values_by_day)
    }
    transitions = {(False, True): "appeared", (True, False): "vanished"}
    for key in set().union(*reports.values()):
        prev_score = None
        for day, findings in reports.items():
            score = findings[key].score if key in findings else 0.0
            status = "first"
            if prev_score is not None:
                status = transitions.get((prev_score > 0.1, score > 0.1), "steady")
            yield *key[3:], day, score, prev_score, status
            prev_score = score


def nonprod_copy_leaks(data):
    normalizers = {
        "EMAIL_ADDRESS": lower,
        "CREDIT_CARD": only_digits,
        "PHONE_NUMBER": lambda text: only_digits(text)[-10:],
    }
    detections = {
        (*value.column, hit.entity_type, normalizers[hit.entity_type](hit.text))
        for value in data.cells()
        for hit in data.hits(value.text)
        if hit.entity_type in normalizers
    }
    prod_values = {entry[4:] for entry in detections if entry[0] == "prod"}
    for key, group in group_by(detections, lambda entry: entry[:5]).items():
        leaked = sum(entry[4:] in prod_values for entry in group)
        if key[0] != "prod":
            yield *key, len(group), leaked, leaked / len(group)


def subject_access_search(data):
    members = [row for row in data.rows("member_snapshots") if row.email is not None]
    members_by_email = group_by(members, lambda row: lower(row.email.strip(" \t\r\n")))
    matches = []
    for address, value in _find_emails(data):
        member_ids = {row.member_id for row in members_by_email[address]}
        matches += [
            (member_id, *value.column, value.row)
            for member_id in member_ids
            if len(member_ids) <= 10
        ]
    for key, group in group_by(matches, lambda entry: entry[:5]).items():
        rows = [entry[5] for entry in group]
        yield *key, len({row.row_id for row in rows}), max(
            row.captured_at for row in rows
        )


def url_parameter_leaks(data):
    detections = []
    for visit in data.once("web_visits"):
        for param in (
            (visit.page_url or "").partition("#")[0].partition("?")[2].split("&")
        ):
            name, separator, value = param.partition("=")
            if not re.search("%(?![0-9A-Fa-f]{2})", value):
                value = unquote_plus(value, errors="replace")
            detections += [
                (name, hit, visit.visit_id) for hit in data.hits(value) if separator
            ]
    for key, group in group_by(
        detections, lambda entry: (entry[0], entry[1].entity_type)
    ).items():
        yield *key, len({entry[2] for entry in group}), max(
            entry[1].score for entry in group
        )


def _iter_string_values(node, path):
    if isinstance(node, str):
        yield Value((path,), node, None)
    elif isinstance(node, dict):
        for key, child in node.items():
            yield from _iter_string_values(child, f"{path}.{key}")
    elif isinstance(node, list):
        for child in node:
            yield from _iter_string_values(child, f"{path}[]")


def parse_json_object(text):
    try:
        document = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def json_payload_scan(data):
    documents = (
        parse_json_object(visit.form_json or "") for visit in data.rows("web_visits")
    )
    values = [
        value for document in documents for value in _iter_string_values(document, "$")
    ]
    findings = report(values, lambda value: data.hits(value.text))
    return [(*key, *finding) for key, finding in findings.items()]


def lineage_label_propagation(data):
    columns = {column.column_id: column for column in data.rows("catalog_columns")}
    for start in columns.values():
        node, visited = start, set()
        while (
            node
            and node.column_id not in visited
            and node.steward_label in (None, "NONE")
        ):
            visited.add(node.column_id)
            node = columns.get(node.source_column_id)
        if node and node.column_id not in visited:
            has_conflict = start.steward_label == "NONE"
            yield start.column_id, node.column_id, node.steward_label, len(
                visited
            ), has_conflict


def linked_column_groups(data):
    address_columns = {(address, value.column) for address, value in _find_emails(data)}
    column_counts = Counter(address for address, _ in address_columns)
    rare_by_column = group_by(
        (p for p in address_columns if column_counts[p[0]] <= 100), lambda pair: pair[1]
    )
    addresses = {
        column: {address for address, _ in group}
        for column, group in rare_by_column.items()
    }
    components = {column: {column} for column in addresses}
    for a, b in combinations(addresses, 2):
        shared_count = len(addresses[a] & addresses[b])
        if shared_count >= 3 and 10 * shared_count >= max(
            len(addresses[a]), len(addresses[b])
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    cells = group_by(data.cells(nulls=True), lambda value: value.column)
    for column, group in components.items():
        group_id = min(value.row.cell_id for member in group for value in cells[member])
        yield *column, group_id, len(group), len(addresses[column])
