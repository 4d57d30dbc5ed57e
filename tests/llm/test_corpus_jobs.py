"""Test the built-in jobs on generated tables against pure Python and the tokenizer libraries."""

from __future__ import annotations

import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from colsieve.llm import in_plain_sql, jobs
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.brute_force import library_encoder


@pytest.fixture(scope="module")
def rows(medium) -> list[tuple[int, str]]:
    return sorted((row.doc_id, row.text) for row in medium.rows("documents"))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def held_out_accuracy(dataset, predictions: dict) -> float:
    held_out_labels = [
        label for label in dataset.rows("labels") if is_held_out(label.doc_id)
    ]
    return np.mean(
        [predictions[label.doc_id] == label.quality for label in held_out_labels]
    )


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("table", ["documents", "embeddings"])
def test_near_duplicates_match_reference_sql(spark, medium, table):
    job_name = f"near_duplicate_{table}"
    with duckdb.connect() as conn:
        conn.register(table, medium.table(table))
        expected = conn.sql(getattr(in_plain_sql, job_name.upper()))
        actual = getattr(jobs, job_name)(spark, medium.folder)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def test_license_report(spark, medium, rows):
    report = sorted(jobs.license_report(spark, medium.folder).collect())
    for row, (doc_id, text) in zip(report, rows, strict=True):
        n_words, notices = brute_force.find_common_notices(text)
        positions = [pos for pos, _ in notices] or [None]
        labels = sorted({label for _, label in notices})
        assert row[:6] == (
            doc_id,
            n_words,
            len(notices),
            positions[0],
            positions[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        assert (0 < row.score <= 1) == bool(row.labels)
        assert ("gpl-3" in row.labels) >= (
            "GNU General Public License, version 3" in text
        )


def test_quality_scores_are_accurate_without_label_leakage(spark, medium, tmp_path):
    scores = jobs.quality_scores(spark, medium.folder).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    assert (
        held_out_accuracy(medium, {row.doc_id: row.predicted for row in scores}) > 0.92
    )

    flipped_labels = [
        {"doc_id": label.doc_id, "quality": label.quality ^ is_held_out(label.doc_id)}
        for label in medium.rows("labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(medium.table("documents"), tmp_path / "documents.parquet")
    assert_rows_equal(jobs.quality_scores(spark, str(tmp_path)), scores)


def test_quality_rule_report(spark, medium, rows):
    report = sorted(jobs.quality_rule_report(spark, medium.folder).collect())
    for row, (doc_id, text) in zip(report, rows, strict=True):
        n_words, *_, n_repeated = counts = brute_force.text_counts(text)
        assert row[:7] == (doc_id, *counts, n_words < 50 or 2 * n_repeated > n_words)
        assert not (row.base_failed and row.kept)
    assert held_out_accuracy(medium, {row.doc_id: row.kept for row in report}) > 0.9


def test_secret_report(spark, medium, rows):
    report = sorted(jobs.secret_report(spark, medium.folder).collect())
    for row, (doc_id, text) in zip(report, rows, strict=True):
        spans = [
            ":".join(map(str, span))
            for span in brute_force.find_formatted_secrets(text)
        ]
        counts = (
            sum(s.startswith(kind) for s in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row == (doc_id, *counts, digest(",".join(spans)), ",".join(spans))


def test_token_store_report(spark, medium, rows):
    encoded_docs = [
        [*library_encoder("byte_bpe_50k.json")(text), 0] for _, text in rows
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], start, len(token_ids), brute_force.crc32(token_ids))
        for row, start, token_ids in zip(rows, starts, encoded_docs)
    ]
    assert_rows_equal(jobs.token_store_report(spark, medium.folder), expected)


def test_token_count_report(spark, medium, rows):
    counts = [len(library_encoder("byte_bpe_50k.json")(text)) for _, text in rows]
    expected = [
        (i, len(text.encode()), n, n > 512) for (i, text), n in zip(rows, counts)
    ]
    assert_rows_equal(jobs.token_count_report(spark, medium.folder), expected)


def test_bpe_round_trip(spark, medium, rows):
    encoded_docs = [
        library_encoder("byte_bpe_multi_50k.tiktoken")(text) for _, text in rows
    ]
    expected = [
        (doc_id, len(token_ids), digest(",".join(map(str, token_ids))), digest(text))
        for (doc_id, text), token_ids in zip(rows, encoded_docs)
    ]
    assert_rows_equal(jobs.bpe_round_trip(spark, medium.folder), expected)


def test_packing_report(spark, medium, rows):
    chunks = jobs.packing_report(spark, medium.folder).collect()
    assert_rows_equal(
        [row[:5] for row in chunks], brute_force.split_into_chunks(rows, 2_048)
    )
    n_sequences = brute_force.count_sequences(
        [(*row[5:], row.length) for row in chunks], 2_048
    )
    assert n_sequences <= 1.005 * sum(row.length for row in chunks) / 2_048
