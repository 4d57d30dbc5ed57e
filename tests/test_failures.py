"""Tests that jobs persist and log detector failures, and that workers load each model once."""

from __future__ import annotations

import inspect
import os
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from colsieve import FolderCatalog, NameDetector, NameModel, SnapshotTable, scan_tables
from colsieve.jobs import discover_jobs

JOBS = discover_jobs()
MODEL_JOBS = [
    name for name, job in JOBS.items() if "model" in inspect.signature(job).parameters
]
FAILING_MODEL = NameModel("Failing", lambda: lambda texts: 1 / 0)


@pytest.fixture(scope="module")
def with_endless_searches(small, tmp_path_factory) -> str:
    """Copy the small dataset, adding a regex and values that cause catastrophic backtracking."""
    tables = {
        path.stem: pq.read_table(path) for path in Path(small.folder).glob("*.parquet")
    }
    pathological_text = '{"link": "/?q=b-' + "a" * 60 + '"}'
    for name, column, value in (
        ("cell_values", "string_value", pathological_text),
        ("service_notes", "body", pathological_text),
        ("web_visits", "page_url", pathological_text),
        ("web_visits", "form_json", pathological_text),
        ("member_snapshots", "staff_comment", pathological_text),
        ("member_snapshots", "interests", [pathological_text]),
    ):
        table = tables[name]
        mask = [i % 100 == 0 for i in range(len(table))]
        updated_column = pc.if_else(
            mask, pa.scalar(value, table[column].type), table[column]
        )
        tables[name] = table.set_column(
            table.column_names.index(column), column, updated_column
        )
    recognizer_row = {
        "recognizer_name": "nested",
        "origin": "custom",
        "entity_type": "RUN",
        "lang": "en",
    }
    recognizer_row |= {"enabled": True, "regex": "(?:a+)+b", "score": 1.0}
    registry = tables["recognizers"]
    tables["recognizers"] = pa.Table.from_pylist(
        [*registry.to_pylist(), recognizer_row], registry.schema
    )

    data_dir = tmp_path_factory.mktemp("endless")
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_job_persists_and_logs_model_failures(spark, small, tmp_path, caplog, name):
    JOBS[name](spark, small.folder, model=FAILING_MODEL, output_dir=str(tmp_path))
    if name.startswith("stream_"):
        failure_count = (
            spark.read.parquet(f"{tmp_path}/result").where("error IS NOT NULL").count()
        )
    else:
        failures = SnapshotTable(spark, f"{tmp_path}/failures").read().collect()
        failure_count = sum(row.error_count for row in failures)
    assert (
        failure_count
        and f"the detector failed on {failure_count} values" in caplog.text
    )


def test_failed_notes_are_not_counted_as_scanned(spark, small, caplog):
    routes_df = JOBS["model_language_routing"](
        spark, small.folder, models={"en": FAILING_MODEL}
    )
    notes = small.once("service_notes")
    failure_count = sum(
        note.lang in ("en", None) and note.body is not None for note in notes
    )
    assert routes_df.where("status = 'failed'").collect() == [
        ("en", "failed", failure_count, None, None)
    ]
    assert f"failed on {failure_count} values" in caplog.text


def test_model_loads_once_per_worker_across_table_batches(spark, tmp_path):
    (tmp_path / "c/s").mkdir(parents=True)
    for i in range(24):
        pq.write_table(pa.table({"name": ["Ann"] * 50}), tmp_path / f"c/s/t{i}.parquet")
    load_log_path = tmp_path / "_loads"

    def load_model():
        with load_log_path.open("a") as log_file:
            print(os.getpid(), file=log_file)
        return lambda texts: [[(0, 1, "PER", 1.0)] for _ in texts]

    detector = NameDetector(NameModel("Counted", load_model))
    catalog = FolderCatalog(spark, str(tmp_path))
    assert (
        scan_tables(catalog, "*.*.*", detector, None, tables_per_plan=2)
        .report()
        .count()
        == 24
    )
    assert set(Counter(load_log_path.read_text().split()).values()) == {1}
