"""Tests for idempotency and crash recovery of stored results, and for side outputs."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from colsieve import PatternDetector
from colsieve.estate import DataEstate
from colsieve.jobs import discover_jobs
from colsieve.keys import COLUMN_FIELDS
from colsieve.sources.stored import AppendTable, SnapshotTable
from colsieve.sources.views import View
from colsieve.state.cells import CurrentCells, CurrentDetections
from colsieve.state.ledger import ScanLedger
from tests.brute_force import leaks, scans
from tests.brute_force.data import four_names
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    settings,
    sum_task_metric,
)

JOBS = discover_jobs()


@pytest.fixture
def run(spark, awkward, tmp_path):
    return lambda name: JOBS[name](spark, awkward.folder, output_dir=str(tmp_path))


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: SnapshotTable(spark, f"{tmp_path}/{name}")


@pytest.fixture
def scanned(monkeypatch) -> list:
    """Record the rows passed to ``PatternDetector.detect``."""
    rows, original_detect = [], PatternDetector.detect

    def spy_detect(detector, df, text):
        rows.extend(df.collect())
        return original_detect(detector, df, text)

    monkeypatch.setattr(PatternDetector, "detect", spy_detect)
    return rows


def make_captures(spark, start: int, end: int, cells: int):
    """Build captures with ids in ``[start, end)`` and the same timestamp.

    The captures are assigned round-robin to ``cells`` cells of a single column.
    """
    return spark.range(start, end).selectExpr(
        "'c' AS table_catalog",
        "'s' AS table_schema",
        "'t' AS table_name",
        "'code' AS column_name",
        f"id % {cells} AS row_id",
        "id AS cell_id",
        "string(id) AS string_value",
        "TIMESTAMP_NTZ '2024-01-01' AS captured_at",
    )


def with_cells(data_dir: Path, cells, dataset) -> str:
    """Write ``cells`` and the recognizers of ``dataset`` to ``data_dir`` and return its path."""
    cells.write.parquet(f"{data_dir}/cell_values.parquet")
    pq.write_table(dataset.table("recognizers"), data_dir / "recognizers.parquet")
    return str(data_dir)


def test_failed_write_leaves_table_unchanged(spark, stored):
    table = stored("numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('broken')) AS id")
        )
    assert_rows_equal(
        table.replace(table.read().selectExpr("id + 10 AS id")), [(10,), (11,)]
    )


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    for label in ("b", "a", "b"):
        table.append(spark.range(1), label)
    assert (table.labels, table.read().count()) == (["b", "a"], 2)


@pytest.mark.parametrize(
    "name",
    [
        "column_tag_merge",
        "incremental_scan",
        "report_upsert",
        "resumable_scan",
        "value_detections",
    ],
)
def test_job_is_idempotent(awkward, run, name):
    run(name)
    assert_rows_equal(run(name), getattr(scans, name)(awkward))


def test_merge_handles_out_of_order_and_replayed_batches(spark, awkward, tmp_path):
    cells_df = DataEstate(spark, awkward.folder).read("cell_values")
    for batch_id in (2, 0, 1, 0):
        CurrentCells(spark, str(tmp_path)).merge(
            cells_df.where(f"pmod(cell_id, 3) = {batch_id}")
        )
    current_df = CurrentCells(spark, str(tmp_path)).read()
    assert_rows_equal(current_df, scans.current_cells_merge(awkward))
    stored_row_count = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert stored_row_count == current_df.count()


def test_small_batch_rewrites_only_affected_bucket(spark, medium, tmp_path):
    cells_df = DataEstate(spark, medium.folder).read("cell_values")
    table = CurrentCells(spark, str(tmp_path), buckets=8)
    table.merge(cells_df)
    before = set(tmp_path.glob("cells/*/bucket=*"))
    CurrentCells(spark, str(tmp_path), buckets=3).merge(
        cells_df.orderBy("cell_id").limit(1)
    )
    after = set(tmp_path.glob("cells/*/bucket=*"))
    assert (len(before), len(after), len(after - before)) == (8, 8, 1)
    assert_rows_equal(table.read(), scans.current_cells_merge(medium))


@pytest.mark.parametrize("kept", ["values", "detections"])
def test_merge_shuffles_and_sorts_once(spark, awkward, tmp_path, monkeypatch, kept):
    if kept == "values":
        table = CurrentCells(spark, str(tmp_path))
    else:
        table = CurrentDetections(
            spark, str(tmp_path), DataEstate(spark, awkward.folder).patterns()
        )
    table.merge(make_captures(spark, 0, 20, cells=30))
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    table.merge(make_captures(spark, 20, 40, cells=30))
    assert re.findall(r"(?m)^\(\d+\) (Exchange|Sort)$", "".join(plans)) == [
        "Exchange",
        "Sort",
    ]


def test_merge_reads_batch_and_stored_detections_once(spark, awkward, tmp_path):
    estate = DataEstate(
        spark, with_cells(tmp_path, make_captures(spark, 0, 3000, cells=3000), awkward)
    )
    table = CurrentDetections(spark, f"{tmp_path}/out", estate.patterns())
    batch_df = estate.read("cell_values")
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    table.merge(batch_df)
    assert (
        sum_task_metric(spark, "inputRecords", lambda: table.merge(batch_df)) // 3000
        == 2
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_detection_merge_handles_null_keys_duplicates_and_empty_batches(
    spark, awkward, tmp_path
):
    # The email address is synthetic.
    value_expr = (
        "CASE cell_id WHEN 4 THEN NULL WHEN 5 THEN '' ELSE 'kim@post.example' END"
    )
    batch_df = make_captures(spark, 0, 6, cells=3).replace(0, None, "row_id")
    batch_df = batch_df.withColumn("string_value", F.expr(value_expr))
    detector = DataEstate(spark, awkward.folder).patterns().of_types("EMAIL_ADDRESS")
    table = CurrentDetections(spark, f"{tmp_path}/100% of cells", detector)
    for predicate in ("false", "cell_id > 1", "false", "cell_id <= 3"):
        table.merge(batch_df.union(batch_df).where(predicate))
    assert_rows_equal(table.read().select("row_id", "cell_id"), [(None, 3)])
    assert_rows_equal(
        table.scan().report().select("value_count", "scanned_values"), [(1, 2)]
    )


def test_upsert_task_count_scales_with_bucket_size(spark, tmp_path):
    table = CurrentCells(spark, str(tmp_path), buckets=4)
    with settings(spark, {"spark.colsieve.rowsPerUpsertTask": "500"}):
        for start in (0, 1000, 2000):
            table.merge(make_captures(spark, start, start + 1000, cells=2500))
    file_row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert len(file_row_counts) == 6 and max(file_row_counts) <= 500
    assert_rows_equal(table.read(), make_captures(spark, 500, 3000, cells=2500))


def test_merge_deduplicates_hot_keys_before_repartitioning(
    spark, tmp_path, monkeypatch
):
    batch_df = make_captures(spark, 0, 1000, cells=2)
    shuffled_row_counts = []
    original_repartition = type(batch_df).repartitionById

    def spy_repartition(df, *args):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(batch_df), "repartitionById", spy_repartition)
    table = CurrentCells(spark, str(tmp_path))
    with settings(spark, {"spark.colsieve.rowsPerKey": "100"}):
        table.merge(batch_df)
    assert shuffled_row_counts == [2]
    assert_rows_equal(table.read(), make_captures(spark, 998, 1000, cells=2))


def test_merge_ignores_empty_batches_and_treats_null_keys_as_equal(spark, tmp_path):
    batch_df = make_captures(spark, 0, 6, cells=2).replace(0, None, "row_id")
    table = CurrentCells(spark, str(tmp_path))
    for predicate in ("false", "cell_id > 2", "false", "cell_id <= 2"):
        table.merge(batch_df.where(predicate))
    assert_rows_equal(table.read(), batch_df.where("cell_id >= 4"))


def test_erasure_removes_detections_and_raw_values_are_never_stored(
    spark, awkward, tmp_path
):
    estate = DataEstate(spark, awkward.folder)
    table = CurrentDetections(spark, str(tmp_path), estate.patterns())

    def merge_capture(cell_id: int, value: str | None):
        row = (
            cell_id,
            "c",
            "s",
            "t",
            "mail",
            1,
            value,
            datetime(2024, 1, cell_id),
            None,
        )
        table.merge(spark.createDataFrame([row], estate.read("cell_values").schema))
        return [detection.entity_type for detection in table.read().collect()]

    # The email address is synthetic.
    assert "EMAIL_ADDRESS" in merge_capture(2, "kim@post.example")
    assert not any(
        "kim@" in str(pq.read_table(file)) for file in tmp_path.rglob("*.parquet")
    )
    assert merge_capture(3, None) == merge_capture(1, "kim@post.example") == []
    assert table.scan().report().isEmpty()


def test_rerun_leaves_single_snapshot_readable_by_table_name(spark, tmp_path, run):
    run("value_detections")
    detections_df = run("value_detections")
    stored_row_count = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert stored_row_count == detections_df.count()
    assert_rows_equal(
        spark.table("colsieve_value_detections").select(detections_df.columns),
        detections_df,
    )


def test_snapshots_from_previous_applications_are_listed_but_not_deleted(
    spark, tmp_path, caplog
):
    previous_snapshot = tmp_path / "00000001-0123abcd-data"
    spark.range(1).write.parquet(str(previous_snapshot))
    (previous_snapshot / "_COMMITTED").touch()
    table = SnapshotTable(spark, str(tmp_path), keep=1)
    for size in (2, 3, 4):
        table.replace(spark.range(size))
    assert (
        table.superseded() == [str(previous_snapshot)]
        and len([*tmp_path.iterdir()]) == 3
    )
    assert "1 superseded folders of earlier runs" in caplog.text


def test_saved_result_does_not_overwrite_unrelated_table(spark, stored):
    spark.range(3).write.saveAsTable("orders_of_the_firm")
    with pytest.raises(ValueError, match="not a saved result"):
        stored("numbers").replace(spark.range(1), table_name="orders_of_the_firm")
    with pytest.raises(ValueError, match="not a saved result"):
        CurrentCells(spark, stored("cells").path, table_name="orders_of_the_firm")
    assert spark.table("orders_of_the_firm").count() == 3


def test_view_refreshes_on_every_write_and_after_crash(spark, tmp_path):
    path = f"{tmp_path}/the firm's loads"
    view = View("default.loads", ["-id AS id"], "id > 0")
    table = AppendTable(spark, path, "id bigint", view=view)
    assert spark.table("loads").collect() == []
    table.append(spark.range(2), "a", "1")
    table.append(spark.range(5, 6), "b")
    table.append(spark.range(3), "a", "2")
    assert_rows_equal(spark.newSession().table("loads"), [(-1,), (-2,), (-5,)])

    AppendTable(spark, path, "id bigint").append(spark.range(7, 8), "c")
    AppendTable(spark, path, "id bigint", view=view)
    assert_rows_equal(spark.table("loads"), [(-1,), (-2,), (-5,), (-7,)])


@pytest.mark.parametrize(
    "name", ["current_cells_merge", "incremental_scan", "resumable_scan"]
)
def test_multi_directory_result_is_readable_by_table_name(spark, awkward, run, name):
    run(name)
    assert_rows_equal(
        spark.table(f"colsieve_{name}").drop("error_count"),
        getattr(scans, name)(awkward),
    )


@pytest.mark.parametrize(
    "name, last", [("resumable_scan", "ledger"), ("incremental_scan", "history")]
)
def test_rerun_recovers_from_crash_before_final_write(
    spark, awkward, tmp_path, run, monkeypatch, name, last
):
    original_append = AppendTable.append

    def failing_append(table, *args):
        if table.path.endswith(last) and table.labels:
            raise OSError("power cut")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "append", failing_append)
        run(name)
    expected = list(getattr(scans, name)(awkward))
    assert_rows_equal(run(name), expected)
    if last == "ledger":
        detections_df = ScanLedger(spark, str(tmp_path)).detections()
        assert detections_df.count() == sum(entry[-1] for entry in expected)


def test_resume_after_crash_skips_committed_batches(
    spark, awkward, tmp_path, monkeypatch, scanned
):
    options = {"output_dir": str(tmp_path), "first_tables": "*.*.*"}
    options["rows_per_commit"] = len(awkward.rows("cell_values")) // 3
    original_append = AppendTable.append

    def failing_append(table, *args):
        if table.path.endswith("detections") and table.labels:
            raise OSError("power cut")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "append", failing_append)
        JOBS["resumable_scan"](spark, awkward.folder, **options)
    committed_tables = {
        entry[:3] for entry in ScanLedger(spark, str(tmp_path)).read().collect()
    }
    scanned.clear()
    ledger_df = JOBS["resumable_scan"](spark, awkward.folder, **options)
    assert (
        committed_tables
        and scanned
        and not committed_tables & {four_names(row)[:3] for row in scanned}
    )
    assert_rows_equal(
        ledger_df, [(*row[:3], 1, *row[4:]) for row in scans.resumable_scan(awkward)]
    )


@pytest.mark.parametrize("groups, passes", [(1, 2), (15, 3)])
def test_input_passes_do_not_scale_with_run_or_batch_count(
    spark, awkward, tmp_path, groups, passes
):
    cells_df = make_captures(spark, 0, 6000, cells=6000)
    cells_df = cells_df.withColumn("table_name", F.expr("concat('t', cell_id % 15)"))
    data_dir = with_cells(tmp_path, cells_df, awkward)

    def run_scan():
        ledger_df = JOBS["resumable_scan"](
            spark, data_dir, rows_per_commit=6000 // groups
        )
        assert [entry.scanned_values for entry in ledger_df.collect()] == [400] * 15

    assert sum_task_metric(spark, "inputRecords", run_scan) // 6000 == passes


def test_multi_batch_run_handles_edge_cases_and_crash_and_cleans_up_staging(
    spark, awkward, tmp_path, monkeypatch
):
    # The email address is synthetic.
    values = [(1, "kim@post.example")] * 2 + [
        (None, "kim@post.example"),
        (2, ""),
        (3, None),
    ]
    table_names = ["", "a/=%", *"bcdefghijklm"]
    rows = [
        ("c", "s", name, "mail", *value)
        for name in (*table_names, None)
        for value in values
    ]
    rows += [
        ("c", "s", "no_value", "mail", 4, None),
        ("c", "s", "no_column", None, *values[0]),
    ]
    cells_df = spark.createDataFrame(
        rows, f"{COLUMN_FIELDS}, cell_id bigint, string_value string"
    )
    detector = DataEstate(spark, awkward.folder).patterns().of_types("EMAIL_ADDRESS")
    ledger = ScanLedger(spark, str(tmp_path), rows_per_commit=1)
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    original_append = AppendTable.append

    def failing_append(table, *args):
        if table.path.endswith("ledger") and table.labels:
            raise OSError("power cut")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "append", failing_append)
        ledger.run(1, cells_df, detector)
    assert (ledger.run(2, cells_df, detector), ledger.run(3, cells_df, detector)) == (
        15,
        0,
    )
    expected = [(name, 2 if name else 1, 4, 3, 0) for name in table_names]
    expected += [("no_value", 2, 0, 0, 0), ("no_column", 2, 1, 0, 0)]
    assert_rows_equal(ledger.read().drop("table_catalog", "table_schema"), expected)
    assert ledger.detections().count() == 3 * len(table_names)
    assert not [*Path(spark.conf.get("spark.checkpoint.dir")).glob("split-*")]
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost


def test_incremental_scan_processes_rest_of_quarter_and_late_arriving_rows(
    spark, awkward, tmp_path, scanned
):
    pq.write_table(awkward.table("recognizers"), tmp_path / "recognizers.parquet")
    cells = awkward.table("cell_values").sort_by("loaded_at")
    cutoff = cells["loaded_at"][len(cells) * 3 // 8]

    def run_incremental_scan(rows):
        scanned.clear()
        pq.write_table(rows, tmp_path / "cell_values.parquet")
        return JOBS["incremental_scan"](
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )

    run_incremental_scan(cells[1:].filter(pc.field("loaded_at") <= cutoff))
    run_incremental_scan(cells[1:])
    assert len(scanned) == len(cells.filter(pc.field("loaded_at") > cutoff))
    assert_rows_equal(run_incremental_scan(cells), scans.incremental_scan(awkward))
    assert 0 < len(scanned) < len(cells) / 2


def test_detections_are_partitioned_by_entity_type(run, stored):
    entity_types = {row.entity_type for row in run("value_detections").collect()}
    partition_dirs = Path(stored("detections").location).glob("entity_type=*")
    assert {
        unquote(path.name).removeprefix("entity_type=") for path in partition_dirs
    } == entity_types


@pytest.mark.parametrize("scan", ["pattern_scan", "model_scan"])
def test_flagged_scan_also_saves_full_report(awkward, run, stored, scan):
    columns = run(f"{scan}_flagged").columns
    assert_rows_equal(
        stored("report").read().select(columns),
        getattr(scans, f"{scan}_report")(awkward),
    )


def test_failed_values_are_stored_with_row_key(awkward, run, stored):
    run("detector_error_counts")
    oversized_values = (
        value for value in awkward.values() if len(value.named or "") > 10_000
    )
    failure_counts = Counter(
        (*value.column[2:], str(awkward.key(value.row))) for value in oversized_values
    )
    reason = "text is longer than 10000 code points"
    assert_rows_equal(
        stored("failures").read(),
        [(*key, reason, n) for key, n in failure_counts.items()],
    )


def test_malformed_json_documents_are_quarantined(awkward, run, stored):
    run("json_payload_scan")
    form_counts = Counter(
        (visit.visit_id, visit.form_json) for visit in awkward.rows("web_visits")
    )
    expected = [
        (visit_id, form, count)
        for (visit_id, form), count in form_counts.items()
        if form is not None and leaks.parse_json_object(form) is None
    ]
    assert_rows_equal(stored("quarantine").read().drop("problem"), expected)


def test_invalid_requests_are_stored_with_rejection_reason(run, stored):
    run("requested_scans")
    assert dict(
        stored("rejected").read().select("request_id", "problem").collect()
    ) == {
        **dict.fromkeys((8, 9, -13), "bad_pattern"),
        10: "bad_sample_size",
        11: "bad_threshold",
        12: "unsupported_language",
    }
