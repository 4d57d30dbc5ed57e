"""Streaming results match batch results regardless of batching, order, duplicates and restarts."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from colsieve import NameDetector
from colsieve.jobs import discover_jobs
from colsieve.sources.stored import BucketedTable
from colsieve.streaming.feeds import deduplicate_stream, read_file_stream
from colsieve.streaming.jobs import stream_scan_report
from colsieve.streaming.monitors import NoteDetections
from tests.brute_force import scans
from tests.brute_force.data import ReferenceDataset
from tests.helpers import assert_rows_equal, get_physical_plan, make_stub_model

STREAM_SOURCE_TABLES = {
    "stream_scan_report": "cell_values",
    "stream_note_detections": "service_notes",
    "stream_daily_hits": "web_visits",
    "stream_card_incidents": "cell_values",
    "stream_untagged_alerts": "cell_values",
}


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_restart_handles_late_and_duplicate_data(spark, awkward, tmp_path, name):
    for table in ("recognizers", "tagger_lexicon", "catalog_columns"):
        pq.write_table(awkward.table(table), tmp_path / f"{table}.parquet")
    rows = awkward.table(STREAM_SOURCE_TABLES[name])
    input_dir = tmp_path / f"{STREAM_SOURCE_TABLES[name]}.parquet"
    input_dir.mkdir()

    def write_chunks_and_run(*chunk_ids: int):
        for chunk_id in chunk_ids:
            chunk = rows.take(list(range(chunk_id, len(rows), 4)))
            pq.write_table(
                chunk, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            )
        return discover_jobs()[name](spark, str(tmp_path), output_dir=f"{tmp_path}/out")

    for chunk_ids in ([3], [1], [0], [3, 2]):
        assert_rows_equal(
            write_chunks_and_run(*chunk_ids),
            getattr(scans, name)(ReferenceDataset(tmp_path)),
        )
    assert_rows_equal(write_chunks_and_run(), getattr(scans, name)(awkward))
    if name != "stream_note_detections":
        assert_rows_equal(
            spark.table(f"colsieve_{name}"), getattr(scans, name)(awkward)
        )


@pytest.mark.parametrize("stored_first", [False, True])
def test_mid_batch_failure_recovers_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, monkeypatch, stored_first
):
    original_merge = BucketedTable.merge

    def fail_on_second_batch(table, changes, combine, label):
        if stored_first or label != "batch1":
            original_merge(table, changes, combine, label)
        if label == "batch1":
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(BucketedTable, "merge", fail_on_second_batch)
        stream_scan_report(spark, awkward.folder, output_dir=str(tmp_path))
    recovered_df = stream_scan_report(spark, awkward.folder, output_dir=str(tmp_path))
    assert_rows_equal(recovered_df, scans.stream_scan_report(awkward))


def test_detector_failure_is_counted_without_stopping_stream(spark, tmp_path):
    schema = "note_id bigint, member_id bigint, written_at timestamp_ntz, body string"
    notes_df = spark.createDataFrame(
        [(1, 5, None, "boom PER=1"), (2, 5, None, "PER=1")], schema
    )
    notes_df.coalesce(1).write.parquet(f"{tmp_path}/inbox")
    monitor = NoteDetections(spark, f"{tmp_path}/out", NameDetector(make_stub_model()))
    query = monitor.start(
        read_file_stream(spark, f"{tmp_path}/inbox", schema, files_per_batch=1)
    )
    query.awaitTermination()
    assert_rows_equal(monitor.read(), [(2, "PERSON", 5, None, 1.0)])
    assert_rows_equal(monitor.failures(), [(1, "ValueError", 1)])
    assert query.recentProgress[0].observedMetrics["detector"].failed_values == 1


def test_overwritten_single_file_source_is_reprocessed(spark, awkward, tmp_path):
    pq.write_table(awkward.table("recognizers"), tmp_path / "recognizers.parquet")
    for rows in (awkward.table("cell_values")[:50], awkward.table("cell_values")):
        pq.write_table(rows, tmp_path / "cell_values.parquet")
        report_df = stream_scan_report(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
    assert_rows_equal(report_df, scans.stream_scan_report(awkward))


def test_deduplication_passes_only_key_columns_to_python_udf(spark):
    df = (
        spark.range(6)
        .selectExpr("id % 2 AS key", "string(id % 2) AS wide_text")
        .checkpoint()
    )
    deduplicated_df = deduplicate_stream(df, "key")
    assert_rows_equal(deduplicated_df, [(0, "0"), (1, "1")])
    [udf_call] = re.findall(
        r"is_first_in_batch\(.*", get_physical_plan(deduplicated_df)
    )[:1]
    assert "wide_text" not in udf_call


def test_stream_preserves_session_config(spark, awkward):
    original_conf = spark.conf.getAll
    stream_scan_report(spark, awkward.folder, batches=1)
    assert spark.conf.getAll == original_conf
