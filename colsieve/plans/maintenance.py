"""Jobs that keep persisted results up to date. All are safe to interrupt and rerun."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.estate import IS_STRING_COLUMN, DataEstate
from colsieve.keys import COLUMN_KEY
from colsieve.operators.ranking import top_n_per_group
from colsieve.operators.report import (
    COUNTED_REPORT_COLUMNS,
    Band,
    build_findings_report,
)
from colsieve.scan import scan_values
from colsieve.sources.shared import get_job_dir, materialize
from colsieve.state.cells import CurrentCells, CurrentDetections
from colsieve.state.history import ReportHistory
from colsieve.state.ledger import ROWS_PER_COMMIT, ScanLedger, count_rows_per_table
from colsieve.state.saved_report import SavedReport
from colsieve.state.tags import ColumnTags

TAGGING_BAND = Band(upper=float("inf"))


def current_cells_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_current_cells_merge",
) -> DataFrame:
    """Upsert the latest version of each cell into a table, one quarterly batch at a time.

    Returns the persisted table. An erased cell keeps its row, with a null value.
    """
    cells_df = DataEstate(spark, data_dir).read("cell_values")
    current_cells = CurrentCells(
        spark, get_job_dir(spark, "cells", output_dir), table_name=table_name
    )
    for quarter in _list_load_quarters(cells_df):
        current_cells.merge(_filter_by_load_quarter(cells_df, quarter))
    return current_cells.read()


def erasure_aware_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_erasure_aware_scan",
) -> DataFrame:
    """Apply updates and erasures batch by batch, dropping removed data from detections and report.

    Returns the persisted report for the current cell values. Raw values are never persisted.
    """
    estate = DataEstate(spark, data_dir)
    job_dir = get_job_dir(spark, "erasures", output_dir)
    cells_df = estate.read_for_scan("cell_values")
    current_detections = CurrentDetections(spark, job_dir, estate.patterns())
    batches = [
        _filter_by_load_quarter(cells_df, quarter)
        for quarter in _list_load_quarters(estate.read("cell_values"))
    ]
    for batch_df in batches or [cells_df]:
        current_detections.merge(batch_df)
        report_df = current_detections.scan().save(job_dir, table_name)
    return report_df.select(*COUNTED_REPORT_COLUMNS)


def report_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    rescan_from: str = "2024-07-01",
    output_dir: str | None = None,
    table_name: str | None = "colsieve_report_upsert",
) -> DataFrame:
    """Save a report for the loads before ``rescan_from``, then upsert a rescan of the rest.

    The rescan replaces all findings for each table it covers, even if it finds nothing. Returns
    the persisted report, where ``scan_no`` identifies the scan that produced each row.
    """
    estate = DataEstate(spark, data_dir)
    cells_df = estate.read_for_scan("cell_values")
    detector = estate.patterns()
    is_before_cutoff = F.col("loaded_at") < F.lit(rescan_from).cast("timestamp_ntz")
    report = SavedReport(spark, get_job_dir(spark, "report", output_dir))
    report.merge(scan_values(cells_df.where(is_before_cutoff), detector), scan_no=1)
    report.merge(scan_values(cells_df.where(~is_before_cutoff), detector), scan_no=2)
    if table_name:
        report.publish(table_name)
    return report.read()


def incremental_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_incremental_scan",
) -> DataFrame:
    """Scan each quarterly batch incrementally and maintain a history of the cumulative report.

    Returns the history: for each ``load_quarter``, the cumulative findings for the columns that
    received rows in that quarter. Quarters with new rows since the last run are refreshed. In the
    persisted table, the quarter column is named ``load_date``.
    """
    estate = DataEstate(spark, data_dir)
    cells_df = estate.read_for_scan("cell_values")
    job_dir = get_job_dir(spark, "history", output_dir)
    history = ReportHistory(spark, job_dir, estate.patterns(), table_name)
    for quarter in _list_load_quarters(estate.read("cell_values")):
        history.add_load(_filter_by_load_quarter(cells_df, quarter), quarter)
    return history.read().withColumnRenamed("load_date", "load_quarter")


def resumable_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    rows_per_commit: int = ROWS_PER_COMMIT,
    first_tables: str = "prod.*.*",
    output_dir: str | None = None,
    table_name: str | None = "colsieve_resumable_scan",
) -> DataFrame:
    """Scan the high-priority tables first, then resume from the ledger until all are scanned.

    Returns the ledger: for each table, the run that completed it, its non-null value count and its
    persisted detection count. A crash loses about ``rows_per_commit`` rows of progress.
    """
    estate = DataEstate(spark, data_dir)
    cells_df = estate.read_for_scan("cell_values")
    detector = estate.patterns()
    job_dir = get_job_dir(spark, "ledger", output_dir)
    open_ledger = partial(ScanLedger, spark, job_dir, rows_per_commit, table_name)
    row_counts_df = materialize(count_rows_per_table(cells_df))
    open_ledger().run(1, cells_df, detector, first_tables, row_counts_df)
    run_no = 2
    while open_ledger().run(run_no, cells_df, detector, sizes=row_counts_df):
        run_no += 1
    return ScanLedger(spark, job_dir).read().drop("error_count")


def column_tag_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    band: Band = TAGGING_BAND,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_column_tag_merge",
) -> DataFrame:
    """Tag each string column with its top entity type. Steward labels take precedence.

    ``proposed_tag`` is the column's highest-scoring finding within ``band``. ``tag_source`` records
    where ``tag`` came from, and ``disputed`` is true if the scan and the steward disagree.
    """
    estate = DataEstate(spark, data_dir)
    columns_df = estate.read("catalog_columns").where(IS_STRING_COLUMN)
    tags = ColumnTags(spark, get_job_dir(spark, "tags", output_dir))
    tags.merge_labels(columns_df)
    scan = scan_values(estate.cell_values(), estate.patterns()).with_gaps_stored()
    findings_df = build_findings_report(scan.tallies)
    order_by = [F.desc("score"), "entity_type"]
    top_findings_df = top_n_per_group(
        findings_df.where(band.holds()), COLUMN_KEY, order_by, 1, "place"
    )
    proposals_df = columns_df.join(top_findings_df, list(COLUMN_KEY))
    tags.merge_proposals(
        proposals_df.selectExpr("column_id", "entity_type AS proposed_tag")
    )
    if table_name:
        tags.publish(table_name)
    return tags.read()


def _list_load_quarters(cells_df: DataFrame) -> list[date]:
    """Return the sorted start dates of the quarters with loaded data (at most four per year)."""
    quarters_df = cells_df.selectExpr(
        "trunc(date(loaded_at), 'QUARTER') AS quarter"
    ).distinct()
    return sorted(row.quarter for row in quarters_df.collect())


def _filter_by_load_quarter(cells_df: DataFrame, quarter: date) -> DataFrame:
    start = f"TIMESTAMP_NTZ '{quarter}'"
    return cells_df.where(
        f"loaded_at >= {start} AND loaded_at < {start} + INTERVAL 3 MONTHS"
    )
