"""Core scan logic: run a detector over tables and build a per-column risk report."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession

from colsieve.detectors.base import Detector
from colsieve.failures import write_failures
from colsieve.functions.text import context_text
from colsieve.keys import COLUMN_KEY, TABLE_FIELDS, TABLE_KEY
from colsieve.operators.report import (
    REPORT_ORDER,
    SCORE_AGGREGATES,
    Band,
    build_findings_report,
    tally,
)
from colsieve.operators.reshape import (
    LONG_FORMAT_COLUMNS,
    melt,
    union_all,
    unnest,
    get_values_to_scan,
    with_column_key,
)
from colsieve.operators.sampling import DEFAULT_SAMPLE_SIZE, sample_tables
from colsieve.sources.catalog import READ_ERRORS, Catalog, Table, UnreadableTable
from colsieve.sources.settings import create_settings_table
from colsieve.sources.shared import get_job_dir, materialize
from colsieve.sources.stored import SnapshotTable
from colsieve.threads import map_concurrently

TABLES_PER_PLAN = 50
SCAN_AGGREGATES = (*SCORE_AGGREGATES, "count(error) AS error_count")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableStatus:
    """A table's scan status: 'scanned', 'no_strings' or 'unreadable' (with a reason)."""

    table_catalog: str
    table_schema: str
    table_name: str
    status: str
    reason: str | None = None

    @classmethod
    def of(cls, table: Table | UnreadableTable) -> TableStatus:
        if isinstance(table, UnreadableTable):
            return cls(*table.names, "unreadable", table.reason)
        return cls(*table.names, "scanned" if table.string_columns else "no_strings")


@dataclass(frozen=True)
class Scan:
    """The aggregated statistics of a scan, from which all its reports are derived."""

    tallies: DataFrame
    can_fail: bool = True
    statuses: Sequence[TableStatus] = ()
    is_materialized: bool = False

    def report(self, band: Band | None = None) -> DataFrame:
        """Return one row per column and entity type, sorted and optionally filtered by ``band``.

        ``max_score`` is the highest score of any value. ``score`` is the mean over all
        ``scanned_values``, of which ``value_count`` contain the entity type.
        """
        report = build_findings_report(self.tallies)
        return (report.where(band.holds()) if band else report).orderBy(*REPORT_ORDER)

    def failures(self) -> DataFrame:
        """The columns with values that the detector failed on, which must not pass as clean."""
        failed_df = self.tallies.where("error_count > 0")
        return failed_df.select(*COLUMN_KEY, "error_count")

    def tables(self) -> DataFrame:
        """Return each selected table with its ``status`` and, if unreadable, the ``reason``."""
        schema = f"{TABLE_FIELDS}, status string, reason string"
        return create_settings_table(
            self.tallies.sparkSession, [*map(asdict, self.statuses)], schema
        )

    def unreadable(self) -> DataFrame:
        """Return the tables skipped as unreadable, which must not be treated as clean."""
        return self.tables().where("status = 'unreadable'").select(*TABLE_KEY, "reason")

    def materialized(self) -> Scan:
        """Materialize the statistics so that later reports do not rerun the detector."""
        if self.is_materialized:
            return self
        return replace(self, tallies=materialize(self.tallies), is_materialized=True)

    def with_gaps_stored(self, job_dir: str | None = None) -> Scan:
        """Write the ``failures`` and ``unreadable`` tables as needed and return the scan."""
        job_dir = get_job_dir(self.tallies.sparkSession, "scan", job_dir)
        unreadable_snapshot = SnapshotTable(
            self.tallies.sparkSession, f"{job_dir}/unreadable"
        )
        if (
            any(status.reason for status in self.statuses)
            or unreadable_snapshot.location
        ):
            unreadable_snapshot.replace(self.unreadable())
        if not self.can_fail:
            return self
        scan = self.materialized()
        write_failures(scan.failures(), job_dir)
        return scan

    def save(self, job_dir: str, table_name: str | None = None) -> DataFrame:
        """Save the error tables, write the full report to ``job_dir/report`` and read it back."""
        report = build_findings_report(self.with_gaps_stored(job_dir).tallies)
        return save_report(report, f"{job_dir}/report", table_name)


def read_values(
    catalog: Catalog, pattern: str, sample_size: int | None = None
) -> DataFrame:
    """Return a scan's input in long format: catalog, schema, table, column and ``string_value``."""
    tables = _filter_tables_with_strings(catalog.tables(pattern), pattern)
    if sample_size is not None:
        tables = sample_tables(catalog.spark, tables, sample_size)
    return melt(catalog.spark, tables).select(*LONG_FORMAT_COLUMNS)


def detect_values(values_df: DataFrame, detector: Detector) -> DataFrame:
    """Return one row per long-format value and detected ``entity_type``, with its ``score``.

    A detector that can fail adds an ``error`` column. Failed values get a row with a null type.
    """
    detections_df = unnest(
        detector.detect(values_df, context_text()), "detections", keep_failed=True
    )
    return detections_df if detector.can_fail else detections_df.drop("error")


def scan_values(values_df: DataFrame, detector: Detector) -> Scan:
    """Scan long-format values, each prefixed with its table and column name for context."""
    scanned_df = detector.detect(values_df, context_text())
    return Scan(tally(scanned_df, measures=SCAN_AGGREGATES), detector.can_fail)


def scan_tables(
    catalog: Catalog,
    pattern: str,
    detector: Detector,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
    *,
    tables_per_plan: int = TABLES_PER_PLAN,
    **sampling_options,
) -> Scan:
    """Eagerly scan the string columns of all tables matching a ``catalog.schema.table`` pattern.

    ``sample_size`` is the number of rows per table, drawn by ``sample_table`` with
    ``sampling_options``; ``None`` reads all rows. Values are counted and scanned in a single pass,
    so both always use the same sample. Tables are scanned in batches to keep each query plan small.
    Tables that cannot be opened or read are logged, recorded as unreadable and skipped.
    """
    spark = catalog.spark
    matched_tables = catalog.open(pattern)

    def scan_batch(batch: Sequence[Table]) -> tuple[DataFrame, list[UnreadableTable]]:
        try:
            return (
                materialize(
                    compute_scan_stats(
                        spark, batch, detector, sample_size, **sampling_options
                    )
                ),
                [],
            )
        except READ_ERRORS:
            errors = map_concurrently(spark, Table.check, batch)
            if not any(errors):
                raise
        stats_df, retry_errors = scan_batch(
            [table for table, error in zip(batch, errors) if not error]
        )
        return stats_df, [*filter(None, errors), *retry_errors]

    tables = _filter_tables_with_strings(
        [table for table in matched_tables if isinstance(table, Table)], pattern
    )
    batches = list(batched(tables, tables_per_plan)) or [()]
    stats_dfs, batch_errors = zip(*map_concurrently(spark, scan_batch, batches))
    statuses = {
        table.names: TableStatus.of(table)
        for table in chain(matched_tables, *batch_errors)
    }
    return Scan(
        union_all(stats_dfs),
        detector.can_fail,
        [*statuses.values()],
        is_materialized=True,
    )


def compute_scan_stats(
    spark: SparkSession,
    tables: Sequence[Table],
    detector: Detector,
    sample_size: int | None = None,
    **sampling_options,
) -> DataFrame:
    """Build a single query that computes the scan statistics for a batch of tables."""
    max_tasks = None
    if sample_size is not None:
        tables = sample_tables(spark, tables, sample_size, **sampling_options)
        max_texts = sample_size * sum(len(table.string_columns) for table in tables)
        max_tasks = math.ceil(max_texts / detector.texts_per_task)
    scanned_df = detector.detect(
        get_values_to_scan(spark, tables, most_tasks=max_tasks), context_text()
    )
    stats_df = tally(
        scanned_df, ["column_no"], measures=SCAN_AGGREGATES, present="true"
    )
    return with_column_key(stats_df, tables).drop("column_no")


def save_report(
    report: DataFrame, path: str, table_name: str | None = None
) -> DataFrame:
    """Replace the report at ``path`` and return the saved data, sorted.

    If ``table_name`` is given, the report is also registered in the session catalog.
    """
    saved_df = SnapshotTable(report.sparkSession, path).replace(
        report, table_name=table_name
    )
    return saved_df.orderBy(*REPORT_ORDER)


def _filter_tables_with_strings(tables: Sequence[Table], pattern: str) -> list[Table]:
    tables = [table for table in tables if table.string_columns]
    if not tables:
        _log.warning(
            "nothing is scanned: no table with a string column matches %s", pattern
        )
    return tables
