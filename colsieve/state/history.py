"""Running totals of an incremental scan, and the report after each load."""

from __future__ import annotations

from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colsieve.detectors.base import Detector
from colsieve.failures import log_failures
from colsieve.keys import COLUMN_FIELDS, COLUMN_KEY
from colsieve.operators.report import SCAN_STATS_FIELDS, merge_scan_stats, with_scores
from colsieve.scan import scan_values
from colsieve.sources.stored import AppendTable
from colsieve.sources.views import View

_LOADS_SCHEMA = f"{COLUMN_FIELDS}, {SCAN_STATS_FIELDS}, error_count bigint"
_TOTALS_SCHEMA = f"{COLUMN_FIELDS}, {SCAN_STATS_FIELDS}, score double, touched boolean"
_HISTORY_SCHEMA = f"""
    load_date date, {COLUMN_FIELDS}, entity_type string, value_count bigint, score double,
    max_score float"""
_ARRIVAL_MICROS_SQL = (
    "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01', loaded_at)"
)


class ReportHistory:
    """Scans only new values, and reports on everything loaded so far.

    For each load, ``loads`` stores its own scan statistics, ``totals`` the running totals up to and
    including it, and ``history`` the cumulative findings for the columns it affected.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        detector: Detector,
        table_name: str | None = None,
    ):
        self._detector = detector
        self._loads = AppendTable(spark, f"{state_dir}/loads", _LOADS_SCHEMA)
        self._totals = AppendTable(spark, f"{state_dir}/totals", _TOTALS_SCHEMA)
        self._history = AppendTable(
            spark, f"{state_dir}/history", _HISTORY_SCHEMA, view=View(table_name)
        )

    def read(self) -> DataFrame:
        return self._history.read()

    def add_load(self, load_df: DataFrame, load_date: date) -> None:
        """Ingest all rows received so far for ``load_date``. More rows may arrive later.

        A load's revision records its row count and ``loaded_at`` high watermark. If the count up to
        that watermark is unchanged, only later rows are scanned; otherwise the whole load is.
        """
        label = load_date.isoformat()
        prev_revision = self._loads.revisions.get(label, "0_0")
        prev_count, watermark = map(int, prev_revision.split("_"))
        row_count, new_watermark, count_to_watermark = load_df.selectExpr(
            "count(*)",
            f"coalesce(max({_ARRIVAL_MICROS_SQL}), 0)",
            f"count_if({_ARRIVAL_MICROS_SQL} <= {watermark})",
        ).first()
        if (revision := f"{row_count}_{new_watermark}") != prev_revision:
            is_append = count_to_watermark == prev_count
            to_scan = (
                load_df.where(f"{_ARRIVAL_MICROS_SQL} > {watermark}")
                if is_append
                else load_df
            )
            new_stats = scan_values(to_scan, self._detector).tallies
            combined = self._loads.read([label] if is_append else []).unionByName(
                new_stats
            )
            load_stats = merge_scan_stats(
                combined, COLUMN_KEY, "sum(error_count) AS error_count"
            )
            stored_stats = self._loads.append(load_stats, label, revision)
            if self._detector.can_fail:
                log_failures(stored_stats, self._loads.path)
        self._catch_up()

    def _catch_up(self) -> None:
        """Recompute totals and history from the first changed load, including after a crash.

        Their revision is a chained hash of all load revisions so far. No values are rescanned.
        """
        revision = ""
        prev_labels = []
        history_revisions = self._history.revisions
        for label, load_revision in sorted(self._loads.revisions.items()):
            revision = sha256(f"{revision}{label}{load_revision}".encode()).hexdigest()[
                :16
            ]
            if history_revisions.get(label) != revision:
                load_stats = self._loads.read([label]).withColumn("is_new", F.lit(True))
                combined = self._totals.read(prev_labels).unionByName(
                    load_stats, allowMissingColumns=True
                )
                totals = with_scores(
                    merge_scan_stats(combined, COLUMN_KEY, "any(is_new) AS is_new")
                )
                is_updated = F.max("is_new").over(Window.partitionBy(*COLUMN_KEY))
                totals = self._totals.append(
                    totals.withColumn("touched", is_updated), label, revision
                )
                report = totals.where("touched AND value_count > 0")
                dated_report = report.withColumn("load_date", F.lit(label).cast("date"))
                self._history.append(dated_report, label, revision)
            prev_labels = [label]
