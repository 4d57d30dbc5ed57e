"""A saved report that is updated by merging in partial rescans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colsieve.keys import COLUMN_FIELDS, TABLE_KEY
from colsieve.operators.report import REPORT_COLUMNS, with_scores
from colsieve.scan import Scan
from colsieve.sources.stored import SnapshotTable

_SCHEMA = (
    f"{COLUMN_FIELDS}, entity_type string, score double, max_score float, scan_no int"
)


class SavedReport:
    """Stores each table's findings from the latest scan that covered it."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self._folder = state_dir
        self._table = SnapshotTable(spark, f"{state_dir}/report", _SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def publish(self, table_name: str) -> None:
        self._table.publish(table_name)

    def merge(self, scan: Scan, scan_no: int) -> None:
        """Insert, update and delete findings for the scanned tables, leaving the rest unchanged.

        ``scan_no`` must increase; a scan no newer than the last merged one is skipped as a replay.
        The scan's coverage gaps are written to ``gaps/<scan_no>``.
        """
        last_scan_no = self._table.label
        if last_scan_no is not None and scan_no <= int(last_scan_no):
            return
        scan = scan.with_gaps_stored(f"{self._folder}/gaps/{scan_no}")
        # Include rows without a finding so that tables which are now clean lose their old findings.
        updates = with_scores(scan.tallies).selectExpr(
            *REPORT_COLUMNS, f"{scan_no} AS scan_no"
        )
        latest_scan_no = F.max("scan_no").over(Window.partitionBy(*TABLE_KEY))
        combined = self.read().unionByName(updates).withColumn("latest", latest_scan_no)
        latest_findings = combined.where("scan_no = latest AND entity_type IS NOT NULL")
        self._table.replace(latest_findings, str(scan_no))
