"""The current state of each cell: either its latest value or only the detections in that value."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.detectors.base import DETECTION_TYPE, Detector
from colsieve.functions.text import context_text
from colsieve.keys import COLUMN_FIELDS, COLUMN_KEY, TABLE_KEY
from colsieve.operators.report import tally
from colsieve.operators.reshape import unnest
from colsieve.scan import SCAN_AGGREGATES, Scan
from colsieve.sources.stored import BucketedTable
from colsieve.sources.views import View

_CELL_KEY = [*COLUMN_KEY, "row_id"]
_CAPTURE_FIELDS = f"{COLUMN_FIELDS}, row_id bigint, cell_id bigint"

# Co-locate adjacent rows of a table while still spreading large tables across all buckets.
_BUCKET_KEY = [*TABLE_KEY, "row_id DIV 65536"]


class CurrentCells:
    """Stores the latest capture of each cell, breaking timestamp ties by highest ``cell_id``.

    The result depends only on the captures, so loads can be split, reordered and replayed freely.
    A merge reads and rewrites only the buckets affected by its load, and leaves no superseded rows
    in them.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        buckets: int | None = None,
        table_name: str | None = None,
    ):
        schema = f"{_CAPTURE_FIELDS}, string_value string, captured_at timestamp_ntz"
        self._table = BucketedTable(
            spark,
            f"{state_dir}/cells",
            schema,
            _BUCKET_KEY,
            buckets,
            view=View(table_name),
        )

    def read(self) -> DataFrame:
        """Return one row per cell."""
        return self._table.read()

    def merge(self, load_df: DataFrame) -> None:
        """Insert new cells, update edited and erased ones, and ignore stale and duplicate rows."""
        _upsert_latest(self._table, load_df)


class CurrentDetections:
    """Stores the detections in each cell's latest capture, selected as in ``CurrentCells``.

    Values are never stored, so none is retained after erasure at the source. A cell without
    detections keeps its row, which blocks late-arriving older captures and counts toward scores.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        detector: Detector,
        buckets: int | None = None,
    ):
        schema = f"""
            {_CAPTURE_FIELDS}, captured_at timestamp_ntz, has_value boolean,
            detections array<{DETECTION_TYPE}>, error string"""
        self._table = BucketedTable(
            spark, f"{state_dir}/detections", schema, _BUCKET_KEY, buckets
        )
        self._detector = detector

    def read(self) -> DataFrame:
        """Return one row per cell and entity type."""
        return unnest(self._table.read().drop("has_value", "error"), "detections")

    def scan(self) -> Scan:
        """Return the scan result for all current values without rerunning the detector."""
        scan_stats = tally(
            self._table.read(), measures=SCAN_AGGREGATES, present="has_value"
        )
        return Scan(scan_stats, self._detector.can_fail)

    def merge(self, load_df: DataFrame) -> None:
        """Scan a load and upsert its detections, replacing those of older captures."""
        scanned = self._detector.detect(load_df, context_text())
        has_value = F.isnotnull("string_value").alias("has_value")
        updates = scanned.select(
            *_CELL_KEY, "cell_id", "captured_at", has_value, "detections", "error"
        )
        # Persist: the upsert reads these rows twice, and the source may be much larger than a load.
        updates.persist(StorageLevel.DISK_ONLY)
        try:
            _upsert_latest(self._table, updates)
        finally:
            updates.unpersist()


def _upsert_latest(table: BucketedTable, captures: DataFrame) -> None:
    table.upsert(captures, _CELL_KEY, [F.desc("captured_at"), F.desc("cell_id")])
