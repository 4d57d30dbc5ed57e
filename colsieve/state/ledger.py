"""A resumable multi-table scan that checkpoints completed tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from colsieve.detectors.base import Detector
from colsieve.failures import log_failures
from colsieve.functions.table_pattern import TablePattern
from colsieve.functions.text import context_text
from colsieve.keys import COLUMN_FIELDS, COLUMN_KEY, TABLE_FIELDS, TABLE_KEY
from colsieve.operators.joins import MaterializedLookup
from colsieve.sources.shared import materialize, split_copy
from colsieve.sources.stored import AppendTable
from colsieve.sources.views import View

ROWS_PER_COMMIT = 1_000_000

_MAX_COMMITS = 32
# Copying a row costs about as much as reading it this many times.
_COPY_COST_IN_READS = 12
_LEDGER_SCHEMA = f"""
    {TABLE_FIELDS}, run_no int, scanned_values bigint, detection_count bigint, error_count bigint"""
_DETECTIONS_SCHEMA = f"{COLUMN_FIELDS}, cell_id bigint, entity_type string, score float"


def count_rows_per_table(cells: DataFrame) -> DataFrame:
    """Return the row ``count`` of each table without reading cell values."""
    return cells.groupBy(*TABLE_KEY).count()


class ScanLedger:
    """Stored detections, and a ledger of the tables that have been fully scanned.

    A run processes tables in groups. It commits each group's detections and then its ledger
    entries, under the same label. Detections are visible only if their label is in the ledger, so a
    failed run loses at most one group's work and produces no duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        rows_per_commit: int = ROWS_PER_COMMIT,
        table_name: str | None = None,
    ):
        self._ledger = AppendTable(
            spark, f"{state_dir}/ledger", _LEDGER_SCHEMA, view=View(table_name)
        )
        self._detections = AppendTable(
            spark, f"{state_dir}/detections", _DETECTIONS_SCHEMA
        )
        self._rows_per_commit = rows_per_commit

    def read(self) -> DataFrame:
        """Return one row per completed table."""
        return self._ledger.read()

    def detections(self) -> DataFrame:
        """Return the detections of the completed tables."""
        return self._detections.read(self._ledger.labels)

    def run(
        self,
        run_no: int,
        cells: DataFrame,
        detector: Detector,
        tables: str = "*.*.*",
        sizes: DataFrame | None = None,
    ) -> int:
        """Scan the pending tables that match ``tables`` and return how many were scanned.

        Pass a precomputed ``count_rows_per_table`` result as ``sizes`` to save a pass over the
        cells. If one pass per group would cost more than copying the pending tables, they are first
        staged in a temporary directory, partitioned by group.
        """
        table_filter = TablePattern.parse(tables).condition()
        cells = cells.where(table_filter)
        sizes = materialize(count_rows_per_table(cells)) if sizes is None else sizes
        pending = MaterializedLookup(
            self._pending(sizes.where(table_filter)), TABLE_KEY
        )
        if not pending.row_count:
            return 0
        key_ranges = (
            F.array(F.min(name), F.max(name)).alias(name) for name in TABLE_KEY
        )
        group_stats = pending.frame.groupBy("group_no").agg(
            F.sum("count").alias("rows"), *key_ranges
        )
        groups = sorted(group_stats.collect())
        if len(groups) > 1 and _should_stage_copy(groups, sizes):
            to_scan = pending.attach(cells).select(
                *COLUMN_KEY, "cell_id", "string_value", "group_no"
            )
            with split_copy(to_scan, "group_no", len(groups)) as staged:
                for group in groups:
                    self._finish(
                        run_no, staged.where(f"group_no = {group.group_no}"), detector
                    )
        else:
            for group in groups:
                cells_in_range = cells
                for name in TABLE_KEY:
                    cells_in_range = cells_in_range.where(
                        F.col(name).between(*group[name])
                    )
                group_tables = pending.where(f"group_no = {group.group_no}")
                self._finish(
                    run_no, group_tables.attach(cells_in_range, "semi"), detector
                )
        return pending.row_count

    def _pending(self, sizes: DataFrame) -> DataFrame:
        """Return the row counts of the pending tables, each with its assigned ``group_no``.

        Each group is a contiguous range of names, so most files can be skipped if the data is
        sorted by table. The number of groups is capped, so a large estate gets larger groups.
        """
        pending = sizes.join(self.read(), list(TABLE_KEY), "anti")
        row_offset = f"sum(count) OVER (ORDER BY {', '.join(TABLE_KEY)}) - count"
        group_size = f"greatest({self._rows_per_commit}, ceil(sum(count) OVER () / {_MAX_COMMITS}))"
        return pending.selectExpr("*", f"({row_offset}) DIV {group_size} AS group_no")

    def _finish(self, run_no: int, cells: DataFrame, detector: Detector) -> None:
        # Aggregate cells without detections, so one pass yields both the detections and the counts.
        results = materialize(
            detector.detect(cells, context_text())
            .withColumn("cell_id", F.expr("IF(size(detections) > 0, cell_id, NULL)"))
            .groupBy(*COLUMN_KEY, "cell_id", "detections")
            .agg(
                F.expr("count(string_value) AS copies"),
                F.expr("count(error) AS errors"),
            )
        )
        label = f"run{run_no}-{uuid4().hex}"
        exploded_detections = F.expr(
            "inline(flatten(array_repeat(detections, int(copies))))"
        )
        detected = results.where("size(detections) > 0")
        self._detections.append(detected.select("*", exploded_detections), label)
        entries = results.groupBy(*TABLE_KEY).agg(
            F.expr("sum(copies) AS scanned_values"),
            F.expr("sum(copies * size(detections)) AS detection_count"),
            F.expr("sum(errors) AS error_count"),
        )
        entries = self._ledger.append(
            entries.withColumn("run_no", F.lit(run_no)), label
        )
        if detector.can_fail:
            log_failures(entries, self._ledger.path)


def _should_stage_copy(groups: list[Row], sizes: DataFrame) -> bool:
    """Return whether staging the groups' rows in one pass is cheaper than one pass per group."""
    reads_saved = (len(groups) - 1) * sizes.agg(F.sum("count")).first()[0]
    return reads_saved > _COPY_COST_IN_READS * sum(group.rows for group in groups)
