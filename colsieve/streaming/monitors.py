"""Streaming scan monitors. Each stores one result table and its checkpoint in a directory."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from colsieve.detectors.base import Detector
from colsieve.functions.text import context_text
from colsieve.keys import COLUMN_FIELDS, COLUMN_KEY, FINDING_KEY
from colsieve.operators.intervals import assign_interval_clusters
from colsieve.operators.joins import MaterializedLookup
from colsieve.operators.ranking import top_n_per_group
from colsieve.operators.report import (
    COUNTED_REPORT_COLUMNS,
    SCAN_STATS_FIELDS,
    merge_scan_stats,
    tally,
    with_scores,
    with_totals,
)
from colsieve.operators.reshape import melt, unnest, filter_without_pushdown
from colsieve.sources.catalog import Table
from colsieve.sources.shared import materialize
from colsieve.sources.stored import BucketedTable
from colsieve.sources.views import View
from colsieve.streaming.feeds import deduplicate_stream
from colsieve.streaming.sinks import append_stream_to, merge_stream_into


class Monitor(ABC):
    """Base class for streaming monitors.

    Results are independent of micro-batch boundaries, arrival order, duplicates and restarts.
    ``reads`` lists the required input columns, and ``schema`` defines the stored table.
    """

    reads: tuple[str, ...] = ("cell_id", *COLUMN_KEY, "string_value", "captured_at")
    schema: str

    def __init__(self, spark: SparkSession, output_dir: str, detector: Detector):
        self.spark = spark
        self.folder = output_dir
        self._detector = detector

    @abstractmethod
    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or, if unset, ``availableNow``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def _scanned(self, stream: DataFrame, text_col: Column) -> DataFrame:
        """Run the detector and report its failure count in the query's progress metrics."""
        scanned_df = self._detector.detect(stream, text_col)
        if self._detector.can_fail:
            scanned_df = scanned_df.observe(
                "detector", F.count("error").alias("failed_values")
            )
        return scanned_df

    def _detected(self, stream: DataFrame, column_name: str) -> DataFrame:
        """Return only rows with ``detections`` or an ``error``, to limit deduplication state."""
        scanned_df = self._scanned(stream, F.col(column_name))
        return filter_without_pushdown(
            scanned_df, "size(detections) > 0 OR error IS NOT NULL"
        )


class NoteDetections(Monitor):
    """Appends the entity types detected in each service note to the result table."""

    reads = ("note_id", "member_id", "written_at", "body")
    schema = """
        note_id bigint, entity_type string, member_id bigint, written_at timestamp_ntz,
        score float, error string"""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        notes_df = self._detected(stream, "body")
        projected_df = notes_df.select(
            "note_id", "member_id", "written_at", "detections", "error"
        )
        detections_df = unnest(
            deduplicate_stream(projected_df, "note_id"), "detections", keep_failed=True
        )
        return append_stream_to(
            detections_df,
            f"{self.folder}/result",
            f"{self.folder}/checkpoint",
            interval,
        )

    def read(self) -> DataFrame:
        return self._stored().where("error IS NULL").drop("error")

    def failures(self) -> DataFrame:
        """The notes that the detector failed on, which are stored with the reason."""
        failed_df = self._stored().where("error IS NOT NULL")
        return failed_df.selectExpr("note_id", "error AS reason", "1L AS error_count")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/result")


class _AggregatingMonitor(Monitor):
    """Base class for monitors that merge each micro-batch into an aggregate table.

    Rows are only combined within the same ``group`` key, so a batch rewrites just the buckets
    containing its keys. The previous table version is retained for in-flight readers.
    The result is the stored rows filtered by ``reported`` and projected to ``shown``. If
    ``table_name`` is set, it is registered as a session catalog view that reflects every batch.
    """

    group: tuple[str, ...] = COLUMN_KEY
    shown: tuple[str, ...] = ("*",)
    reported: str = "true"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        detector: Detector,
        table_name: str | None = None,
    ):
        super().__init__(spark, output_dir, detector)
        self._view = View(table_name, self.shown, self.reported)
        self._table = BucketedTable(
            spark,
            f"{output_dir}/result",
            self.schema,
            self.group,
            keep=1,
            view=self._view,
        )

    def read(self) -> DataFrame:
        return self._view.of(self._table.read())

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        new_rows_df = self._new_rows(stream)
        checkpoint_dir = f"{self.folder}/checkpoint"
        return merge_stream_into(
            new_rows_df,
            self._table,
            self._summarize,
            self._combine,
            checkpoint_dir,
            interval,
        )

    @abstractmethod
    def _new_rows(self, stream: DataFrame) -> DataFrame:
        """Return the deduplicated stream, with the columns needed for the merge."""

    @abstractmethod
    def _summarize(self, batch_df: DataFrame) -> DataFrame:
        """Compute partial aggregates for one micro-batch of deduplicated rows."""

    @abstractmethod
    def _combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge a union of partial aggregates into a single result."""


class LiveReport(_AggregatingMonitor):
    """Maintains the risk report incrementally over a stream of cells."""

    reads = ("cell_id", *COLUMN_KEY, "string_value")
    schema = f"{COLUMN_FIELDS}, {SCAN_STATS_FIELDS}, score double"
    shown = COUNTED_REPORT_COLUMNS
    reported = "value_count > 0"

    def _new_rows(self, stream: DataFrame) -> DataFrame:
        scanned_df = self._scanned(
            stream.where("string_value IS NOT NULL"), context_text()
        )
        return deduplicate_stream(
            scanned_df.select("cell_id", *COLUMN_KEY, "detections"), "cell_id"
        )

    def _summarize(self, batch_df: DataFrame) -> DataFrame:
        return tally(batch_df, present="true")

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        return with_scores(merge_scan_stats(partials_df))


class DailyHits(_AggregatingMonitor):
    """Tracks the fraction of web log values containing each entity type, by visit day and column."""

    reads = (
        "visit_id",
        "visited_at",
        "client_ip",
        "page_url",
        "user_agent",
        "form_json",
    )
    schema = f"visit_day date, column_name string, {SCAN_STATS_FIELDS}, scanned_values bigint"
    group = ("visit_day", "column_name")
    shown = (
        *group,
        "entity_type",
        "value_count",
        "value_count / scanned_values AS hit_share",
    )
    reported = "value_count > 0"

    def _new_rows(self, stream: DataFrame) -> DataFrame:
        visits_table = Table("retail", "crm", "web_visits", stream)
        values_df = melt(
            self.spark,
            [visits_table],
            carry=["visit_id", "date(visited_at) AS visit_day"],
        )
        scanned_df = self._scanned(
            values_df.where("string_value IS NOT NULL"), context_text()
        )
        projected_df = scanned_df.select(
            "visit_id", "column_no", *self.group, "detections"
        )
        return deduplicate_stream(projected_df, "visit_id", "column_no")

    def _summarize(self, batch_df: DataFrame) -> DataFrame:
        return tally(batch_df, self.group, present="true")

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        return with_totals(merge_scan_stats(partials_df, self.group), self.group)


class Incidents(_AggregatingMonitor):
    """Sessionizes each column's detections into incidents, splitting on gaps over ``gap_hours``."""

    schema = f"{COLUMN_FIELDS}, started_at timestamp_ntz, ended_at timestamp_ntz, cell_count bigint"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        detector: Detector,
        gap_hours: int,
        table_name: str | None = None,
    ):
        super().__init__(spark, output_dir, detector, table_name)
        self._gap_hours = gap_hours

    def _new_rows(self, stream: DataFrame) -> DataFrame:
        cells_df = self._detected(stream, "string_value")
        return deduplicate_stream(
            cells_df.select("cell_id", *COLUMN_KEY, "captured_at"), "cell_id"
        )

    def _summarize(self, batch_df: DataFrame) -> DataFrame:
        # Cells in the same tumbling window of gap_hours always belong to the same incident.
        # Pre-aggregating reduces a hot column to one row per window before intervals are merged.
        hours_expr = "timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', captured_at)"
        return batch_df.groupBy(
            *COLUMN_KEY, F.expr(f"{hours_expr} DIV {self._gap_hours} AS period")
        ).agg(
            F.expr("min(captured_at) AS started_at"),
            F.expr("max(captured_at) AS ended_at"),
            F.expr("count(*) AS cell_count"),
        )

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        within_gap = f"started_at <= reach + INTERVAL {self._gap_hours} HOURS"
        return (
            assign_interval_clusters(
                partials_df, COLUMN_KEY, "started_at", "ended_at", within_gap
            )
            .groupBy(*COLUMN_KEY, "cluster_no")
            .agg(
                F.expr("min(started_at) AS started_at"),
                F.expr("max(ended_at) AS ended_at"),
                F.expr("sum(cell_count) AS cell_count"),
            )
        )


class UntaggedAlerts(_AggregatingMonitor):
    """Alerts when ``min_cells`` cells of an untagged column contain the same entity type.

    Columns listed in ``tagged_columns_df`` are skipped. The earliest matching cells are stored with
    the count, so late-arriving data can move the alert's trigger time earlier.
    """

    schema = f"""
        {COLUMN_FIELDS}, entity_type string, strong_count bigint,
        earliest array<struct<captured_at: timestamp_ntz, cell_id: bigint>>"""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        detector: Detector,
        tagged_columns_df: DataFrame,
        min_cells: int,
        table_name: str | None = None,
    ):
        trigger_cell = f"earliest[{min_cells - 1}]"
        self.shown = (
            *FINDING_KEY,
            "strong_count",
            f"{trigger_cell}.cell_id AS trigger_cell_id",
            f"{trigger_cell}.captured_at AS triggered_at",
        )
        self.reported = f"strong_count >= {min_cells}"
        super().__init__(spark, output_dir, detector, table_name)
        self._known = tagged_columns_df
        self._min_cells = min_cells

    def _new_rows(self, stream: DataFrame) -> DataFrame:
        untagged_df = MaterializedLookup(
            self._known.select(*COLUMN_KEY), COLUMN_KEY
        ).attach(stream, "anti")
        cells_df = self._detected(untagged_df, "string_value")
        projected_df = cells_df.select(
            "cell_id", *COLUMN_KEY, "captured_at", "detections"
        )
        return unnest(deduplicate_stream(projected_df, "cell_id"), "detections")

    def _summarize(self, batch_df: DataFrame) -> DataFrame:
        batch_df = materialize(batch_df)
        order_by = ["captured_at", "cell_id"]
        counts_df = batch_df.groupBy(*FINDING_KEY).agg(
            F.expr("count(*) AS strong_count")
        )
        earliest_df = top_n_per_group(
            batch_df, FINDING_KEY, order_by, self._min_cells, "place"
        ).selectExpr(*FINDING_KEY, "array(struct(captured_at, cell_id)) AS earliest")
        return counts_df.unionByName(earliest_df, allowMissingColumns=True)

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        earliest_expr = (
            f"slice(sort_array(flatten(collect_list(earliest))), 1, {self._min_cells})"
        )
        return partials_df.groupBy(*FINDING_KEY).agg(
            F.expr("sum(strong_count) AS strong_count"),
            F.expr(f"{earliest_expr} AS earliest"),
        )
