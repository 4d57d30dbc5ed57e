"""Built-in streaming jobs that replay an input table through a monitor and run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colsieve.estate import NON_SENSITIVE_LABEL, DataEstate
from colsieve.failures import log_failures
from colsieve.models.tagger import NameModel
from colsieve.operators.report import PATTERN_BAND
from colsieve.sources.schemas import SCHEMAS
from colsieve.sources.shared import get_job_dir
from colsieve.streaming.feeds import DEFAULT_BATCHES, replay_table
from colsieve.streaming.monitors import (
    DailyHits,
    Incidents,
    LiveReport,
    Monitor,
    NoteDetections,
    UntaggedAlerts,
)


def stream_scan_report(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_stream_scan_report",
) -> DataFrame:
    """Update the column risk report as cells stream in.

    Each cell is counted exactly once, even if it arrives late or is redelivered. Returns the stored
    report after the last batch.
    """
    estate = DataEstate(spark, data_dir)
    job_dir = get_job_dir(spark, "stream", output_dir)
    monitor = LiveReport(spark, job_dir, estate.patterns(), table_name)
    return _replay(estate, "cell_values", monitor, batches)


def stream_note_detections(
    spark: SparkSession,
    data_dir: str,
    *,
    model: NameModel | None = None,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Scan notes with patterns and the name model as they arrive, and store each detection once.

    Returns the stored table: one row per note and entity type, with its highest score. Spark can
    read it without this library from ``result`` under ``output_dir``.
    """
    estate = DataEstate(spark, data_dir)
    detector = estate.patterns_and_names(model)
    monitor = NoteDetections(spark, get_job_dir(spark, "stream", output_dir), detector)
    detections = _replay(estate, "service_notes", monitor, batches)
    log_failures(monitor.failures(), f"{monitor.folder}/result")
    return detections


def stream_daily_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_stream_daily_hits",
) -> DataFrame:
    """Monitor the volume of personal data in the web log by visit date.

    A late-arriving visit updates the totals for its event date. ``hit_share`` is the fraction of a
    column's non-null values on that day that contain the entity type.
    """
    estate = DataEstate(spark, data_dir)
    job_dir = get_job_dir(spark, "stream", output_dir)
    monitor = DailyHits(spark, job_dir, estate.patterns(), table_name)
    return _replay(estate, "web_visits", monitor, batches)


def stream_card_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_hours: int = 24,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_stream_card_incidents",
) -> DataFrame:
    """Sessionize card number detections into incidents, so that a burst of leaks opens one ticket.

    An incident continues while consecutive detections in a column are within ``gap_hours`` of each
    other by capture time. A late-arriving cell can bridge a gap and merge two incidents.
    """
    estate = DataEstate(spark, data_dir)
    card_detector = estate.patterns().of_types("CREDIT_CARD")
    job_dir = get_job_dir(spark, "stream", output_dir)
    monitor = Incidents(spark, job_dir, card_detector, gap_hours, table_name)
    return _replay(estate, "cell_values", monitor, batches)


def stream_untagged_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    strong_above: float = PATTERN_BAND.confidence,
    min_cells: int = 3,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_stream_untagged_alerts",
) -> DataFrame:
    """Alert when personal data repeatedly arrives in a column that isn't labelled as sensitive.

    An alert fires once ``min_cells`` cells match the same entity type above ``strong_above``. It
    identifies the cell that reached this count in capture order, regardless of arrival order.
    """
    estate = DataEstate(spark, data_dir)
    detector = estate.patterns().where(
        lambda recognizer: recognizer.score > strong_above
    )
    sensitive_cols = estate.read("catalog_columns").where(
        f"steward_label != '{NON_SENSITIVE_LABEL}'"
    )
    job_dir = get_job_dir(spark, "stream", output_dir)
    monitor = UntaggedAlerts(
        spark, job_dir, detector, sensitive_cols, min_cells, table_name
    )
    return _replay(estate, "cell_values", monitor, batches)


def _replay(
    estate: DataEstate, table: str, monitor: Monitor, batches: int
) -> DataFrame:
    table_schema = StructType.fromDDL(SCHEMAS[table])
    read_schema = StructType([table_schema[name] for name in monitor.reads]).toDDL()
    stream = replay_table(
        estate.spark, estate.path(table), read_schema, monitor.folder, batches
    )
    monitor.start(stream).awaitTermination()
    return monitor.read()
