"""Scan exported files before they are loaded into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.detectors.base import Detector
from colsieve.failures import FailureReportingDetector
from colsieve.functions.text import context_text
from colsieve.operators.report import SCORE_AGGREGATES, build_findings_report, tally
from colsieve.operators.reshape import melt, filter_without_pushdown
from colsieve.sources.catalog import Table
from colsieve.sources.landing import parse_json_lines, read_csv
from colsieve.sources.shared import materialize


class MissingLinesError(RuntimeError):
    """Raised when a landing directory's line count differs from the count the producer reported."""


def scan_csv_folder(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    table_name: str,
    detector: Detector,
    *,
    line_end: str = "\n",
) -> DataFrame:
    """Scan the string columns of a CSV directory and return a risk report with ``rows_read``."""
    report, row_count = _scan_rows(
        read_csv(spark, input_dir, schema, line_end), table_name, detector
    )
    return report.withColumn("rows_read", F.lit(row_count).cast("long"))


def scan_json_folder(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    table_name: str,
    detector: Detector,
    *,
    quarantine_dir: str,
    lines_written: int | None = None,
) -> DataFrame:
    """Scan a JSON Lines directory and return a risk report with a ``quarantined_lines`` count.

    Malformed lines are copied unchanged to ``quarantine_dir``, which must not already exist. If
    ``lines_written`` is given, the valid and quarantined line counts must sum to it.
    """
    lines = parse_json_lines(spark.read.text(input_dir), schema)
    filter_without_pushdown(lines, "broken").select("value").write.text(quarantine_dir)
    quarantined_count = spark.read.text(quarantine_dir).count()
    valid_records = filter_without_pushdown(lines, "NOT broken").select("record.*")
    report, valid_count = _scan_rows(valid_records, table_name, detector)
    if lines_written not in (None, valid_count + quarantined_count):
        raise MissingLinesError(
            f"{valid_count} good and {quarantined_count} broken lines of {lines_written} written"
        )
    return report.withColumn("quarantined_lines", F.lit(quarantined_count).cast("long"))


def _scan_rows(
    df: DataFrame, table_name: str, detector: Detector
) -> tuple[DataFrame, int]:
    """Return the report and the row count, computed in a single pass over the files."""
    table = Table("landing", "files", table_name, df)
    if not table.string_columns:
        raise ValueError("the schema has no string column to scan")
    scanned = FailureReportingDetector(detector).detect(
        melt(df.sparkSession, [table]), context_text()
    )
    tallies = materialize(
        tally(
            scanned,
            ["column_name"],
            measures=[*SCORE_AGGREGATES, "count_if(is_first) AS cells"],
        )
    )
    cell_count = tallies.selectExpr("coalesce(sum(cells), 0)").first()[0]
    report = build_findings_report(tallies, ["column_name"]).drop("scanned_values")
    return report, cell_count // len(table.string_columns)
