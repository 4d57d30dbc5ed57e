"""Persist and log detector failures so that failed values are never mistaken for PII-free ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsieve.detectors.base import Detector
from colsieve.keys import COLUMN_KEY
from colsieve.sources.shared import get_job_dir, materialize
from colsieve.sources.stored import SnapshotTable

_log = logging.getLogger(__name__)


def log_failures(failures_df: DataFrame, location: str) -> None:
    """Log a warning with the total ``error_count`` if there are any failures."""
    if total := failures_df.agg(F.sum("error_count")).first()[0]:
        _log.warning("the detector failed on %s values; see %s", total, location)


def write_failures(failures_df: DataFrame, job_dir: str) -> None:
    """Overwrite the ``job_dir/failures`` table and log the total ``error_count``, if any."""
    table = SnapshotTable(failures_df.sparkSession, f"{job_dir}/failures")
    log_failures(table.replace(failures_df), table.location)


def quarantine_failures(
    df: DataFrame, key_cols: Sequence[str], output_dir: str | None, weight: str = "1"
) -> DataFrame:
    """Return the rows without an ``error`` and write failure counts by ``key_cols`` and reason.

    The input is materialized so the detector runs only once for both outputs. ``weight`` is a SQL
    expression for the number of values each row represents.
    """
    df = _record_failures(df, key_cols, output_dir, weight)
    return df.where("error IS NULL").drop("error")


@dataclass(frozen=True)
class FailureReportingDetector(Detector):
    """A detector wrapper for jobs whose output schema has no ``error`` column.

    Each call writes and logs failure counts, grouped by ``key`` and reason. This runs the detector
    eagerly, and only once. If the detector cannot fail, its query plan is left unchanged.
    """

    detector: Detector
    key: Sequence[str] = COLUMN_KEY
    output_dir: str | None = None

    @property
    def can_fail(self) -> bool:
        return self.detector.can_fail

    def find(self, df: DataFrame, text: Column) -> DataFrame:
        return self._reported(self.detector.find(df, text))

    def detect(self, df: DataFrame, text: Column, **options) -> DataFrame:
        return self._reported(self.detector.detect(df, text, **options))

    def _reported(self, df: DataFrame) -> DataFrame:
        return _record_failures(df, self.key, self.output_dir) if self.can_fail else df


def _record_failures(
    df: DataFrame, key_cols: Sequence[str], output_dir: str | None, weight: str = "1"
) -> DataFrame:
    df = materialize(df)
    grouped = df.where("error IS NOT NULL").groupBy(
        *key_cols, F.col("error").alias("reason")
    )
    counts_df = grouped.agg(F.expr(f"sum({weight}) AS error_count"))
    write_failures(counts_df, get_job_dir(df.sparkSession, "failures", output_dir))
    return df
