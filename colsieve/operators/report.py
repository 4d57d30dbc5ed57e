"""Aggregate scanned values into the risk report in a single pass over the data.

The denominator of a finding's score is the number of non-null values in its column, with or without
detections. To compute numerator and denominator in one aggregation, each value is counted in
``own_values`` under its first detection, or under a null entity type if it has none. The resulting
*scan stats* are small and can be merged across loads, batches and groups of tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colsieve.keys import COLUMN_KEY, FINDING_KEY

SCORE_AGGREGATES = ("sum(score) AS score_sum", "max(score) AS max_score")
SCAN_STATS_FIELDS = """
    entity_type string, own_values bigint, value_count bigint, score_sum double, max_score float"""
REPORT_COLUMNS = (*FINDING_KEY, "score", "max_score")
COUNTED_REPORT_COLUMNS = (*FINDING_KEY, "value_count", "score", "max_score")
REPORT_ORDER = (
    "table_name",
    "column_name",
    "entity_type",
    "table_catalog",
    "table_schema",
)


@dataclass(frozen=True)
class Band:
    """Score thresholds for manual review: confident hits in some, but not nearly all, values."""

    lower: float = 0.1
    upper: float = 0.8
    confidence: float = 0.5

    def holds(self) -> Column:
        """Return a predicate for findings in the band. Bounds are exclusive, compared as doubles."""
        return F.expr(f"""double(max_score) > double('{self.confidence}')
            AND score > double('{self.lower}') AND score < double('{self.upper}')""")


PATTERN_BAND = Band(upper=0.8)
MODEL_BAND = Band(upper=0.85)


def tally(
    scanned_df: DataFrame,
    keys: Sequence[str] = COLUMN_KEY,
    *,
    items: str = "detections",
    by: Sequence[str] = ("entity_type",),
    measures: Sequence[str] = SCORE_AGGREGATES,
    present: str = "string_value IS NOT NULL",
) -> DataFrame:
    """Explode the array column ``items`` and aggregate by ``keys`` and the struct fields in ``by``.

    ``measures`` are SQL aggregates that can reference the input columns, the item's fields, its
    ``item_no`` and ``is_first``, which is true once per input row. ``present`` is a SQL predicate
    for whether a row has a value. With map-side partial aggregation, a hot column shuffles only
    one row per task and entity type.
    """
    exploded = scanned_df.select(
        "*", F.posexplode_outer(items).alias("item_no", "item")
    )
    exploded = exploded.selectExpr(
        "*", "item.*", "coalesce(item_no, 0) = 0 AS is_first"
    )
    count_exprs = (
        f"count_if(is_first AND {present}) AS own_values",
        "count(item_no) AS value_count",
    )
    return exploded.groupBy(*keys, *by).agg(*map(F.expr, (*count_exprs, *measures)))


def merge_scan_stats(
    scan_stats: DataFrame, keys: Sequence[str] = COLUMN_KEY, *extra_aggs: str
) -> DataFrame:
    """Merge stats from multiple scans or finer-grained groups, with optional extra SQL aggregates."""
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("own_values", "value_count", "score_sum")
    )
    agg_exprs = (*sum_exprs, "max(max_score) AS max_score", *extra_aggs)
    return scan_stats.groupBy(*keys, "entity_type").agg(*map(F.expr, agg_exprs))


def with_totals(scan_stats: DataFrame, keys: Sequence[str] = COLUMN_KEY) -> DataFrame:
    """Add ``scanned_values``, the group's count of non-null values, to each row."""
    return scan_stats.withColumn(
        "scanned_values", F.sum("own_values").over(Window.partitionBy(*keys))
    )


def with_scores(scan_stats: DataFrame, keys: Sequence[str] = COLUMN_KEY) -> DataFrame:
    """Add ``scanned_values`` and the mean ``score`` over them, which is null without detections."""
    score = F.expr("try_divide(score_sum, scanned_values)")
    return with_totals(scan_stats, keys).withColumn("score", score)


def build_findings_report(
    scan_stats: DataFrame, keys: Sequence[str] = COLUMN_KEY
) -> DataFrame:
    """Build the report, with one row per group and detected entity type."""
    return (
        with_scores(scan_stats, keys)
        .where("value_count > 0")
        .select(
            *keys, "entity_type", "value_count", "scanned_values", "score", "max_score"
        )
    )
