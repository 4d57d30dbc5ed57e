"""Interval operations implemented as sorted window sweeps, avoiding pairwise range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_interval_clusters(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    merge_condition: str,
) -> DataFrame:
    """Add a ``cluster_no`` shared by intervals that are connected directly or transitively.

    ``merge_condition`` is a SQL predicate for whether an interval extends the current cluster. It
    can reference ``reach``, the maximum end position of the preceding intervals.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_prev_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cluster_no = F.count_if(F.expr(f"({merge_condition}) IS NOT TRUE")).over(window)
    return (
        intervals.withColumn("reach", max_prev_end)
        .withColumn("cluster_no", cluster_no)
        .drop("reach")
    )


def merge_overlapping_hits(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping hits into one row per region, using the best hit's entity type.

    Hits are ranked by highest score, then greatest length, then entity type in ascending order.
    """
    clustered = assign_interval_clusters(
        hits, keys, "start_pos", "end_pos", "start_pos < reach"
    )
    best_hit = "min(struct(-score, start_pos - end_pos, entity_type))"
    return (
        clustered.groupBy(*keys, "cluster_no")
        .agg(
            F.min("start_pos").alias("start_pos"),
            F.max("end_pos").alias("end_pos"),
            F.expr(f"{best_hit}.entity_type AS entity_type"),
            F.max("score").alias("score"),
            F.expr("int(count(*)) AS hit_count"),
        )
        .drop("cluster_no")
    )


def match_spans(
    predictions: DataFrame, labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union predicted and labeled spans, flagging the labeled ones with ``is_mark``.

    ``agrees`` is true if a span shares a code point with a span from the other set with the same
    ``keys``: either one that starts no later and extends into it, or one that starts inside it.
    """
    spans = predictions.selectExpr("*", "false AS is_mark").unionByName(
        labels.selectExpr("*", "true AS is_mark"), allowMissingColumns=True
    )
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY start_pos"

    def overlap_sql(side_filter: str) -> str:
        is_candidate = f"{side_filter} AND start_pos < end_pos"
        return f"""
            max(IF({is_candidate}, end_pos, NULL)) OVER ({window_spec}) > start_pos
            OR min(IF({is_candidate}, start_pos, NULL)) OVER ({window_spec} DESC) < end_pos"""

    overlaps = f"IF(is_mark, {overlap_sql('NOT is_mark')}, {overlap_sql('is_mark')})"
    return spans.selectExpr(
        "*", f"start_pos < end_pos AND {overlaps} IS TRUE AS agrees"
    )


def extract_labeled_spans(labeled_texts: DataFrame) -> DataFrame:
    """Explode labels to ``(text_id, start_pos, end_pos, entity_type)``, dropping rows with nulls."""
    return labeled_texts.selectExpr("text_id", "inline(spans)").dropna()
