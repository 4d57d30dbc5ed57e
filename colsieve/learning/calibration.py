"""Calibrate the name model's confidence scores into probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colsieve.estate import DataEstate
from colsieve.failures import quarantine_failures
from colsieve.models.tagger import NameModel
from colsieve.operators.intervals import match_spans


def learned_score_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    model: NameModel | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute span precision per entity type and score, smoothed by isotonic regression.

    A model's raw confidence is not a probability. ``calibrated_score`` is, so it can be compared
    with the scores of other detectors.
    """
    estate = DataEstate(spark, data_dir)
    predictions = (
        estate.names(model).extract(estate.marked_texts(), F.col("body")).drop("body")
    )
    predictions = quarantine_failures(predictions, ["text_id"], output_dir)
    counts = (
        match_spans(predictions, estate.marks(), ["text_id", "entity_type"])
        .where("NOT is_mark")
        .groupBy("entity_type", F.expr("int(round(score * 100)) AS score_pct"))
        .agg(
            F.expr("count(*) AS span_count"),
            F.expr("count_if(agrees) AS correct_count"),
        )
    )
    return fit_isotonic(counts)


def fit_isotonic(counts: DataFrame) -> DataFrame:
    """Add ``calibrated_score``, the non-decreasing least-squares fit within each entity type.

    Uses the max-min formula: for each interval start at or below a score, take the minimum
    precision over all ends at or above it, then take the maximum of those. Scores are integer
    percentages, so each type has at most 101 rows and no iterative solver is needed.
    """
    score_window = Window.partitionBy("entity_type").orderBy("score_pct")
    cumulative = counts.withColumns(
        {
            "spans": F.sum("span_count").over(score_window),
            "right": F.sum("correct_count").over(score_window),
        }
    )
    interval_start = F.expr(
        "struct(spans - span_count AS spans, right - correct_count AS right)"
    )
    following_window = score_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    intervals = cumulative.withColumns(
        {
            "starts": F.collect_list(interval_start).over(score_window),
            "ends": F.collect_list(F.struct("spans", "right")).over(following_window),
        }
    )
    rates_sql = "transform(ends, b -> (b.right - a.right) / (b.spans - a.spans))"
    fit_sql = f"array_max(transform(starts, a -> array_min({rates_sql})))"
    return intervals.selectExpr(*counts.columns, f"{fit_sql} AS calibrated_score")
