"""Detect personal data in encoded values (URLs and JSON) that a plain scan would miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.estate import DataEstate
from colsieve.failures import FailureReportingDetector
from colsieve.functions.json_strings import extract_json_strings
from colsieve.functions.urls import percent_decode, split_query_params
from colsieve.operators.report import SCORE_AGGREGATES, build_findings_report, tally
from colsieve.operators.reshape import unnest
from colsieve.sources.shared import get_job_dir, materialize
from colsieve.sources.stored import SnapshotTable


def url_parameter_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query parameters in logged URLs whose decoded values contain personal data.

    Returns the visit count and maximum score for each parameter name and entity type.
    """
    estate = DataEstate(spark, data_dir)
    params_df = (
        estate.read_for_scan("web_visits")
        .select("visit_id", F.explode(split_query_params("page_url")).alias("piece"))
        .where("contains(piece, '=')")
        .withColumn("parameter_name", F.substring_index("piece", "=", 1))
    )
    decoded_value = percent_decode(F.expr("substr(piece, instr(piece, '=') + 1)"))
    detector = FailureReportingDetector(estate.patterns(), ["parameter_name"])
    return (
        unnest(detector.detect(params_df, decoded_value), "detections")
        .groupBy("parameter_name", "entity_type")
        .agg(
            F.expr("count(DISTINCT visit_id) AS visit_count"),
            F.expr("max(score) AS max_score"),
        )
    )


def json_payload_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build a risk report per JSON field of the web forms. Unparseable ones go to ``quarantine``.

    Fields are inferred from the documents. Each ``json_path``, such as ``$.friends[].name``, is
    reported as a column whose values are the strings at that path.
    """
    estate = DataEstate(spark, data_dir)
    forms_df = estate.read_for_scan("web_visits").where("form_json IS NOT NULL")
    values_df = forms_df.withColumn(
        "read", extract_json_strings("form_json")
    ).selectExpr(
        "IF(read.problem IS NULL, NULL, struct(visit_id, form_json, read.problem)) AS unreadable",
        "inline_outer(read.strings)",
    )
    detector = FailureReportingDetector(estate.patterns(), ["json_path"], output_dir)
    # Unparseable documents are aggregated as separate groups, so one pass produces both outputs.
    scanned_df = detector.detect(values_df, F.col("string_value"))
    agg_exprs = [*SCORE_AGGREGATES, "count(*) AS copies"]
    stats_df = materialize(
        tally(scanned_df, ["json_path", "unreadable"], measures=agg_exprs)
    )
    quarantine_table = SnapshotTable(
        spark, f"{get_job_dir(spark, 'payloads', output_dir)}/quarantine"
    )
    quarantine_table.replace(
        stats_df.where("unreadable IS NOT NULL").select("unreadable.*", "copies")
    )
    return build_findings_report(
        stats_df.where("unreadable IS NULL"), ["json_path"]
    ).drop("scanned_values")
