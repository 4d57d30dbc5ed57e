"""Scans and summaries of the long-format table, which holds extracts of thousands of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.detectors.names import LabelGroups
from colsieve.estate import DataEstate
from colsieve.failures import quarantine_failures
from colsieve.functions.text import context_text
from colsieve.keys import COLUMN_KEY, FINDING_KEY, TABLE_KEY
from colsieve.models.tagger import NameModel
from colsieve.operators.joins import MaterializedLookup
from colsieve.operators.ranking import top_n_per_group
from colsieve.operators.report import (
    COUNTED_REPORT_COLUMNS,
    PATTERN_BAND,
    REPORT_COLUMNS,
    Band,
    build_findings_report,
    with_scores,
)
from colsieve.operators.reshape import LONG_FORMAT_COLUMNS, unnest
from colsieve.scan import detect_values, scan_values
from colsieve.sources.shared import get_job_dir
from colsieve.sources.stored import SnapshotTable

ORGANIZATION_ENTITIES = ("ORGANIZATION", "MISCELLANEOUS")
EXTENDED_LABEL_GROUPS = (
    ({"ORGANIZATION"}, {"ORG", "ORGANIZATION"}),
    ({"MISCELLANEOUS"}, {"MISC"}),
    ({"PERSON"}, {"PER"}),
)


def combined_scan_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model: NameModel | None = None,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_combined_scan_report",
) -> DataFrame:
    """Scan the estate with patterns, deny lists and the name model, and save the report.

    Each value gets the maximum score per entity type across both detectors. The report has one row
    per column and entity type, with the number of matching values.
    """
    estate = DataEstate(spark, data_dir)
    scan = scan_values(estate.cell_values(), estate.patterns_and_names(model))
    report = scan.save(get_job_dir(spark, "scan", output_dir), table_name)
    return report.select(*COUNTED_REPORT_COLUMNS)


def model_label_group_override(
    spark: SparkSession,
    data_dir: str,
    *,
    supported_entities: Sequence[str] = ORGANIZATION_ENTITIES,
    label_groups: LabelGroups = EXTENDED_LABEL_GROUPS,
    model: NameModel | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Scan the estate with the name model, using custom entity types and label groups.

    A span is kept if a group maps its label to a supported entity. It is reported under the long
    form of its label if there is one, so 'ORG' becomes 'ORGANIZATION' and 'MISC' is unchanged.
    """
    estate = DataEstate(spark, data_dir)
    detector = estate.names(
        model, supported_entities=supported_entities, label_groups=label_groups
    )
    job_dir = get_job_dir(spark, "scan", output_dir)
    scan = scan_values(estate.cell_values(), detector).with_gaps_stored(job_dir)
    return build_findings_report(scan.tallies).select(*REPORT_COLUMNS)


def value_detections(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_value_detections",
) -> DataFrame:
    """Write each detection with its cell and value, partitioned by entity type, to trace findings.

    The output is deduplicated to one row per cell and entity type. A rerun with the same
    ``output_dir`` overwrites the previous output.
    """
    estate = DataEstate(spark, data_dir)
    detector = estate.patterns()
    job_dir = get_job_dir(spark, "detections", output_dir)
    detected = detect_values(estate.cell_values(), detector)
    if detector.can_fail:
        detected = quarantine_failures(detected, ["cell_id"], job_dir)
    detections = detected.select(
        "cell_id", "entity_type", *LONG_FORMAT_COLUMNS, "score"
    ).distinct()
    target_table = SnapshotTable(spark, f"{job_dir}/detections")
    return target_table.replace(
        detections, partition_by=["entity_type"], table_name=table_name
    )


def risk_rollup(
    spark: SparkSession, data_dir: str, *, band: Band = PATTERN_BAND
) -> DataFrame:
    """Count columns, flagged columns, values and detections by table, schema, catalog and overall.

    ``rollup_level`` gives each row's aggregation level; finer-grained keys are null. Tables without
    findings are included, and each level sums to the one above it.
    """
    estate = DataEstate(spark, data_dir)
    scan = scan_values(estate.read_for_scan("cell_values"), estate.patterns())
    tallies = scan.with_gaps_stored().tallies
    metrics = {
        "column_count": F.lit(1),
        "flagged_columns": (F.count_if(band.holds()) > 0).cast("int"),
        "value_count": F.expr("sum(own_values)"),
        "detected_values": F.expr("sum(IF(entity_type IS NULL, 0, own_values))"),
    }
    grouped = with_scores(tallies).groupBy(*COLUMN_KEY)
    per_column = grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))
    levels_expr = """stack(4,
        'table', table_catalog, table_schema, table_name,
        'schema', table_catalog, table_schema, NULL,
        'catalog', table_catalog, NULL, NULL,
        'all', NULL, NULL, NULL) AS (rollup_level, table_catalog, table_schema, table_name)"""
    # Unlike ROLLUP, this returns a grand total row of zeros for empty input.
    zero_row = spark.sql("SELECT 'all' AS rollup_level").withColumns(
        dict.fromkeys(metrics, F.lit(0))
    )
    return (
        per_column.selectExpr(levels_expr, *metrics)
        .unionByName(zero_row, allowMissingColumns=True)
        .groupBy("rollup_level", *TABLE_KEY)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def finding_evidence(
    spark: SparkSession, data_dir: str, *, examples: int = 3, band: Band = PATTERN_BAND
) -> DataFrame:
    """Return the top example values for each flagged finding, ranked by score, then frequency.

    A first pass identifies the flagged columns, so that only their values are shuffled.
    """
    estate = DataEstate(spark, data_dir)
    detector = estate.patterns()
    scan = scan_values(estate.cell_values(), detector).with_gaps_stored()
    flagged = build_findings_report(scan.tallies).where(band.holds())
    flagged_columns = flagged.groupBy(*COLUMN_KEY).agg(
        F.collect_list("entity_type").alias("flagged_types")
    )
    values = MaterializedLookup(flagged_columns, COLUMN_KEY).attach(
        estate.cell_values()
    )
    evidence = (
        unnest(
            detector.detect(values, context_text(), wanted="flagged_types"),
            "detections",
        )
        .groupBy(*FINDING_KEY, "string_value")
        .agg(F.expr("max(score) AS value_score"), F.expr("count(*) AS occurrences"))
    )
    order_by = [F.desc("value_score"), F.desc("occurrences"), "string_value"]
    return top_n_per_group(
        evidence, FINDING_KEY, order_by, examples, "evidence_rank"
    ).select(
        *FINDING_KEY, "evidence_rank", "string_value", "value_score", "occurrences"
    )
