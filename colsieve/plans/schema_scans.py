"""Scan jobs for tables that are discovered and read at runtime.

Tables come from the data directory unless a ``catalog`` is given. Jobs that save a report write it
to ``output_dir`` and register it as the catalog table ``table_name``, replacing the previous one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.detectors.base import Detector, DropRepeats, RefuseLongTexts
from colsieve.detectors.predefined import NATIONAL_RECOGNIZERS
from colsieve.detectors.recognizer import Recognizer
from colsieve.detectors.registry import Registry
from colsieve.estate import CRM_TABLES, MEMBER_TABLE, DataEstate
from colsieve.functions.text import context_text
from colsieve.keys import FINDING_KEY, TABLE_KEY, get_display_key
from colsieve.models.onnx import onnx_model
from colsieve.models.tagger import NameModel
from colsieve.operators.report import (
    COUNTED_REPORT_COLUMNS,
    MODEL_BAND,
    PATTERN_BAND,
    REPORT_COLUMNS,
    Band,
    build_findings_report,
)
from colsieve.operators.reshape import (
    melt_nested,
    list_string_columns,
    get_values_to_scan,
)
from colsieve.operators.sampling import DEFAULT_SAMPLE_SIZE
from colsieve.scan import save_report, scan_tables, scan_values
from colsieve.sources.catalog import Catalog, SessionCatalog
from colsieve.sources.shared import get_job_dir, materialize
from colsieve.sources.stored import SnapshotTable


def pattern_scan_report(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_pattern_scan_report",
) -> DataFrame:
    """Scan a sample of each table with patterns and deny lists, and save a per-column risk report.

    Returns the saved report, sorted, with one row per column and detected entity type.
    ``max_score`` is the highest score in the sample, and ``score`` the mean over non-null values.
    """
    estate = DataEstate(spark, data_dir, catalog)
    report = _scan_and_save(
        estate, tables, estate.patterns(), sample_size, output_dir, table_name
    )
    return report.select(*REPORT_COLUMNS)


def pattern_scan_flagged(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
    band: Band = PATTERN_BAND,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_pattern_scan_flagged",
) -> DataFrame:
    """Run a sampled pattern scan, save the full report and return the findings in the review band.

    The band selects columns that need manual review: those with high-confidence matches in a
    substantial share of their values, but not in nearly all of them.
    """
    estate = DataEstate(spark, data_dir, catalog)
    report = _scan_and_save(
        estate, tables, estate.patterns(), sample_size, output_dir, table_name
    )
    return report.where(band.holds()).select(*REPORT_COLUMNS)


def pattern_scan_all_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_pattern_scan_all_rows",
) -> DataFrame:
    """Run the pattern scan on all rows, which also finds entities too rare to appear in a sample.

    The saved report includes ``value_count``, the number of values containing the entity type.
    """
    estate = DataEstate(spark, data_dir, catalog)
    report = _scan_and_save(
        estate, tables, estate.patterns(), None, output_dir, table_name
    )
    return report.select(*COUNTED_REPORT_COLUMNS)


def warehouse_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = "testdata.*.*",
    output_dir: str | None = None,
    table_name: str | None = "colsieve_warehouse_scan",
) -> DataFrame:
    """Run a full pattern scan on a whole catalog of arbitrary tables, including long documents."""
    save_args = {"output_dir": output_dir, "table_name": table_name}
    return pattern_scan_all_rows(
        spark, data_dir, catalog=catalog, tables=tables, **save_args
    )


def builtin_recognizer_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    remove: Sequence[str] = NATIONAL_RECOGNIZERS,
    add: Sequence[Recognizer] = (),
    output_dir: str | None = None,
    table_name: str | None = "colsieve_builtin_recognizer_scan",
) -> DataFrame:
    """Run a full scan with the built-in recognizers, for teams without a registry table yet."""
    detector = Registry.predefined(spark).remove(*remove).add(*add).detector()
    estate = DataEstate(spark, data_dir, catalog)
    report = _scan_and_save(estate, tables, detector, None, output_dir, table_name)
    return report.select(*COUNTED_REPORT_COLUMNS)


def single_mention_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    model: NameModel | None = None,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_single_mention_scan",
) -> DataFrame:
    """Scan with patterns and NER, counting only values where no entity type matches more than once.

    This excludes pasted threads and lists, leaving the columns intended to hold a single item.
    """
    estate = DataEstate(spark, data_dir, catalog)
    detector = DropRepeats(estate.patterns_and_names(model))
    report = _scan_and_save(estate, tables, detector, None, output_dir, table_name)
    return report.select(*COUNTED_REPORT_COLUMNS)


def model_scan_report(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
    model: NameModel | None = None,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_model_scan_report",
) -> DataFrame:
    """Sample each table, tag persons, locations and organizations, and save a per-column report.

    A value's score is the model's highest confidence for the entity type, rounded to two decimals.
    Without a ``model``, names are looked up in the data directory's lexicon.
    """
    estate = DataEstate(spark, data_dir, catalog)
    detector = estate.names(model)
    report = _scan_and_save(
        estate, tables, detector, sample_size, output_dir, table_name
    )
    return report.select(*REPORT_COLUMNS)


def model_scan_flagged(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
    model: NameModel | None = None,
    band: Band = MODEL_BAND,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_model_scan_flagged",
) -> DataFrame:
    """Return a sampled NER scan's findings in the review band, saved alongside the full report."""
    job_dir = get_job_dir(spark, "scan", output_dir)
    estate = DataEstate(spark, data_dir, catalog)
    report = _scan_and_save(
        estate, tables, estate.names(model), sample_size, job_dir, None
    )
    flagged_df = report.where(band.holds()).select(*REPORT_COLUMNS)
    return save_report(flagged_df, f"{job_dir}/flagged", table_name)


def model_scan_all_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    model: NameModel | None = None,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_model_scan_all_rows",
) -> DataFrame:
    """Run the NER scan on all rows.

    The saved report includes ``value_count``, the number of values containing the entity type.
    """
    estate = DataEstate(spark, data_dir, catalog)
    report = _scan_and_save(
        estate, tables, estate.names(model), None, output_dir, table_name
    )
    return report.select(*COUNTED_REPORT_COLUMNS)


def pretrained_model_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    model_dir: str,
    tables: str = CRM_TABLES,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_pretrained_model_scan",
) -> DataFrame:
    """Run a sampled NER scan with an ONNX model that each worker loads from ``model_dir``."""
    estate = DataEstate(spark, data_dir, catalog)
    detector = estate.names(onnx_model(model_dir))
    report = _scan_and_save(
        estate, tables, detector, sample_size, output_dir, table_name
    )
    return report.select(*REPORT_COLUMNS)


def sampled_combined_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
    model: NameModel | None = None,
    band: Band = PATTERN_BAND,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_sampled_combined_scan",
) -> DataFrame:
    """Scan a sample of each table with patterns, deny lists and NER, and save two reports.

    Each value gets the highest score per entity type from either detector. Returns the full report,
    whose ``flagged`` column marks findings in the review band. Flagged findings are also saved
    separately, in the ``flagged`` subdirectory and as the table ``<table_name>_flagged``.
    """
    estate = DataEstate(spark, data_dir, catalog)
    job_dir = get_job_dir(spark, "scan", output_dir)
    scan = scan_tables(
        estate.catalog, tables, estate.patterns_and_names(model), sample_size
    )
    findings_df = build_findings_report(scan.with_gaps_stored(job_dir).tallies)
    with_flag_df = findings_df.select(*REPORT_COLUMNS, band.holds().alias("flagged"))
    report = save_report(with_flag_df, f"{job_dir}/report", table_name)
    flagged_table_name = f"{table_name}_flagged" if table_name else None
    save_report(report.where("flagged"), f"{job_dir}/flagged", flagged_table_name)
    return report


def own_catalog_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = "*.*.*",
    sample_size: int | None = None,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_own_catalog_scan",
) -> DataFrame:
    """Scan the session's tables with the data directory's registry and report each table's status.

    Findings have ``status`` 'found'. Every other selected table gets one row with status 'clean',
    'no_strings' or 'unreadable'. Read errors are saved in the ``unreadable`` subdirectory.
    """
    detector = DataEstate(spark, data_dir).patterns()
    job_dir = get_job_dir(spark, "scan", output_dir)
    scan = scan_tables(catalog or SessionCatalog(spark), tables, detector, sample_size)
    findings_df = build_findings_report(scan.with_gaps_stored(job_dir).tallies)
    status_expr = "IF(status = 'scanned', IF(entity_type IS NULL, 'clean', 'found'), status) AS status"
    joined_df = scan.tables().join(findings_df, list(TABLE_KEY), "left")
    report = joined_df.selectExpr(*FINDING_KEY, status_expr, "score", "max_score")
    return save_report(report, f"{job_dir}/report", table_name)


def nested_field_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    table: str = MEMBER_TABLE,
) -> DataFrame:
    """Scan the strings nested in a table's struct, array and map columns.

    A scan of top-level string columns misses these. Each field path, such as ``alt_contact.phone``
    or ``interests[]``, is reported as a separate column.
    """
    estate = DataEstate(spark, data_dir, catalog)
    scan = scan_values(melt_nested(estate.catalog.table(table)), estate.patterns())
    return build_findings_report(scan.with_gaps_stored().tallies).select(
        "column_name", "entity_type", "value_count", "score", "max_score"
    )


def detector_error_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    max_length: int = 10_000,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the values a length-limited detector fails on, so they are not mistaken for clean.

    The table, column, row key and reason of each failure are saved in ``failures``.
    """
    estate = DataEstate(spark, data_dir, catalog)
    selected_tables = estate.catalog.tables(tables)
    values_df = get_values_to_scan(spark, selected_tables)
    scanned_df = RefuseLongTexts(estate.patterns(), max_length).detect(
        values_df, context_text()
    )
    # Keep the row key only for failed values and aggregate the rest, so one pass feeds both outputs.
    counts_df = materialize(
        scanned_df.withColumn("row_key", F.expr("IF(error IS NULL, NULL, row_key)"))
        .groupBy(*get_display_key(tables), "row_key", "error")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("count_if(size(detections) > 0) AS detected"),
        )
    )
    failures_df = counts_df.where("error IS NOT NULL").selectExpr(
        *get_display_key(tables), "row_key", "error AS reason", "copies"
    )
    SnapshotTable(
        spark, f"{get_job_dir(spark, 'errors', output_dir)}/failures"
    ).replace(failures_df)
    return (
        counts_df.unionByName(
            list_string_columns(spark, selected_tables), allowMissingColumns=True
        )
        .fillna(0)
        .groupBy(*get_display_key(tables))
        .agg(
            F.expr("sum(copies) AS value_count"),
            F.expr("sum(IF(error IS NULL, 0, copies)) AS error_count"),
            F.expr("sum(detected) AS detected_count"),
        )
    )


def _scan_and_save(
    estate: DataEstate,
    tables: str,
    detector: Detector,
    sample_size: int | None,
    output_dir: str | None,
    table_name: str | None,
) -> DataFrame:
    scan = scan_tables(estate.catalog, tables, detector, sample_size)
    return scan.save(get_job_dir(estate.spark, "scan", output_dir), table_name)
