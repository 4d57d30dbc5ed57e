"""Trace scan findings back to the source data for manual review."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from colsieve.estate import CRM_TABLES, DataEstate
from colsieve.failures import FailureReportingDetector
from colsieve.functions import sql
from colsieve.functions.text import context_text
from colsieve.keys import COLUMN_KEY, FINDING_KEY, TABLE_KEY, get_display_key
from colsieve.operators.joins import MaterializedLookup
from colsieve.operators.ranking import top_n_per_group
from colsieve.operators.report import PATTERN_BAND, Band, build_findings_report
from colsieve.operators.reshape import (
    melt,
    union_table_rows,
    unnest,
    get_values_to_scan,
    filter_without_pushdown,
)
from colsieve.scan import scan_tables
from colsieve.sources.catalog import Catalog, Table
from colsieve.sources.shared import get_job_dir


def flagged_column_values(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    column: str | None = None,
    band: Band = PATTERN_BAND,
    output_dir: str | None = None,
) -> DataFrame:
    """List the distinct values of columns flagged by a full scan, to review hits and misses.

    If ``column`` is given, skip the full scan and list that column of ``tables`` instead. Each
    value, including null, has its ``occurrences`` and the sorted ``entity_types`` detected in it.
    """
    estate = DataEstate(spark, data_dir, catalog)
    if column is None:
        pruned_tables = _FlaggedScope(estate, tables, band, output_dir).columns
    else:
        selected_tables = estate.catalog.tables(tables)
        pruned_tables = [
            _prune_string_columns(table, [column])
            for table in selected_tables
            if column in table.string_columns
        ]
        if not pruned_tables:
            raise LookupError(f"no table of {tables!r} has a string column {column!r}")
    value_counts_df = (
        melt(spark, pruned_tables).groupBy(*COLUMN_KEY, "string_value").count()
    )
    scanned_df = FailureReportingDetector(estate.patterns()).detect(
        value_counts_df, context_text()
    )
    entity_types_expr = "detections.entity_type AS entity_types"
    return scanned_df.selectExpr(
        *get_display_key(tables),
        "string_value",
        "count AS occurrences",
        entity_types_expr,
    )


def flagged_row_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    table: str | None = None,
    rows: int = 20,
    band: Band = PATTERN_BAND,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the first distinct source rows containing the entity type of each flagged finding.

    Rows are ordered by their first column, ``row_key``, and ``cells`` holds all their string
    columns. If ``table`` is given, skip the full scan and return its first rows with all columns.
    """
    estate = DataEstate(spark, data_dir, catalog)
    if table is not None:
        return estate.catalog.table(table).first_rows(rows)
    flagged_scope = _FlaggedScope(estate, tables, band, output_dir)
    detector = estate.patterns()
    key_types = (source.rows.schema[0].dataType for source in flagged_scope.tables)
    has_integer_keys = all(isinstance(key_type, IntegralType) for key_type in key_types)
    row_key = F.col("row_key").cast("bigint" if has_integer_keys else "string")

    # Rank only the keys, then fetch the few matching rows. Array-wrapped keys make the join null-safe.
    values_df = flagged_scope.types.attach(
        get_values_to_scan(spark, flagged_scope.columns)
    )
    detections_df = unnest(
        detector.detect(values_df, context_text(), wanted="types"), "detections"
    )
    keys_df = detections_df.select(*FINDING_KEY, "row_key").distinct()
    top_keys_df = top_n_per_group(keys_df, FINDING_KEY, [row_key], rows, "place")
    join_keys_df = top_keys_df.select(*FINDING_KEY, F.array("row_key").alias("key"))
    source_rows_df = union_table_rows(spark, flagged_scope.tables).withColumn(
        "key", F.array("row_key")
    )
    candidates_df = MaterializedLookup(join_keys_df, [*TABLE_KEY, "key"]).attach(
        source_rows_df
    )

    # Rescan: if the first column is not unique, the join also returns rows without the entity type.
    cell_value = F.expr(
        "filter(cells, cell -> cell.column_name = column_name)[0].string_value"
    )
    scanned_df = detector.detect(
        candidates_df.withColumn("string_value", cell_value), context_text()
    )
    matched_df = filter_without_pushdown(
        scanned_df, "array_contains(detections.entity_type, entity_type)"
    )
    deduplicated_df = matched_df.select(*FINDING_KEY, row_key, "cells").distinct()
    preview_df = top_n_per_group(
        deduplicated_df, FINDING_KEY, ["row_key", "cells"], rows, "place"
    )
    return preview_df.select(
        *get_display_key(tables), "entity_type", "row_key", "cells"
    )


class _FlaggedScope:
    """Flagged entity ``types`` per column, their ``tables``, and copies pruned to those ``columns``."""

    def __init__(
        self, estate: DataEstate, pattern: str, band: Band, output_dir: str | None
    ):
        scan = scan_tables(estate.catalog, pattern, estate.patterns(), None)
        scan = scan.with_gaps_stored(get_job_dir(estate.spark, "review", output_dir))
        findings_by_column = (
            build_findings_report(scan.tallies).where(band.holds()).groupBy(*COLUMN_KEY)
        )
        self.types = MaterializedLookup(
            findings_by_column.agg(F.collect_list("entity_type").alias("types")),
            COLUMN_KEY,
        )
        columns_per_table = (
            self.types.frame.groupBy(*TABLE_KEY)
            .agg(F.collect_list("column_name"))
            .collect()
        )
        self.tables = [estate.catalog.read(*row[:-1]) for row in columns_per_table]
        self.columns = [
            _prune_string_columns(table, row[-1])
            for table, row in zip(self.tables, columns_per_table)
        ]


def _prune_string_columns(table: Table, columns: list[str]) -> Table:
    """Select the key and ``columns``. The key stays first, cast to binary so it is not scanned."""
    key_expr = f"binary(string({sql.name(table.key_column)})) AS _row_key"
    return replace(table, rows=table.rows.selectExpr(key_expr, *map(sql.name, columns)))
