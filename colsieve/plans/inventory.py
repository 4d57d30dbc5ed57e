"""Inventory and profiling of tables, columns and values, before any detector runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.estate import CRM_TABLES, IS_STRING_COLUMN, MEMBER_TABLE, DataEstate
from colsieve.functions import sql
from colsieve.keys import COLUMN_KEY, TABLE_KEY
from colsieve.operators.reshape import melt, list_string_columns
from colsieve.operators.sampling import (
    DEFAULT_SAMPLE_SIZE,
    sample_keys_by_hash,
    sample_tables,
)
from colsieve.scan import read_values
from colsieve.sources.catalog import Catalog


def distinct_brands(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    table: str = "retail.crm.receipt_lines",
    column: str = "brand_desc",
) -> DataFrame:
    """Return the distinct values of a column (brands by default).

    Useful for reviewing a finding or populating an allow or deny list. Values are not normalized,
    and null is kept as a distinct value.
    """
    df = DataEstate(spark, data_dir, catalog).catalog.table(table).rows
    return df.select(sql.name(column)).distinct()


def snapshot_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    table: str = MEMBER_TABLE,
    rows: int = 20,
) -> DataFrame:
    """Preview the first raw rows of a table (the member table by default), ordered by key."""
    return DataEstate(spark, data_dir, catalog).catalog.table(table).first_rows(rows)


def long_values(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
) -> DataFrame:
    """Unpivot the tables' string columns to long format, recording each value's source column.

    Values are unchanged, and nulls and duplicate rows are preserved.
    """
    return read_values(DataEstate(spark, data_dir, catalog).catalog, tables)


def sample_column_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
) -> DataFrame:
    """Count the non-null values per column in a scan's sample; zero makes the scan inconclusive."""
    selected_tables = DataEstate(spark, data_dir, catalog).catalog.tables(tables)
    samples = sample_tables(
        spark, [t for t in selected_tables if t.string_columns], sample_size
    )
    return (
        melt(spark, samples)
        .unionByName(
            list_string_columns(spark, selected_tables), allowMissingColumns=True
        )
        .groupBy(*COLUMN_KEY)
        .agg(F.count("string_value").alias("sampled_rows_count"))
    )


def string_column_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the string columns a scan would read per catalog table, marking those with none skipped.

    ``string_columns`` is ordered by ordinal position. Arrays and structs count toward
    ``other_columns``, even if they contain strings.
    """
    string_column_expr = f"IF({IS_STRING_COLUMN}, struct(ordinal_position, column_id, column_name), NULL)"
    grouped = DataEstate(spark, data_dir).read("catalog_columns").groupBy(*TABLE_KEY)
    return grouped.agg(
        F.expr(
            f"sort_array(collect_list({string_column_expr})).column_name AS string_columns"
        ),
        F.expr(f"count_if(NOT {IS_STRING_COLUMN}) AS other_columns"),
        F.expr(f"NOT bool_or({IS_STRING_COLUMN}) AS skipped"),
    )


def table_row_sample(
    spark: SparkSession, data_dir: str, *, sample_size: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Return a deterministic sample of rows from each table in the estate, with capture counts.

    ``sample_rank`` ranks rows by the hash of their ``row_id``, and ``capture_count`` is the number
    of distinct captures of a row's cells.
    """
    cells = DataEstate(spark, data_dir).read("cell_values")
    capture_count_expr = "count(DISTINCT cell_id) AS capture_count"
    sample = sample_keys_by_hash(
        cells, TABLE_KEY, "row_id", sample_size, capture_count_expr
    )
    return sample.select(*TABLE_KEY, "row_id", "sample_rank", "capture_count")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: row, non-null, blank and distinct counts, and value lengths.

    ``sampled_rows_count`` is the non-null count, which is the denominator of a scan's scores.
    Distinct counts are exact, and lengths are in code points.
    """
    cells = DataEstate(spark, data_dir).read("cell_values")
    # Replace long values with their SHA-256 digest to reduce shuffle size.
    values = cells.selectExpr(
        *COLUMN_KEY,
        "length(string_value) AS length",
        r"btrim(string_value, ' \t\r\n') = '' AS blank",
        "IF(length(string_value) >= 64, sha2(string_value, 256), string_value) AS identity",
    )
    value_counts = values.groupBy(*values.columns).agg(F.expr("count(*) AS copies"))
    non_null_count_expr = "sum(IF(length IS NULL, 0, copies))"
    return value_counts.groupBy(*COLUMN_KEY).agg(
        F.expr("sum(copies) AS row_count"),
        F.expr(f"{non_null_count_expr} AS sampled_rows_count"),
        F.expr("sum(IF(blank, copies, 0)) AS blank_count"),
        F.expr("count(identity) AS distinct_count"),
        F.expr("max(length) AS max_length"),
        F.expr(
            f"try_divide(sum(length * copies), {non_null_count_expr}) AS mean_length"
        ),
    )


def scan_coverage(
    spark: SparkSession, data_dir: str, *, stale_after_days: int = 90
) -> DataFrame:
    """Reconcile the catalog with the extracts, so unscanned columns aren't assumed to be PII-free.

    A column's ``status`` is 'not_listed' if it is extracted but not cataloged as a string column,
    'not_extracted' if it is only in the catalog, 'all_null' if it has no values, 'stale' if its
    latest capture lags the estate's by more than ``stale_after_days``, and 'covered' otherwise.
    """
    estate = DataEstate(spark, data_dir)
    cells = estate.read("cell_values")
    extracted = cells.groupBy(*COLUMN_KEY).agg(
        F.expr(
            "count(DISTINCT IF(string_value IS NULL, NULL, cell_id)) AS value_count"
        ),
        F.expr("max(captured_at) AS last_captured_at"),
    )
    cataloged = estate.read("catalog_columns").where(IS_STRING_COLUMN)
    cataloged = (
        cataloged.select(*COLUMN_KEY).distinct().withColumn("listed", F.lit(True))
    )
    status_expr = f"""CASE
        WHEN listed IS NULL THEN 'not_listed'
        WHEN value_count IS NULL THEN 'not_extracted'
        WHEN value_count = 0 THEN 'all_null'
        WHEN last_captured_at < newest - INTERVAL {24 * stale_after_days} HOURS THEN 'stale'
        ELSE 'covered' END"""
    return (
        extracted.join(cataloged, list(COLUMN_KEY), "full")
        .withColumn("newest", cells.agg(F.max("captured_at")).scalar())
        .selectExpr(
            *COLUMN_KEY,
            f"{status_expr} AS status",
            "coalesce(value_count, 0) AS value_count",
            "last_captured_at",
        )
    )
