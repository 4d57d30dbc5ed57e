"""PII exposure reports for card numbers, email addresses, members and non-production copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colsieve.estate import CRM_TABLES, MEMBER_TABLE, DataEstate
from colsieve.failures import FailureReportingDetector
from colsieve.functions import sql
from colsieve.functions.text import ascii_lower, context_text, digits
from colsieve.keys import COLUMN_KEY, FINDING_KEY, TABLE_KEY, get_display_key
from colsieve.operators.joins import MaterializedLookup
from colsieve.operators.ranking import collect_small_groups
from colsieve.operators.report import PATTERN_BAND, build_findings_report, tally
from colsieve.operators.reshape import unnest, get_values_to_scan
from colsieve.sources.catalog import Catalog

MEMBER_FEEDS = ("receipt_lines", "service_notes", "web_visits")


def card_number_locations(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
) -> DataFrame:
    """Find the rows and columns containing valid card numbers, reporting only the last four digits.

    ``row_key`` is the first column of the source row. ``hit_count`` counts the card numbers in the
    value and ``card_count`` the distinct ones, ignoring separators.
    """
    estate = DataEstate(spark, data_dir, catalog)
    detector = estate.patterns().of_types("CREDIT_CARD")
    hits = detector.hit_lists(estate.table_values(tables), F.col("string_value"))
    cards = hits.withColumn("cards", F.transform("hit_texts", digits))
    return cards.selectExpr(
        *get_display_key(tables),
        "try_cast(row_key AS bigint) AS row_key",
        "size(cards) AS hit_count",
        "size(array_distinct(cards)) AS card_count",
        "sort_array(array_distinct(transform(cards, card -> right(card, 4)))) AS last_digits",
    ).distinct()


def email_domain_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate email addresses by schema and domain, to separate customer and internal addresses.

    Each row counts the hits, the distinct addresses (case-insensitive) and the columns that
    contain them.
    """
    hits = extract_email_addresses(DataEstate(spark, data_dir)).where(
        "contains(hit_text, '@')"
    )
    domain = F.substring_index("address", "@", -1).alias("email_domain")
    return hits.groupBy("table_catalog", "table_schema", domain).agg(
        F.expr("count(*) AS hit_count"),
        F.expr("count(DISTINCT address) AS address_count"),
        F.expr("count(DISTINCT table_name, column_name) AS column_count"),
    )


def member_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII found in each member's receipts, notes and web logs.

    Returns one row per member and entity type, with the number of matching values, their columns
    and the latest load time. Duplicate rows are counted once.
    """
    estate = DataEstate(spark, data_dir)
    feeds = [
        table
        for table in estate.catalog.tables(CRM_TABLES)
        if table.name in MEMBER_FEEDS
    ]
    values = get_values_to_scan(spark, feeds, ["member_id", "loaded_at"]).where(
        "member_id IS NOT NULL"
    )
    scanned = FailureReportingDetector(estate.patterns()).detect(
        values, F.col("string_value")
    )
    detections = unnest(scanned, "detections")
    location_expr = "concat(table_name, '.', column_name) AS place"
    return (
        detections.selectExpr(
            "member_id", "entity_type", location_expr, "row_key", "loaded_at"
        )
        .distinct()
        .groupBy("member_id", "entity_type")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("sort_array(collect_set(place)) AS found_in"),
            F.expr("max(loaded_at) AS last_loaded_at"),
        )
    )


def row_entity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per table in which two entity types co-occur, such as a card and an email.

    Rows are pre-aggregated by their set of entity types, so pairs are generated once per distinct
    set in a table instead of once per row.
    """
    estate = DataEstate(spark, data_dir)
    detector = estate.patterns()
    values = estate.read_for_scan("cell_values")
    scanned = FailureReportingDetector(detector).detect(values, F.col("string_value"))
    cells = scanned.withColumn("found", F.col("detections.entity_type"))
    # Use one flag per type instead of collect_set, so the hash aggregate never needs a sort.
    type_literals = map(sql.string, detector.entity_types)
    types_expr = sql.matching_elements(
        ((f"bool_or(array_contains(found, {t}))", t) for t in type_literals), "string"
    )
    types_per_row = cells.groupBy(*TABLE_KEY, "row_id").agg(
        F.expr(f"{types_expr} AS types")
    )
    return (
        types_per_row.groupBy(*TABLE_KEY, "types")
        .count()
        .withColumn("table_rows", F.sum("count").over(Window.partitionBy(*TABLE_KEY)))
        .withColumn("entity_a", F.explode("types"))
        .withColumn(
            "entity_b", F.expr("explode(filter(types, other -> other > entity_a))")
        )
        .groupBy(*TABLE_KEY, "entity_a", "entity_b")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) / max(table_rows) AS row_share"),
        )
    )


def snapshot_drift(
    spark: SparkSession, data_dir: str, *, present_above: float = PATTERN_BAND.lower
) -> DataFrame:
    """Track where PII appears or disappears in the member data mart's columns across snapshots.

    Each finding has one row per snapshot date, with a score of 0 where it is absent.
    ``movement`` indicates whether the score crossed ``present_above`` since the previous snapshot.
    """
    estate = DataEstate(spark, data_dir)
    members = estate.catalog.table(MEMBER_TABLE)
    values = get_values_to_scan(spark, [members], carry=["snapshot_date"])
    group_keys = ["column_name", "snapshot_date"]
    scanned = FailureReportingDetector(estate.patterns(), group_keys).detect(
        values, context_text()
    )
    scores = build_findings_report(tally(scanned, group_keys), group_keys)
    # Dates have low cardinality, so this set and each finding's time series are safe to collect.
    all_dates = members.rows.agg(F.collect_set("snapshot_date")).scalar()
    date_window = Window.partitionBy("column_name", "entity_type").orderBy(
        "snapshot_date"
    )
    is_present, was_present = (
        f"{score} > double('{present_above}')" for score in ("score", "previous_score")
    )
    movement_expr = f"""CASE
        WHEN previous_score IS NULL THEN 'first'
        WHEN {is_present} AND NOT {was_present} THEN 'appeared'
        WHEN {was_present} AND NOT {is_present} THEN 'vanished'
        ELSE 'steady' END"""
    return (
        scores.groupBy("column_name", "entity_type")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(snapshot_date, score))) AS by_date"
            )
        )
        .withColumn("dates", all_dates)
        .withColumn("snapshot_date", F.explode_outer("dates"))
        .withColumn("score", F.expr("coalesce(by_date[snapshot_date], 0)"))
        .drop("by_date", "dates")
        .withColumn("previous_score", F.lag("score").over(date_window))
        .withColumn("movement", F.expr(movement_expr))
    )


def nonprod_copy_leaks(
    spark: SparkSession, data_dir: str, *, production: str = "prod"
) -> DataFrame:
    """Find non-production columns that contain production emails, phone numbers or card numbers.

    Identifiers are normalized to ignore case, separators and country code. For each column and
    entity type, ``leaked_count`` is the number of distinct identifiers also found in production.
    """
    estate = DataEstate(spark, data_dir)
    normalized_by_type = {
        "EMAIL_ADDRESS": ascii_lower("hit_text"),
        "CREDIT_CARD": digits("hit_text"),
        "PHONE_NUMBER": F.right(digits("hit_text"), F.lit(10)),
    }
    detector = estate.patterns().of_types(*normalized_by_type)
    cases = (
        F.when(F.col("entity_type") == name, expr)
        for name, expr in normalized_by_type.items()
    )
    hits = detector.extract(estate.cell_values(), F.col("string_value"))
    hits = hits.withColumn("identifier", F.coalesce(*cases))
    is_prod = F.col("table_catalog") == production
    join_keys = ["entity_type", "identifier"]
    prod_identifiers = (
        hits.where(is_prod)
        .select(*join_keys)
        .distinct()
        .withColumn("leaked", F.lit(True))
    )
    nonprod_identifiers = (
        hits.where(~is_prod).select(*COLUMN_KEY, *join_keys).distinct()
    )
    return (
        MaterializedLookup(prod_identifiers, join_keys)
        .attach(nonprod_identifiers, "left")
        .groupBy(*FINDING_KEY)
        .agg(
            F.expr("count(*) AS identifier_count"),
            F.expr("count(leaked) AS leaked_count"),
            F.expr("count(leaked) / count(*) AS leaked_share"),
        )
    )


def subject_access_search(
    spark: SparkSession, data_dir: str, *, placeholder_above: int = 10
) -> DataFrame:
    """Find the columns containing each member's email address, for access and erasure requests.

    Addresses shared by more than ``placeholder_above`` members are excluded as placeholders.
    """
    estate = DataEstate(spark, data_dir)
    address = ascii_lower(F.btrim("email", F.lit(" \t\r\n"))).alias("address")
    member_emails = (
        estate.read("member_snapshots")
        .where("email IS NOT NULL")
        .select(address, "member_id")
    )
    members_by_email = collect_small_groups(
        member_emails.distinct(), "address", "member_id", placeholder_above
    )
    return (
        MaterializedLookup(members_by_email, ["address"])
        .attach(extract_email_addresses(estate))
        .withColumn("member_id", F.explode("members"))
        .groupBy("member_id", *COLUMN_KEY)
        .agg(
            F.expr("count(DISTINCT row_id) AS row_count"),
            F.expr("max(captured_at) AS last_captured_at"),
        )
    )


def extract_email_addresses(estate: DataEstate) -> DataFrame:
    """Return one row per email hit in the estate's cells, with the lowercased hit as ``address``."""
    detector = estate.patterns().of_types("EMAIL_ADDRESS")
    hits = detector.extract(estate.cell_values(), F.col("string_value"))
    return hits.withColumn("address", ascii_lower("hit_text"))
