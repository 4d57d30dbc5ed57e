"""Jobs that list column rules, validate them against their examples, and run them on the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.detectors.rules import Rule, RuleSet
from colsieve.estate import CRM_TABLES, DataEstate
from colsieve.functions import sql
from colsieve.functions.matching import Matcher, prefilter_text
from colsieve.keys import COLUMN_KEY, get_display_key
from colsieve.operators.report import tally, with_totals
from colsieve.operators.reshape import list_string_columns, get_values_to_scan
from colsieve.sources.catalog import Catalog

# Rules that match a retailer's brand names and category codes.
RETAIL_RULES = (
    Rule(
        "BRAND_NAME",
        "Brand name",
        r"(\b[A-Z]+[A-Za-z\s]+\b)",
        ["Moss Atelier", "NORDQUAY"],
    ),
    Rule(
        "CATEGORY_CODE",
        "Category code",
        r"\b\d{3}\b",
        ["104", "dept 826"],
        ["10", "1040"],
    ),
)


def rule_listing(
    spark: SparkSession, data_dir: str, *, add: Sequence[Rule] = ()
) -> DataFrame:
    """List the default column rules followed by the custom ones.

    Rules never override each other; ``name_repeated`` flags duplicate names.
    """
    return _rules(DataEstate(spark, data_dir), add).listing()


def rule_self_check(
    spark: SparkSession, data_dir: str, *, add: Sequence[Rule] = ()
) -> DataFrame:
    """Validate each rule against its own examples before it is used in a scan.

    ``status`` is 'invalid' if the definition is not a valid regex, 'untested' if the rule has no
    examples, 'failed' if it misses an example or matches a counter-example, and otherwise 'passed'.
    """
    return _rules(DataEstate(spark, data_dir), add).self_check()


def rule_scan(
    spark: SparkSession, data_dir: str, *, add: Sequence[Rule] = ()
) -> DataFrame:
    """Count rule matches for each column in the data estate. Invalid rules are logged.

    Rules are matched against the value only, without the column name. ``frequency`` is the fraction
    of the column's non-null values that match the rule.
    """
    estate = DataEstate(spark, data_dir)
    matched_df = _rules(estate, add).match(estate.cell_values())
    stats_df = tally(
        matched_df, items="rules", by=["rule_id", "rule_name"], measures=[]
    )
    return (
        with_totals(stats_df)
        .where("value_count > 0")
        .selectExpr(
            *COLUMN_KEY,
            "rule_id",
            "rule_name",
            "value_count AS matched_count",
            "value_count / scanned_values AS frequency",
        )
    )


def custom_rule_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    rules: Sequence[Rule] = RETAIL_RULES,
) -> DataFrame:
    """Compute match rates for a few custom rules on every string column, including zero matches.

    Returns one row per column and rule. ``frequency`` is the fraction of non-null values that
    match, or null if the column has no non-null values.
    """
    selected_tables = DataEstate(spark, data_dir, catalog).catalog.tables(tables)
    matchers = [Matcher.of_regex(rule.definition) for rule in rules]
    match_counts_sql = ", ".join(
        f"""struct({sql.string(rule.rule_name)} AS rule_name,
            count_if({matcher.occurs(matcher.subject)}) AS matched)"""
        for rule, matcher in zip(rules, matchers)
    )
    return (
        prefilter_text(
            get_values_to_scan(spark, selected_tables), F.col("string_value"), matchers
        )
        .unionByName(
            list_string_columns(spark, selected_tables), allowMissingColumns=True
        )
        .groupBy(*get_display_key(tables))
        .agg(
            F.expr("count(string_value) AS value_count"),
            F.expr(f"array({match_counts_sql}) AS rules"),
        )
        .selectExpr("*", "inline(rules)")
        .selectExpr(
            *get_display_key(tables),
            "rule_name",
            "value_count",
            "matched AS matched_count",
            "try_divide(matched, value_count) AS frequency",
        )
    )


def _rules(estate: DataEstate, custom_rules: Sequence[Rule]) -> RuleSet:
    return RuleSet(estate.read("regex_rules")).add(*custom_rules)
