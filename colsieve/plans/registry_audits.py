"""Audits of recognizer coverage and accuracy, for registry maintainers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colsieve.detectors.patterns import PatternDetector
from colsieve.detectors.recognizer import Recognizer
from colsieve.estate import CRM_TABLES, DataEstate
from colsieve.failures import quarantine_failures
from colsieve.functions.text import context_text, shape
from colsieve.keys import COLUMN_KEY, get_display_key
from colsieve.models.tagger import NameModel
from colsieve.operators.ranking import top_n_per_group
from colsieve.operators.report import tally, with_totals
from colsieve.sources.catalog import Catalog


def recognizer_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    remove: Sequence[str] = (),
    add: Sequence[Recognizer] = (),
) -> DataFrame:
    """List the recognizers in the registry after applying removals and custom additions.

    ``kind`` is 'pattern', 'deny_list', or 'inert' for a recognizer with no regex and no terms.
    Recognizers below the score threshold are listed but never produce findings.
    """
    return DataEstate(spark, data_dir).registry.remove(*remove).add(*add).listing()


def removed_recognizer_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what the removed recognizers would have detected and the resulting coverage loss.

    For each column and removed recognizer, ``value_count`` is the number of matching values, and
    ``unseen_count`` is how many of those have no detection from any active recognizer.
    """
    estate = DataEstate(spark, data_dir)
    disabled_detector = estate.registry.detector(enabled=False)
    scanned_df = disabled_detector.attribute(estate.cell_values(), context_text())
    scanned_df = estate.patterns().flag(
        scanned_df, F.when(F.size("fired") > 0, context_text())
    )
    stats_df = tally(
        scanned_df,
        items="fired",
        by=["recognizer_name", "entity_type"],
        measures=["count_if(NOT detected) AS unseen_count"],
    )
    return (
        with_totals(stats_df)
        .where("value_count > 0")
        .selectExpr(
            *COLUMN_KEY,
            "recognizer_name",
            "entity_type",
            "value_count",
            "unseen_count",
            "value_count / scanned_values AS hit_share",
        )
    )


def deny_list_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
) -> DataFrame:
    """Count matches per deny-list term and column to find terms that cause false positives.

    ``hit_count`` counts every occurrence of a term; ``value_count`` counts the values containing it.
    """
    estate = DataEstate(spark, data_dir, catalog)
    deny_list_detector = estate.patterns().where(
        lambda recognizer: recognizer.regex is None
    )
    matched_df = deny_list_detector.match_lists(
        estate.table_values(tables), context_text()
    )
    # Append each value's distinct matches to its full match list to get both counts in one pass.
    terms_df = matched_df.withColumn("hits", F.size("matches")).selectExpr(
        "* EXCEPT (matches)",
        "posexplode(concat(matches, array_distinct(matches))) AS (at, term)",
    )
    return terms_df.groupBy(*get_display_key(tables), "recognizer_name", "term").agg(
        F.expr("count_if(at < hits) AS hit_count"),
        F.expr("count_if(at >= hits) AS value_count"),
    )


def checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute checksum pass rates to separate real card, licence and bank numbers from false positives.

    Covers every recognizer with a check digit, including removed ones. A column of real numbers has
    a ``valid_share`` near 1, while random digits pass about 10% of the time or less.
    """
    estate = DataEstate(spark, data_dir)
    checksum_detector = PatternDetector(
        r for r in estate.registry.recognizers if r.is_checked
    )
    audit_df = checksum_detector.audit(estate.cell_values(), F.col("string_value"))
    return audit_df.groupBy(*COLUMN_KEY, "recognizer_name").agg(
        F.expr("sum(candidates) AS candidate_count"),
        F.expr("sum(passed) AS valid_count"),
        F.expr("sum(passed) / sum(candidates) AS valid_share"),
        F.expr("count_if(passed > 0) AS valid_values"),
    )


def undetected_value_shapes(
    spark: SparkSession, data_dir: str, *, shapes: int = 3
) -> DataFrame:
    """Profile each column's most common formats of undetected values with digits, to suggest rules.

    A shape such as 'AA-9999' replaces each ASCII letter and digit with 'A', 'a' or '9'.
    ``value_share`` is the fraction of the column's non-null values counted under that shape.
    """
    estate = DataEstate(spark, data_dir)
    values_df = estate.cell_values().withColumn(
        "code", F.expr("IF(string_value RLIKE '[0-9]', string_value, NULL)")
    )
    scanned_df = estate.patterns().flag(values_df, F.col("code"))
    shapes_df = scanned_df.withColumn(
        "shape", shape(F.expr("IF(detected, NULL, code)"))
    )
    # Also count every value under a null shape. That row holds the column total and ranks first.
    shape_counts_df = (
        shapes_df.withColumn(
            "shape", F.expr("explode(array_distinct(array(NULL, shape)))")
        )
        .groupBy(*COLUMN_KEY, "shape")
        .agg(F.expr("count(*) AS value_count"))
    )
    top_shapes_df = top_n_per_group(
        shape_counts_df,
        COLUMN_KEY,
        [F.desc("value_count"), "shape"],
        shapes + 1,
        "place",
    )
    return (
        top_shapes_df.withColumn(
            "total", F.max("value_count").over(Window.partitionBy(*COLUMN_KEY))
        )
        .where("shape IS NOT NULL")
        .selectExpr(
            *COLUMN_KEY,
            "place - 1 AS shape_rank",
            "shape",
            "value_count",
            "value_count / total AS value_share",
        )
    )


def most_tagged_names(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    terms: int = 10,
    model: NameModel | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """List each column's most frequently tagged names, to spot brands misclassified as people.

    Returns the top ``terms`` names per column and entity type, ranked by the number of values that
    contain them.
    """
    estate = DataEstate(spark, data_dir, catalog)
    names_df = estate.names(model).distinct_names(
        estate.table_values(tables), F.col("string_value")
    )
    group_keys = [*get_display_key(tables), "entity_type"]
    term_counts_df = names_df.groupBy(*group_keys, "term", "error").agg(
        F.expr("count(*) AS value_count")
    )
    term_counts_df = quarantine_failures(
        term_counts_df, get_display_key(tables), output_dir, weight="value_count"
    )
    top_terms_df = top_n_per_group(
        term_counts_df, group_keys, [F.desc("value_count"), "term"], terms, "term_rank"
    )
    return top_terms_df.select(*group_keys, "term_rank", "term", "value_count")
