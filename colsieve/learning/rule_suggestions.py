"""Suggest regex rules for sensitive columns that no recognizer or rule covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.detectors.rules import RuleSet
from colsieve.estate import NON_SENSITIVE_LABEL, DataEstate
from colsieve.functions.text import shape
from colsieve.keys import COLUMN_KEY
from colsieve.operators.joins import MaterializedLookup
from colsieve.operators.ranking import top_n_per_group
from colsieve.operators.reshape import unnest
from colsieve.sources.shared import materialize

_FREE_TEXT = "FREE_TEXT"
_COVERAGE_THRESHOLD = 0.5
_MIN_FORMAT_FRACTION = 0.1


def learned_rule_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    per_type: int = 3,
    min_columns: int = 2,
    min_precision: float = 0.7,
) -> DataFrame:
    """Suggest rules, with examples, for frequent value formats in uncovered sensitive columns.

    A format must be frequent in at least ``min_columns`` such columns. Its candidate rule is run
    over all labelled columns and kept if at least ``min_precision`` of its matches are in columns
    of its entity type. Examples are generated from the format, so no real value leaks into a rule.
    """
    estate = DataEstate(spark, data_dir)
    labels = estate.read("catalog_columns").where(f"steward_label != '{_FREE_TEXT}'")
    labels = labels.select(*COLUMN_KEY, "column_id", "steward_label")
    values = MaterializedLookup(labels, COLUMN_KEY).attach(estate.cell_values())
    formats = _find_uncovered_formats(estate, values).where(
        f"column_count >= {min_columns}"
    )
    order_by = [F.desc("column_count"), F.desc("value_count"), "format"]
    top_formats = top_n_per_group(formats, ["entity_type"], order_by, per_type, "rank")
    candidates = materialize(_formats_to_rules(top_formats))
    matches = unnest(RuleSet(candidates).match(values), "rules").groupBy(
        "rule_id", "steward_label"
    )
    match_counts = (
        matches.count()
        .groupBy("rule_id")
        .agg(
            F.expr("sum(count) AS matched_values"),
            F.expr(
                "map_from_entries(collect_list(struct(steward_label, count))) AS by_label"
            ),
        )
    )
    return (
        candidates.join(match_counts, "rule_id")
        .withColumn("precision_rate", F.expr("by_label[entity_type] / matched_values"))
        .where(F.col("precision_rate") >= min_precision)
        .drop("rule_id", "origin", "by_label")
    )


def _find_uncovered_formats(estate: DataEstate, values: DataFrame) -> DataFrame:
    """Return, per entity type, the frequent formats in columns with low detection coverage."""
    scanned = RuleSet(estate.read("regex_rules")).match(values)
    scanned = estate.patterns().flag(
        scanned, F.expr("IF(size(rules) = 0, string_value, NULL)")
    )
    uncovered_value = F.expr(
        "IF(detected OR size(rules) > 0, NULL, trim(string_value))"
    )
    format_col = F.regexp_replace(shape(uncovered_value), "a+", "a").alias("format")
    counts = materialize(
        scanned.groupBy("column_id", "steward_label", format_col).count()
    )
    totals = counts.groupBy("column_id").agg(
        F.expr("sum(count) AS total"),
        F.expr("sum(IF(format IS NULL, count, 0)) AS covered"),
    )
    return (
        MaterializedLookup(
            totals.where(f"covered < {_COVERAGE_THRESHOLD} * total"), ["column_id"]
        )
        .attach(counts.where(f"steward_label != '{NON_SENSITIVE_LABEL}'"))
        .where(
            rf"count >= {_MIN_FORMAT_FRACTION} * total AND format RLIKE r'\A\w[ -~]+\w\z'"
        )
        .groupBy(F.col("steward_label").alias("entity_type"), "format")
        .agg(F.expr("count(*) AS column_count"), F.expr("sum(count) AS value_count"))
    )


def _formats_to_rules(formats: DataFrame) -> DataFrame:
    """Convert each format to a regex rule with matching and non-matching examples.

    For example, ``A99-Aa`` becomes ``\\b[A-Z][0-9]{2}-[A-Z][a-z]+\\b``.
    """
    regex_part_sql = r"""concat(
        CASE left(run, 1) WHEN 'A' THEN '[A-Z]' WHEN 'a' THEN '[a-z]+' WHEN '9' THEN '[0-9]'
            ELSE regexp_replace(left(run, 1), r'[.^$*+?()\[\]{}|\\]', r'\\$0') END,
        IF(length(run) > 1, concat('{', length(run), '}'), ''))"""
    regex_parts_sql = rf"transform(regexp_extract_all(format, r'A+|9+|.', 0), run -> {regex_part_sql})"
    return formats.selectExpr(
        "xxhash64(entity_type, format) AS rule_id",
        "'suggested' AS origin",
        "concat(entity_type, '_', rank) AS rule_name",
        "entity_type",
        "concat('Values of the form ', format) AS description",
        rf"concat(r'\b', array_join({regex_parts_sql}, ''), r'\b') AS definition",
        "array(format, concat('see ', translate(format, 'Aa9', 'Xx0'))) AS match_example",
        "array(left(format, length(format) - 1), concat(format, '0')) AS nomatch_example",
        "column_count",
    )
