"""Suppress false positives where a name model tags brands as persons, places or organizations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.detectors.base import best_hit_per_type
from colsieve.estate import CRM_TABLES, DataEstate
from colsieve.failures import write_failures
from colsieve.functions.text import context_text
from colsieve.keys import COLUMN_KEY, FINDING_KEY
from colsieve.models.tagger import NameModel
from colsieve.operators.joins import MaterializedLookup
from colsieve.operators.mentions import find_term_matches
from colsieve.operators.report import with_totals
from colsieve.sources.catalog import Catalog
from colsieve.sources.shared import get_job_dir, materialize


def brand_aware_name_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    model: NameModel | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Scan every row for names, excluding those contained in a brand from the sales data.

    For each column and entity type, ``tagged_count`` is the number of values with any such name and
    ``value_count`` is the number with one outside any brand. Only the latter contribute to
    ``score``. Brands are matched with joins, so the list does not have to fit in worker memory.
    """
    estate = DataEstate(spark, data_dir, catalog)
    name_detector = estate.names(model)
    # Null out texts without names and deduplicate, so only distinct tagged texts are stored and
    # searched. Materializing keeps the generated IDs stable for downstream steps.
    tagged = materialize(
        name_detector.locate(estate.table_values(tables), context_text())
        .withColumn(
            "text", F.when(F.size("names") > 0, F.make_valid_utf8(context_text()))
        )
        .groupBy(*COLUMN_KEY, "text", "names", "error")
        .agg(F.expr("count(*) AS copies"))
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    failed = tagged.where("error IS NOT NULL")
    failures = failed.selectExpr(
        *COLUMN_KEY, "error AS reason", "copies AS error_count"
    )
    write_failures(failures, get_job_dir(spark, "brands", output_dir))

    texts = tagged.where("text IS NOT NULL").select("text_id", "text")
    brand_matches = MaterializedLookup(
        find_term_matches(texts, "text_id", "text", _get_brand_terms(estate)),
        ["text_id"],
    )
    # Nulls sort first, so a type's best hit has a null score only if all its names are in brands.
    hits = brand_matches.attach(tagged, "left").withColumn(
        "hits", F.sort_array(_mask_brand_hit_scores())
    )
    scan_stats = (
        hits.select(
            "*", F.posexplode_outer(best_hit_per_type("hits")).alias("hit_no", "hit")
        )
        .groupBy(*COLUMN_KEY, "hit.entity_type")
        .agg(
            F.expr("sum(IF(hit_no > 0, 0, copies)) AS own_values"),
            F.expr("sum(copies) AS tagged_count"),
            F.expr("sum(IF(hit.score IS NULL, 0, copies)) AS value_count"),
            F.expr("coalesce(sum(double(hit.score) * copies), 0) AS score_sum"),
        )
    )
    score = "score_sum / scanned_values AS score"
    findings = with_totals(scan_stats).where("entity_type IS NOT NULL")
    return findings.selectExpr(*FINDING_KEY, "tagged_count", "value_count", score)


def _mask_brand_hit_scores() -> Column:
    """Return the type and score of each of the ``names``, nulling scores inside brand ``matches``.

    Both arrays are sorted by position. After merging their start positions, a name's merged index
    minus its original index is the number of preceding brands, and only the last can contain it.
    """
    merged_starts = """sort_array(concat(
        transform(coalesce(matches.start_pos, array()), at -> 2L * at),
        transform(names.start_pos, at -> 2L * at + 1)))"""
    name_indices = f"array_compact(transform({merged_starts}, (start, place) -> IF(start % 2 = 1, place, NULL)))"
    brand_ends = f"transform({name_indices}, (place, number) -> get(matches, place - number - 1).end_pos)"
    masked_hit = "struct(name.entity_type, IF(name.end_pos <= brand_end, NULL, name.score) AS score)"
    return F.expr(f"zip_with(names, {brand_ends}, (name, brand_end) -> {masked_hit})")


def _get_brand_terms(estate: DataEstate) -> DataFrame:
    """Return brand descriptions as ``term``, trimmed and with any numeric prefix removed."""
    term = r"regexp_replace(btrim(brand_desc, ' \t\r\n'), r'\A[0-9]+ - ', '') AS term"
    return estate.read("receipt_lines").select("brand_desc").distinct().selectExpr(term)
