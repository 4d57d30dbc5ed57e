"""Bounded-error estimates from samples and sketches, for when exact results are too expensive."""

from __future__ import annotations

from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colsieve.detectors.patterns import PatternDetector
from colsieve.estate import DataEstate
from colsieve.failures import FailureReportingDetector, quarantine_failures
from colsieve.functions.text import ascii_lower, context_text
from colsieve.keys import COLUMN_KEY, FINDING_KEY
from colsieve.models.tagger import NameModel
from colsieve.operators.joins import MaterializedLookup, salt
from colsieve.operators.ranking import top_n_per_group
from colsieve.operators.report import build_findings_report, tally
from colsieve.operators.reshape import LONG_FORMAT_COLUMNS, union_all, unnest
from colsieve.operators.sampling import (
    DEFAULT_SAMPLE_SIZE,
    sample_keys_by_hash,
    random_sample_per_group,
)
from colsieve.sources.shared import materialize

_DOUBLINGS_PER_DRAW = 6


def approx_distinct_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct identifier count per schema and catalog, with about 1% error.

    Only HyperLogLog sketches are shuffled, never raw identifiers. A catalog's sketch is the union
    of its schemas' sketches.
    """
    estate = DataEstate(spark, data_dir)
    hits = estate.patterns().extract(estate.cell_values(), F.col("string_value"))
    schema_sketches = hits.groupBy("table_catalog", "table_schema", "entity_type").agg(
        F.count("*").alias("hits"),
        F.hll_sketch_agg(ascii_lower("hit_text"), 14).alias("sketch"),
    )
    levels_expr = "stack(2, 'schema', table_schema, 'catalog', NULL) AS (rollup_level, table_schema)"
    return (
        schema_sketches.selectExpr("* EXCEPT (table_schema)", levels_expr)
        .groupBy("rollup_level", "table_catalog", "table_schema", "entity_type")
        .agg(
            F.expr("sum(hits) AS hit_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
        )
    )


def approx_confidence_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    model: NameModel | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate name model confidence quantiles per schema and label, within 0.1% rank error."""
    estate = DataEstate(spark, data_dir)
    tagged = estate.names(model).model.tag(estate.cell_values(), F.col("string_value"))
    quantiles_expr = "percentile_approx(confidence, array(0.1, 0.5, 0.9), 1000)"
    schema_key = ["table_catalog", "table_schema"]
    grouped_spans = unnest(tagged, "spans", keep_failed=True).groupBy(
        *schema_key, "ner_label", "error"
    )
    stats = grouped_spans.agg(
        F.expr("count(*) AS span_count"), F.expr(f"{quantiles_expr} AS q")
    )
    stats = quarantine_failures(stats, schema_key, output_dir, weight="span_count")
    return stats.selectExpr("* EXCEPT (q)", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90")


def approx_frequent_hits(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find texts that make up at least ``share`` of a type's hits, as allow list candidates.

    The fixed-size frequent-items sketch has an error below ``share / 5``, so no qualifying text is
    missed and none below ``share / 2`` is returned. Entity type is a low-cardinality key, so the
    sketches are merged in a salted two-stage aggregation to avoid a single-task bottleneck.
    """
    estate = DataEstate(spark, data_dir)
    hits = estate.patterns().extract(estate.cell_values(), F.col("string_value"))
    sketch_size = int(20 / share)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {int(2 / share)})"
    return (
        hits.withColumn("part", salt())
        .groupBy("entity_type", "part")
        .agg(
            F.expr("count(*) AS hits"),
            F.expr(f"approx_top_k_accumulate(hit_text, {sketch_size}) AS sketch"),
        )
        .groupBy("entity_type")
        .agg(F.expr("sum(hits) AS type_hits"), F.expr(f"{top_k_expr} AS frequent"))
        .selectExpr(
            "entity_type", "type_hits", "inline(frequent) AS (hit_text, count_estimate)"
        )
        .where(f"count_estimate >= {0.75 * share} * type_hits")
        .select("entity_type", "hit_text", "type_hits", "count_estimate")
    )


def approx_scan_scores(
    spark: SparkSession, data_dir: str, *, values_per_column: int = 1_000, seed: int = 0
) -> DataFrame:
    """Estimate the full report by scanning only a random sample of each column.

    With 1,000 values, the score error exceeds 0.09 for fewer than one finding in a million.
    """
    estate = DataEstate(spark, data_dir)
    values = (
        estate.read("cell_values")
        .select(*LONG_FORMAT_COLUMNS)
        .where("string_value IS NOT NULL")
    )
    sample = random_sample_per_group(values, COLUMN_KEY, values_per_column, seed)
    group_keys = [*COLUMN_KEY, "population"]
    scanned = FailureReportingDetector(estate.patterns()).detect(sample, context_text())
    return build_findings_report(tally(scanned, group_keys), group_keys).selectExpr(
        *FINDING_KEY,
        "population AS total_values",
        "scanned_values AS sampled_values",
        "score AS score_estimate",
    )


def progressive_sample_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    first_size: int = DEFAULT_SAMPLE_SIZE,
    settles_within_one_in: int = 200,
) -> DataFrame:
    """Double each column's sample size until its detection rate converges.

    Drawing a sample reads the table, which costs more than scanning the sample, so each draw covers
    several doublings. Most columns converge after the first doubling. Only the remaining columns
    have the rest of the sample scanned and are included in the next draw.
    """
    estate = DataEstate(spark, data_dir)
    detector = estate.patterns()
    values = estate.read("cell_values").where("string_value IS NOT NULL")
    pending_values = values = values.select("cell_id", *LONG_FORMAT_COLUMNS)
    results, sampled_doublings = [], 0
    for doublings in chain([1], count(_DOUBLINGS_PER_DRAW, _DOUBLINGS_PER_DRAW)):
        if doublings > sampled_doublings:
            sampled_doublings += _DOUBLINGS_PER_DRAW
            value_expr = "any_value(string_value) AS string_value"
            sample_size = (first_size << sampled_doublings) + 1
            sample = sample_keys_by_hash(
                pending_values, COLUMN_KEY, "cell_id", sample_size, value_expr
            )
        steps = _compute_doubling_steps(sample, detector, first_size, doublings)
        outcomes = materialize(_get_first_converged_step(steps, settles_within_one_in))
        results.append(outcomes.where("stops").drop("stops"))
        unconverged = MaterializedLookup(
            outcomes.where("NOT stops").select(*COLUMN_KEY), COLUMN_KEY
        )
        if not unconverged.row_count:
            return union_all(results)
        pending_values = unconverged.attach(values, "semi")
        sample = unconverged.attach(sample, "semi")


def _compute_doubling_steps(
    sample: DataFrame, detector: PatternDetector, first_size: int, doublings: int
) -> DataFrame:
    """Return per-column running counts for the first sample and each doubling that adds values."""
    sizes = [first_size << doubling for doubling in range(doublings + 1)]
    # Keep one extra value to detect whether the largest sample exhausts the column.
    sample = sample.where(f"sample_rank <= {sizes[-1] + 1}")
    step_number = F.expr(
        " + ".join(["1", *(f"int(sample_rank > {size})" for size in sizes)])
    )
    step_window = Window.partitionBy(*COLUMN_KEY).orderBy("rounds")
    return (
        detector.flag(sample, context_text())
        .groupBy(*COLUMN_KEY, step_number.alias("rounds"))
        .agg(
            F.expr("count(*) AS added"), F.expr("sum(int(detected)) AS added_detected")
        )
        .select(
            *COLUMN_KEY,
            "rounds",
            F.sum("added").over(step_window).alias("values_used"),
            F.sum("added_detected").over(step_window).alias("detected_values"),
            F.isnull(F.lead("rounds").over(step_window)).alias("exhausted"),
        )
        .where(f"rounds <= {len(sizes)}")
    )


def _get_first_converged_step(steps: DataFrame, inverse_tolerance: int) -> DataFrame:
    """Return each column's first step that converges or exhausts it, with ``stops`` set to true.

    A column with no such step returns its first step, with ``stops`` set to false. Detection rates
    are compared as exact fractions.
    """
    step_window = Window.partitionBy(*COLUMN_KEY).orderBy("rounds")
    lag_columns = {"used": F.lag("values_used"), "found": F.lag("detected_values")}
    delta_expr = "abs(detected_values * used - found * values_used)"
    should_stop = F.expr(
        f"exhausted OR ({inverse_tolerance} * {delta_expr} <= values_used * used) IS TRUE"
    )
    lagged = steps.withColumns(
        {name: lag.over(step_window) for name, lag in lag_columns.items()}
    )
    order_by = [F.desc("stops"), "rounds"]
    first_steps = top_n_per_group(
        lagged.withColumn("stops", should_stop), COLUMN_KEY, order_by, 1, "place"
    )
    return first_steps.drop("place", *lag_columns)
