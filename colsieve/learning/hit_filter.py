"""Train a filter for false-positive pattern hits, such as parcel and version numbers."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.detectors.patterns import PatternDetector
from colsieve.estate import DataEstate
from colsieve.functions.text import ascii_lower, shape
from colsieve.learning.training import (
    fit,
    held_out,
    order_deterministically,
    save_model,
)
from colsieve.operators.intervals import match_spans
from colsieve.sources.shared import get_job_dir, materialize

_PRECEDING_WORD_COUNT = 3
_AUC_BINS = 1_000


def learned_hit_filter(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each pattern hit in the labelled texts is a true positive.

    ``is_marked`` is the annotator's label, or null for unreviewed texts. The model and its ROC AUC
    on held-out texts are saved under ``model`` and ``quality``.
    """
    estate = DataEstate(spark, data_dir)
    texts = estate.read_for_scan("labeled_texts")
    hits = extract_hit_features(
        texts.selectExpr("text_id", "body", "spans IS NOT NULL AS checked"),
        estate.patterns(),
    )
    span_matches = match_spans(hits, estate.marks(), ["text_id", "entity_type"])
    hits = materialize(
        span_matches.where("NOT is_mark").selectExpr(
            "text_id",
            "recognizer_name",
            "start_pos",
            "IF(checked, agrees, NULL) AS is_marked",
            "traits",
        )
    )
    model = train_filter(
        hits.where(f"is_marked IS NOT NULL AND NOT {held_out('text_id')}")
    )
    scored = score_hits(model, hits)
    metrics = _evaluate_auc(
        scored.where(f"is_marked IS NOT NULL AND {held_out('text_id')}")
    )
    save_model(model, metrics, get_job_dir(spark, "hit-filter", output_dir))
    return scored


def extract_hit_features(texts: DataFrame, detector: PatternDetector) -> DataFrame:
    """Return the hits in each ``body``, with hashed text and context features in ``traits``."""
    hits = detector.locate(texts, F.col("body"), ["text_id"]).join(texts, "text_id")
    reversed_prefix = F.expr("reverse(left(body, start_pos))")
    reversed_context = F.regexp_extract(
        reversed_prefix, f"(?:[^A-Za-z]*+[A-Za-z]++){{0,{_PRECEDING_WORD_COUNT}}}", 0
    )
    preceding_words = F.regexp_extract_all(
        ascii_lower(F.reverse(reversed_context)), F.lit("[a-z]+"), 0
    )
    next_word = F.regexp_extract(F.expr("substr(body, end_pos + 1)"), "[A-Za-z]+", 0)
    hits_with_context = hits.withColumns(
        {
            "before": F.reverse(preceding_words),
            "after": ascii_lower(next_word),
            "shape": shape("hit_text"),
        }
    )
    features = (
        "recognizer_name",
        "hit_text",
        "shape",
        *(f"left(hit_text, {length})" for length in (1, 2, 4, 7, 12)),
        "right(hit_text, 4)",
        "regexp_extract(hit_text, '(?:@|//)([^/]*)', 1)",
        *(f"get(before, {distance})" for distance in range(_PRECEDING_WORD_COUNT)),
        "after",
    )
    hashes_sql = ", ".join(
        f"hash(entity_type, {i}, {feature})" for i, feature in enumerate(features)
    )
    return hits_with_context.selectExpr(
        "* EXCEPT (body, hit_text, before, after, shape)",
        f"array({hashes_sql}) AS traits",
    )


def train_filter(hits: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``is_marked`` from hit features."""
    # Add one featureless example per class so that the fit is well defined for any input.
    priors = hits.sparkSession.range(2, numPartitions=1).selectExpr(
        "CAST(array() AS array<int>) AS traits", "int(id) AS label"
    )
    examples = hits.selectExpr("traits", "int(is_marked) AS label").unionByName(priors)
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=1 << 15, binary=True
        ),
        LogisticRegression(maxIter=15, regParam=1e-3, standardization=False),
    ]
    return fit(
        Pipeline(stages=stages), order_deterministically(examples, "traits", "label")
    )


def score_hits(model: PipelineModel, hits: DataFrame) -> DataFrame:
    """Replace each hit's ``traits`` with its ``probability`` of being a true positive."""
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(hits).select(*hits.drop("traits").columns, probability)


def _evaluate_auc(scored: DataFrame) -> DataFrame:
    """Approximate the ROC AUC from a fixed-size histogram of predicted probabilities."""
    histogram = scored.groupBy(F.expr(f"int(probability * {_AUC_BINS}) AS step")).agg(
        F.expr("double(count_if(is_marked)) AS marked"),
        F.expr("double(count_if(NOT is_marked)) AS unmarked"),
    )
    u_statistic_sql = """aggregate(
        sort_array(collect_list(struct(step, marked, unmarked))), struct(0D AS wins, 0D AS below),
        (sums, s) -> struct(
            sums.wins + s.marked * (sums.below + s.unmarked / 2) AS wins,
            sums.below + s.unmarked AS below)).wins"""
    return histogram.selectExpr(
        "bigint(coalesce(sum(marked + unmarked), 0)) AS held_out_hits",
        f"try_divide({u_statistic_sql}, sum(marked) * sum(unmarked)) AS area_under_roc",
    )
