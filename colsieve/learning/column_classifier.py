"""Train a column classifier on labels assigned by data stewards."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colsieve.detectors.patterns import PatternDetector
from colsieve.estate import DataEstate
from colsieve.functions.text import ascii_lower, outline
from colsieve.keys import COLUMN_KEY
from colsieve.learning.training import (
    fit,
    held_out,
    order_deterministically,
    save_model,
)
from colsieve.limits import MAX_LABELS
from colsieve.sources.settings import read_settings
from colsieve.sources.shared import get_job_dir, materialize

_FEATURE_BUCKETS = 1 << 16
_FRACTION_THRESHOLDS = (0.1, 0.25, 0.5, 0.75)


def learned_column_classifier(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict a label for every non-empty column and evaluate on held-out labelled columns.

    ``data_split`` is 'train', 'test' or 'unlabeled'. The model and its accuracy are saved under
    ``model`` and ``quality``.
    """
    estate = DataEstate(spark, data_dir)
    split_sql = f"""CASE WHEN steward_label IS NULL THEN 'unlabeled'
        WHEN {held_out("column_id")} THEN 'test' ELSE 'train' END"""
    features_df = materialize(
        extract_column_features(estate.cell_values(), estate.patterns())
        .join(estate.read("catalog_columns"), list(COLUMN_KEY))
        .selectExpr(
            "column_id", f"{split_sql} AS data_split", "steward_label", "traits"
        )
    )
    model = train_classifier(features_df.where("data_split = 'train'"))
    if model is None:
        null_predictions = [
            "string(NULL) AS predicted_label",
            "double(NULL) AS confidence",
        ]
        return features_df.selectExpr("column_id", "data_split", *null_predictions)
    predictions = classify(model, features_df)
    metrics = predictions.where("data_split = 'test'").selectExpr(
        "count(*) AS held_out_columns",
        "avg(int(predicted_label = steward_label)) AS accuracy",
    )
    save_model(model, metrics, get_job_dir(spark, "column-classifier", output_dir))
    return predictions.select(
        "column_id", "data_split", "predicted_label", "confidence"
    )


def extract_column_features(values: DataFrame, detector: PatternDetector) -> DataFrame:
    """Hash each column's name tokens and frequent value features into ``traits``.

    A value's features are its outline, length, suffix and matching recognizers. They are hashed
    into a fixed number of buckets, which bounds the number of rows per column.
    """
    scanned = detector.attribute(values, F.col("string_value"))
    value_features = (
        "hash('outline', outline)",
        "hash('length', int(4 * log2(length(string_value) + 1)))",
        "hash('ending', right(rtrim(string_value), 2))",
    )
    total_bucket = _FEATURE_BUCKETS
    features_sql = f"""concat(
        array({total_bucket}, {", ".join(f"pmod({feature}, {_FEATURE_BUCKETS})" for feature in value_features)}),
        transform(fired, hit -> pmod(hash(hit.recognizer_name), {_FEATURE_BUCKETS})))"""
    counts = (
        scanned.withColumn("outline", outline(F.trim("string_value")))
        .selectExpr(*COLUMN_KEY, f"explode({features_sql}) AS trait")
        .groupBy(*COLUMN_KEY, "trait")
        .count()
    )
    name_tokens = F.regexp_extract_all(ascii_lower("column_name"), F.lit("[a-z]+"), 0)
    return (
        counts.withColumn("total", F.max("count").over(Window.partitionBy(*COLUMN_KEY)))
        .withColumn("level", F.explode(F.lit(list(_FRACTION_THRESHOLDS))))
        .where(f"trait != {total_bucket} AND count >= level * total")
        .groupBy(*COLUMN_KEY)
        .agg(F.expr("collect_list(hash(trait, level)) AS traits"))
        .withColumn(
            "traits", F.concat("traits", F.transform(name_tokens, lambda w: F.hash(w)))
        )
    )


def train_classifier(train_df: DataFrame) -> PipelineModel | None:
    """Fit a ``steward_label`` classifier on column features, or return ``None`` without labels."""
    label_rows = read_settings(train_df.select("steward_label").distinct(), MAX_LABELS)
    labels = sorted(row.steward_label for row in label_rows)
    if not labels:
        return None
    label_index = F.array_position(F.lit(labels), F.col("steward_label")) - 1
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=1 << 12, binary=True
        ),
        LogisticRegression(
            family="multinomial", maxIter=15, regParam=0.01, standardization=False
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_label", labels=labels
        ),
    ]
    examples = order_deterministically(
        train_df.withColumn("label", label_index), "column_id"
    )
    return fit(Pipeline(stages=stages), examples)


def classify(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``predicted_label`` and its ``confidence`` to each row of column features."""
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return model.transform(features_df).select(
        *features_df.columns, "predicted_label", confidence
    )
