"""Train a named-entity tagger on in-house annotated texts, to replace a pretrained model."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colsieve.detectors.names import NameDetector
from colsieve.estate import CRM_TABLES, DataEstate
from colsieve.failures import quarantine_failures
from colsieve.keys import FINDING_KEY
from colsieve.learning.training import (
    fit,
    held_out,
    order_deterministically,
    save_model,
)
from colsieve.models.linear import (
    ENTITY_TYPES,
    FEATURE_COUNT,
    TAGS,
    FEATURE_TEMPLATES,
    LinearTagger,
    extract_word_features,
)
from colsieve.models.tagger import NameModel
from colsieve.operators.intervals import extract_labeled_spans
from colsieve.scan import scan_tables
from colsieve.sources.catalog import Catalog
from colsieve.sources.shared import get_job_dir
from colsieve.sources.stored import ModelStore

_SPAN_KEY = ["text_id", "start_pos", "end_pos", "entity_type"]


def learned_span_tagger(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate a tagger on an 80/20 split of the annotated texts, then tag every text.

    Returns the predicted person, location and organization spans. The model and its precision and
    recall are saved under ``model`` and ``quality``. Use ``load_detector`` to reload it for scans.
    """
    texts = DataEstate(spark, data_dir).read_for_scan("labeled_texts")
    annotated_texts = texts.where("spans IS NOT NULL")
    classifier = train_tagger(annotated_texts.where(f"NOT {held_out('text_id')}"))
    detector = build_detector(classifier)
    metrics = _evaluate_tagger(detector, annotated_texts.where(held_out("text_id")))
    job_dir = get_job_dir(spark, "tagger", output_dir)
    save_model(classifier, metrics, job_dir)
    spans = detector.extract(texts.drop("spans"), F.col("body")).select(
        *_SPAN_KEY, "score", "error"
    )
    return quarantine_failures(spans, ["text_id"], job_dir)


def learned_model_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: Catalog | None = None,
    tables: str = CRM_TABLES,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_learned_model_scan",
) -> DataFrame:
    """Train a tagger on all annotated texts, scan every row, and save the model and report."""
    estate = DataEstate(spark, data_dir, catalog)
    job_dir = get_job_dir(spark, "tagger", output_dir)
    classifier = train_tagger(
        estate.read_for_scan("labeled_texts").where("spans IS NOT NULL")
    )
    ModelStore(spark, f"{job_dir}/model").save(classifier)
    scan = scan_tables(
        estate.catalog, tables, build_detector(classifier), sample_size=None
    )
    report = scan.save(job_dir, table_name)
    return report.select(*FINDING_KEY, "scanned_values", "score", "max_score")


def train_tagger(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit the word classifier on texts with a ``body`` and annotated ``spans``.

    Words with identical features and label are aggregated into one weighted example. The model
    size is fixed regardless of the number of texts.
    """
    words = train_df.select("body", "spans").mapInArrow(
        _label_words, "traits array<int>, label int"
    )
    # Featureless examples keep every tag in the model. The extra one favours the 'outside' tag.
    priors = train_df.sparkSession.range(-1, len(TAGS), numPartitions=1).selectExpr(
        "CAST(array() AS array<int>) AS traits", "int(greatest(id, 0)) AS label"
    )
    counts = words.unionByName(priors).groupBy("traits", "label").count()
    schema = (
        StructType()
        .add("features", VectorUDT())
        .add("label", "integer")
        .add("count", "long")
    )
    examples = order_deterministically(counts, "traits", "label").mapInArrow(
        _to_sparse_vectors, schema
    )
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="count",
        maxIter=25,
        regParam=1e-5,
        standardization=False,
    )
    return fit(estimator, examples)


def build_detector(classifier: LogisticRegressionModel) -> NameDetector:
    """Wrap a trained word classifier in a detector that any scan can use."""
    weights = (
        classifier.coefficientMatrix.toArray(),
        classifier.interceptVector.toArray(),
    )
    model = NameModel("LinearTagger", partial(LinearTagger, *weights))
    return NameDetector(model, label_groups=[({name}, {name}) for name in ENTITY_TYPES])


def load_detector(spark: SparkSession, output_dir: str) -> NameDetector:
    """Load a detector from the latest model that a training job saved in ``output_dir``."""
    model_path = ModelStore(spark, f"{output_dir}/model").location
    return build_detector(LogisticRegressionModel.load(model_path))


def _label_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = extract_word_features(batch["body"].to_pylist())
        labels = np.zeros(len(words.features), np.int32)
        text_offsets = np.searchsorted(words.text_no, np.arange(batch.num_rows + 1))
        for low, high, spans in zip(
            text_offsets, text_offsets[1:], batch["spans"].to_pylist()
        ):
            for span in spans:
                if (
                    span
                    and None not in span.values()
                    and span["entity_type"] in ENTITY_TYPES
                ):
                    start = low + words.end[low:high].searchsorted(
                        span["start_pos"], "right"
                    )
                    stop = low + words.start[low:high].searchsorted(span["end_pos"])
                    labels[start:stop] = TAGS.index(f"I-{span['entity_type']}")
                    labels[start : min(start + 1, stop)] = TAGS.index(
                        f"B-{span['entity_type']}"
                    )
        offsets = np.arange(len(labels) + 1, dtype=np.int32) * len(FEATURE_TEMPLATES)
        features = pa.ListArray.from_arrays(offsets, words.features.ravel())
        yield pa.record_batch({"traits": features, "label": labels})


def _to_sparse_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert lists of ascending feature indices to binary Spark ML sparse vectors."""
    for batch in batches:
        indices = batch["traits"]
        fields = {
            "type": np.zeros(batch.num_rows, np.int8),
            "size": np.full(batch.num_rows, FEATURE_COUNT, np.int32),
            "indices": indices,
            "values": pa.ListArray.from_arrays(
                indices.offsets, np.ones(len(indices.values))
            ),
        }
        vectors = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        yield batch.set_column(0, "features", vectors)


def _evaluate_tagger(detector: NameDetector, test_df: DataFrame) -> DataFrame:
    """Compute precision and recall, requiring an exact match on span offsets and entity type."""
    predictions = detector.extract(test_df.drop("spans"), F.col("body")).selectExpr(
        *_SPAN_KEY, "1 AS found"
    )
    annotations = (
        extract_labeled_spans(test_df)
        .where(F.col("entity_type").isin(*ENTITY_TYPES))
        .distinct()
    )
    return predictions.join(
        annotations.selectExpr(*_SPAN_KEY, "1 AS marked"), _SPAN_KEY, "full"
    ).selectExpr(
        "count(marked) AS held_out_marks",
        "try_divide(count(found + marked), count(found)) AS precision_rate",
        "try_divide(count(found + marked), count(marked)) AS recall_rate",
    )
