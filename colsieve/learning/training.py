"""Shared training helpers: holdout split, deterministic ordering and model persistence."""

from __future__ import annotations

import logging

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame

from colsieve.sources.shared import materialize
from colsieve.sources.stored import ModelStore, SnapshotTable

_log = logging.getLogger(__name__)


def held_out(key: str) -> str:
    """Return a SQL predicate that selects the 20% of rows held out for evaluation."""
    return f"({key} % 5 = 0)"


def order_deterministically(examples: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort the examples by ``keys`` so that training is reproducible."""
    return examples.repartition(*keys).sortWithinPartitions(*keys)


def fit[M: Model](estimator: Estimator[M], examples: DataFrame) -> M:
    """Materialize the examples before fitting, since Spark ML reads its input three times."""
    return estimator.fit(materialize(examples))


def save_model(model: MLWritable, metrics: DataFrame, job_dir: str) -> None:
    """Save the model to ``job_dir/model`` and its evaluation metrics to ``job_dir/quality``."""
    spark = metrics.sparkSession
    ModelStore(spark, f"{job_dir}/model").save(model)
    saved_metrics = SnapshotTable(spark, f"{job_dir}/quality").replace(metrics)
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "held-out quality of the model in %s: %s",
            job_dir,
            saved_metrics.first().asDict(),
        )
