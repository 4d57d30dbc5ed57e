"""Score document quality with kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007). Each partition computes
partial sums of the normal equations, so training uses all labelled documents but only solves a
fixed-size system. Isotonic regression then calibrates the ridge scores into probabilities. It is
fitted on leave-one-out scores, which are out-of-sample estimates that need no holdout set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsieve.llm.columns import map_texts
from colsieve.llm.document_statistics import STATISTICS, compute_document_statistics
from colsieve.llm.ragged import from_lists, to_lists
from colsieve.sources.shared import materialize

ACCEPTANCE_THRESHOLD = 0.3

_EXAMPLES_PER_TASK = 50_000
_CALIBRATION_BINS = 500
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel on standardized statistics."""

    mean: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.mean) @ self.frequencies + self.phases
        return math.sqrt(2 / len(self.phases)) * np.cos(angles)


@dataclass(frozen=True)
class QualityModel:
    """Predict the probability that a document has label 1 from its text alone.

    Texts are never truncated. A null text, or one without words, scores 0. Scoring is deterministic
    and per row, so duplicate rows and nulls in other columns do not affect the result, and empty
    input produces empty output.
    """

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, text: Column | str) -> Column:
        return map_texts(
            lambda texts: self._scores(compute_document_statistics(texts)),
            "double",
            text,
        )

    def score_statistics(self, statistics: Column | str) -> Column:
        """Score a precomputed ``text_statistics`` column without reading the text again."""

        @F.arrow_udf("double")
        def quality(batch: pa.Array) -> pa.Array:
            return self._scores(_to_feature_matrix(batch))

        return quality(statistics)

    def filter(
        self, documents: DataFrame, min_score: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Return the documents whose ``text`` scores at least ``min_score``, with columns unchanged."""
        return documents.where(self.score("text") >= min_score)

    def _scores(self, statistics: np.ndarray) -> pa.Array:
        probabilities = np.interp(
            self.features(statistics) @ self.weights, self.knots, self.chances
        )
        return pa.array(np.where(statistics.any(axis=1), probabilities.round(6), 0.0))


def text_statistics(text: Column | str) -> Column:
    """Return the array of text statistics that the model uses as input features."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(STATISTICS)
        return to_lists(compute_document_statistics(texts).ravel(), offsets)

    return map_texts(compute_batch, "array<float>", text)


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Compute and materialize the ``doc_id`` and ``statistics`` of each document."""
    return materialize(
        documents.select("doc_id", text_statistics("text").alias("statistics"))
    )


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 256,
    bandwidths: Sequence[float] = (0.75, 1.5, 3.0),
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all rows of ``features_df`` whose ``doc_id`` has a ``label`` of 0 or 1.

    Generalized cross-validation selects one of the kernel ``bandwidths``, given in standard
    deviations per statistic. Texts without words are excluded from training. With only one class,
    every text with words scores that label; with no training examples it scores 0.5.
    """
    labels_df = labels.select("doc_id", "label")
    labelled_df = features_df.select("doc_id", "statistics").join(labels_df, "doc_id")
    valid_df = labelled_df.where("label IN (0, 1) AND array_max(statistics) > 0")
    train_df = materialize(valid_df.select("statistics", F.col("label").cast("double")))

    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    n_examples, prior, mean, stddev = train_df.select(
        F.count("*"),
        F.avg("label"),
        F.array(*(F.nvl(F.avg(column), F.lit(0)) for column in columns)),
        F.array(
            *(
                F.greatest(F.stddev_pop(column), F.lit(_MIN_STDDEV))
                for column in columns
            )
        ),
    ).first()
    rng = np.random.default_rng(seed)
    length_scales = math.sqrt(len(STATISTICS)) * np.array(stddev)
    frequencies = (
        rng.standard_normal((len(STATISTICS), n_features)) / length_scales[:, None]
    )
    phases = rng.uniform(0, math.tau, n_features)
    kernels = [
        FourierFeatures(np.array(mean), frequencies / bandwidth, phases)
        for bandwidth in bandwidths
    ]
    if not n_examples:
        return QualityModel(
            kernels[0], np.zeros(n_features), np.zeros(1), np.full(1, 0.5)
        )

    train_df = train_df.coalesce(math.ceil(n_examples / _EXAMPLES_PER_TASK))
    fits = [
        _solve_ridge(gram, n_examples, ridge)
        for gram in _build_normal_equations(train_df, kernels, prior)
    ]
    feature_map, (_, inverse, weights) = min(
        zip(kernels, fits), key=lambda pair: pair[1].error
    )

    @F.arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, label: pa.Array) -> pa.Array:
        features = feature_map(_to_feature_matrix(statistics))
        leverage = ((features @ inverse) * features).sum(axis=1)
        return pa.array(
            (features @ weights - leverage * (label.to_numpy() - prior))
            / (1 - leverage)
        )

    scored_df = train_df.select(
        score_leave_one_out("statistics", "label").alias("score"), "label"
    )
    return QualityModel(feature_map, weights, *_fit_isotonic(scored_df))


def _to_feature_matrix(lists: pa.Array) -> np.ndarray:
    return from_lists(lists)[0].reshape(-1, len(STATISTICS))


def _build_normal_equations(
    train_df: DataFrame, kernels: Sequence[FourierFeatures], prior: float
) -> np.ndarray:
    """Compute the Gram matrix [Z y]'[Z y] for each kernel, with labels centred on the prior.

    The matrix is symmetric, so each partition emits only its upper triangle.
    """
    size = len(kernels[0].phases) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrices = np.zeros((len(kernels), size, size))
        for batch in batches:
            statistics = _to_feature_matrix(batch["statistics"])
            targets = batch["label"].to_numpy() - prior
            for gram, feature_map in zip(gram_matrices, kernels):
                augmented = np.column_stack([feature_map(statistics), targets])
                gram += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(gram_matrices))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram_matrices.flat[flat_indices]}
        )

    partial_sums = train_df.mapInArrow(aggregate_partition, "cell long, product double")
    flat_indices, totals = partial_sums.groupBy("cell").sum("product").toArrow().columns
    upper = np.zeros((len(kernels), size, size))
    upper.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return upper + np.triu(upper, 1).swapaxes(1, 2)


class _RidgeFit(NamedTuple):
    error: float
    inverse: np.ndarray
    weights: np.ndarray


def _solve_ridge(gram: np.ndarray, n_examples: int, ridge: float) -> _RidgeFit:
    """Solve the ridge regression and compute its generalized cross-validation error."""
    # Avoid ``inv`` and ``solve``: OpenBLAS's threaded LU can hang in a process that has forked a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ gram[:-1, -1]
    residual_coefs = np.append(-weights, 1)
    effective_dof = (eigenvalues / (eigenvalues + ridge)).sum()
    return _RidgeFit(
        residual_coefs @ gram @ residual_coefs / (n_examples - effective_dof) ** 2,
        inverse,
        weights,
    )


def _fit_isotonic(scored_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators on narrow score bins; return each pool's mean score and probability."""
    bin_id = F.expr(f"width_bucket(score, -1, 1, {_CALIBRATION_BINS})")
    bins_df = scored_df.groupBy(bin_id).agg(
        F.count("*"), F.sum("score"), F.sum("label")
    )
    pools: list[np.ndarray] = []
    for _, *totals in sorted(bins_df.collect()):
        pool = np.array(totals)
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / counts, label_sums / counts
