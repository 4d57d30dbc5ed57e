"""Test collision-counting embedding deduplication against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from colsieve.limits import BROADCAST_BYTES, ROWS_PER_KEY
from colsieve.llm import embedding_dedup
from colsieve.llm.embedding_dedup import CollisionPlan, group_near_duplicate_vectors
from tests.helpers import assert_rows_equal, settings
from tests.llm.brute_force import groups

SCHEMA = "vec_id long, embedding array<double>, label int"


def random_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, return a random one with exactly the given cosine similarity."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * unit(orthogonal)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("cell_size", [2048, 12])
def test_groups_match_brute_force(spark, cell_size):
    rng = np.random.default_rng(0)
    centers = unit(rng.standard_normal((150, 24)))[
        [*range(150), *[0] * 100, *[1, 2, 3] * 10]
    ]
    vectors = np.vstack(
        [
            centers,
            random_vectors_at_cosine(rng, centers, 0.989),
            random_vectors_at_cosine(rng, centers, 0.975),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.2).astype(int).tolist()
    cosines = vectors @ vectors.T
    expected = groups(
        ids, lambda a, b: labels[a] == labels[b] and cosines[a, b] >= 0.98
    )

    scaled = (vectors * rng.choice([1, 1, 7], (len(vectors), 1))).tolist()
    df = spark.createDataFrame(zip(ids, scaled, labels), SCHEMA)
    result_df = group_near_duplicate_vectors(
        df.selectExpr("*", "1 AS id", "2 AS cell"), cell_size=cell_size
    )
    assert_rows_equal(
        result_df,
        [(i, n_links, root, i == root) for i, (root, n_links) in zip(ids, expected)],
    )


def test_adjacent_dense_clusters_match_brute_force_without_broadcast(spark):
    rng = np.random.default_rng(2)
    first_center = unit(rng.standard_normal((1, 4)))
    centers = np.vstack(
        [first_center, random_vectors_at_cosine(rng, first_center, 0.97)]
    ).repeat(60, axis=0)
    neighbors = [
        random_vectors_at_cosine(rng, centers, cosine)
        for cosine in (0.9999, 0.996, 0.9945, 0.985)
    ]
    vectors = np.vstack([*neighbors, neighbors[0][::7]])
    cosines = vectors @ vectors.T
    expected = groups(range(len(vectors)), lambda a, b: cosines[a, b] >= 0.98)

    scaled = (vectors * rng.choice([1, 1, 1e300, 1e-300], (len(vectors), 1))).tolist()
    df = spark.createDataFrame(
        [(n, vector, 0) for n, vector in enumerate(scaled)], SCHEMA
    )
    with settings(spark, {BROADCAST_BYTES.setting: "-1", ROWS_PER_KEY.setting: "50"}):
        result_df = group_near_duplicate_vectors(df, cell_size=20)
    assert_rows_equal(
        result_df,
        [(n, n_links, root, n == root) for n, (root, n_links) in enumerate(expected)],
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    rng, size = np.random.default_rng(3), 20_000
    center = unit(rng.standard_normal((1, 16)))
    vectors = random_vectors_at_cosine(rng, center.repeat(size, axis=0), 0.999).tolist()
    rows_compared = spark.sparkContext.accumulator(0)
    original_summarize = embedding_dedup.summarize_tile

    def summarize_spy(tile, links):
        rows_compared.add(len(tile) * (tile["low_slice"][0] != tile["high_slice"][0]))
        return original_summarize(tile, links)

    monkeypatch.setattr(embedding_dedup, "summarize_tile", summarize_spy)
    df = spark.createDataFrame(
        [(n, vector, 0) for n, vector in enumerate(vectors)], SCHEMA
    )
    result_df = (
        group_near_duplicate_vectors(df).groupBy("component_id", "n_links").count()
    )
    assert_rows_equal(result_df, [(0, size - 1, size)])
    assert rows_compared.value == 0


def test_pairs_just_above_threshold_meet_target_recall(spark):
    rng = np.random.default_rng(1)
    originals = unit(rng.standard_normal((3_000, 32)))
    vectors = np.vstack(
        [originals, random_vectors_at_cosine(rng, originals, 0.9801)]
    ).tolist()
    df = spark.createDataFrame(
        [(n, vector, 0) for n, vector in enumerate(vectors)], SCHEMA
    )
    result_df = group_near_duplicate_vectors(
        df, CollisionPlan(recall=0.95), cell_size=300
    )
    assert 0.95 * 3_000 <= result_df.where("NOT kept").count() < 3_000


def test_invalid_and_unmatched_vectors_form_singleton_groups(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    singletons = [
        *((n, vector, 1) for n, vector in enumerate(invalid * 2, 100)),
        *((n, [1.0, 0.0], None) for n in (200, 201)),
        (202, [1.0, 0.0, 0.0], 1),
        (203, [-1.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    linked = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (6, [1e300, 1e298], 1),
        (7, [1e-310, 0.0], 1),
    ]
    expected = [
        *((i, 0, i, True) for i, _, _ in singletons),
        *((i, 3, 5, i == 5) for i, _, _ in linked),
    ]
    assert_rows_equal(
        group_near_duplicate_vectors(
            spark.createDataFrame(singletons + linked, SCHEMA)
        ),
        expected,
    )


def test_empty_table_has_no_groups(spark):
    assert (
        group_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_higher_recall_lowers_collision_threshold_and_widens_overlap():
    low_recall = CollisionPlan(recall=0.9)
    high_recall = CollisionPlan(recall=0.9999)
    assert (
        0
        < high_recall.least_collisions
        < low_recall.least_collisions
        < low_recall.projections
    )
    assert low_recall.overlap(4) < high_recall.overlap(4) < high_recall.overlap(30)
    with pytest.raises(ValueError):
        CollisionPlan(recall=1)
