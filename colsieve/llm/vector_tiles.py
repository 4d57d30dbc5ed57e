"""Split oversized vector cells into bounded tiles, skipping most near-duplicate comparisons.

An oversized cell is hash-partitioned into slices, and each pair of slices forms a tile. By the
triangle inequality for angles, vectors within half the threshold angle of a centroid are all
similar to each other. They form a *clique*, whose links are counted without pairwise comparison
and whose slices need not be paired. The bound holds for any centroid, so a poor centroid adds work
but never produces a false link.
"""

from __future__ import annotations

import math
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colsieve.llm.columns import let
from colsieve.llm.linking import TILE_SUMMARY_SCHEMA
from colsieve.llm.ragged import from_lists
from colsieve.operators.joins import MaterializedLookup
from colsieve.sources.settings import create_settings_table

SPACE_KEY = ("label", "dimension")
CELL_KEY = (*SPACE_KEY, "cell")
NO_CLIQUE = 0

_SAMPLES_PER_CELL = 64
_MIN_CLUSTER_SAMPLES = 4
_ROUNDING_MARGIN = 1e-9


def tile_cells(
    assignments: DataFrame, threshold: float, slice_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the tile members and a summary of intra-clique links in the tile summary format.

    ``assignments`` has one row per distinct vector and cell. The members have one row per vector
    and tile, with the tile key (``low_slice``, ``high_slice``) and the vector's ``slice`` and
    ``clique``.
    """
    cell_sizes = assignments.groupBy(*CELL_KEY).agg(F.expr("count(*) AS crowd"))
    oversized_cells = MaterializedLookup(
        cell_sizes.where(f"crowd > {slice_size}"), CELL_KEY
    )
    if not oversized_cells.row_count:
        single_tile_cols = dict.fromkeys(("slice", "low_slice", "high_slice"), F.lit(0))
        members = assignments.withColumns(
            single_tile_cols | {"clique": F.lit(NO_CLIQUE)}
        )
        return members, create_settings_table(
            assignments.sparkSession, [], TILE_SUMMARY_SCHEMA
        )

    clique_members = MaterializedLookup(
        _find_clique_members(oversized_cells.attach(assignments), threshold),
        ["digest", "node", "copies"],
    )
    clique_totals = clique_members.frame.groupBy("clique").agg(
        F.expr("min(node) AS root"), F.expr("sum(copies) AS rows")
    )
    summaries = MaterializedLookup(clique_totals, ["clique"]).attach(
        clique_members.frame
    )
    with_cliques = clique_members.attach(assignments, "left").fillna(
        {"clique": NO_CLIQUE}
    )
    return (
        _replicate_to_tiles(with_cliques, slice_size),
        summaries.selectExpr("digest", "node", "root", "rows - copies AS partners"),
    )


def normalize_rows(embeddings: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of the same dimension, rescaling first to avoid overflow."""
    matrix = from_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_clique_members(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the vectors near a centroid, each with its ``clique``.

    Centroids are estimated from a small sample of each cell. Cells overlap, so a cluster can have
    a centroid in several of them. Vectors prefer the centroid of the largest cell, which keeps
    nearly all of a cluster in one clique.
    """

    @F.arrow_udf("array<array<double>>")
    def compute_centroids(cells: pa.Array) -> pa.Array:
        cell_centroids = [
            _find_centroids(normalize_rows(samples.values), threshold)
            for samples in cells
        ]
        return pa.array(cell_centroids, pa.list_(pa.list_(pa.float64())))

    sampled = vectors.where(f"pmod(xxhash64(digest), crowd) < {_SAMPLES_PER_CELL}")
    cell_samples = sampled.groupBy(*CELL_KEY).agg(
        F.expr("sort_array(collect_list(embedding)) AS voters")
    )
    centroids = cell_samples.select(
        *CELL_KEY, F.posexplode(compute_centroids("voters")).alias("number", "centre")
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    candidate = F.struct("crowd", F.xxhash64(*CELL_KEY, "number").alias("clique"))
    return (
        MaterializedLookup(centroids, CELL_KEY)
        .attach(vectors)
        .where(
            _cosine_similarity(F.col("embedding"), F.col("centre")) >= half_angle_cosine
        )
        .groupBy("digest", "node", "copies")
        .agg(F.max(candidate).clique.alias("clique"))
    )


def _find_centroids(samples: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Greedily cluster the samples and return the unit centroids, largest cluster first."""
    is_similar = samples @ samples.T >= threshold
    centroids = []
    while (neighbour_counts := is_similar.sum(axis=1)).max() >= _MIN_CLUSTER_SAMPLES:
        cluster = np.flatnonzero(is_similar[neighbour_counts.argmax()])
        total = samples[cluster].sum(axis=0)
        centroids.append(total / np.linalg.norm(total))
        is_similar[cluster] = is_similar[:, cluster] = False
    return centroids


def _cosine_similarity(vector: Column, unit_vector: Column) -> Column:
    def dot(left: Column, right: Column) -> Column:
        return F.aggregate(
            F.zip_with(left, right, operator.mul), F.lit(0.0), operator.add
        )

    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")
    scaled = let(max_abs, lambda divisor: F.transform(vector, lambda x: x / divisor))
    return let(scaled, lambda v: dot(v, unit_vector) / F.sqrt(dot(v, v)))


def _compute_slice_ranges(members: DataFrame, slice_size: int) -> DataFrame:
    """Return the cells with multiple ``slices`` and each group's range (``first``, ``size``).

    A clique larger than one slice gets its own group (``party``); the remaining members of the
    cell share a single group.
    """
    group_key = F.expr(f"IF(count > {slice_size}, clique, {NO_CLIQUE}) AS party")
    counts = members.groupBy(*CELL_KEY, "clique").count()
    groups = counts.groupBy(*CELL_KEY, group_key).agg(
        F.expr(f"ceil(sum(count) / {slice_size}) AS size")
    )
    range_end = F.sum("size").over(Window.partitionBy(*CELL_KEY).orderBy("party"))
    return (
        groups.withColumn("first", range_end - F.col("size"))
        .groupBy(*CELL_KEY)
        .agg(
            F.expr("sum(size) AS slices"),
            F.expr(
                "map_from_entries(collect_list(struct(party, struct(first, size)))) AS ranges"
            ),
        )
        .where("slices > 1")
    )


def _replicate_to_tiles(members: DataFrame, slice_size: int) -> DataFrame:
    """Replicate each cell member once for every slice it must be compared with."""
    with_ranges = MaterializedLookup(
        _compute_slice_ranges(members, slice_size), CELL_KEY
    ).attach(members, "left")
    clique_range = F.expr(f"try_element_at(ranges, nullif(clique, {NO_CLIQUE}))")
    shared_range = F.expr(f"try_element_at(ranges, {NO_CLIQUE}L)")
    slice_range = F.coalesce(
        clique_range, shared_range, F.expr("struct(0L AS first, 1L AS size)")
    )
    sliced = with_ranges.fillna({"slices": 1}).withColumns(
        {
            "slice": slice_range.first + F.pmod(F.xxhash64("digest"), slice_range.size),
            "first": slice_range.first,
            "spared": F.coalesce(clique_range.size, F.lit(0)),
        }
    )
    replicated = sliced.where("slices > spared").selectExpr(
        "* EXCEPT (ranges)", "explode(sequence(0L, slices - spared - 1)) AS turn"
    )
    other_slice = "IF(turn < first, turn, turn + spared)"
    return replicated.selectExpr(
        *members.columns,
        "slice",
        f"least(slice, {other_slice}) AS low_slice",
        f"greatest(slice, {other_slice}) AS high_slice",
    )
