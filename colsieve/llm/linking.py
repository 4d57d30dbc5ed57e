"""Assign every row to a near-duplicate group, given the links between distinct items.

Both near-duplicate operators work on *equivalence classes*: rows with the same content ``digest``
are collapsed into one ``node`` (their minimum id), with their row count in ``copies``. Classes are
compared in tiles of bounded size. Each tile emits one row per class rather than one per link, so
a large group of near duplicates is never expanded into a table of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsieve.operators.graph import connected_components
from colsieve.operators.joins import join_skewed
from colsieve.sources.shared import materialize

TILE_SUMMARY_SCHEMA = "digest binary, node bigint, root bigint, partners bigint"


def deduplicate_by_digest(df: DataFrame, *content_columns: str) -> DataFrame:
    """Return one equivalence class per non-null ``digest``, with its shared ``content_columns``."""
    return (
        df.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(column).alias(column) for column in content_columns),
        )
    )


def summarize_tile(
    tile: pa.Table, links: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Return the spanning forest ``root`` and linked row count for each linked class in a tile.

    ``links`` yields batches of left and right endpoints, as row indices into the tile.
    """
    tile = tile.select(["digest", "node", "copies"])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    sort_order = np.argsort(nodes)
    ranks = np.argsort(sort_order)
    roots = np.arange(len(nodes))
    neighbor_counts = np.zeros(len(nodes), np.int64)
    for left, right in links:
        np.add.at(neighbor_counts, left, copies[right])
        np.add.at(neighbor_counts, right, copies[left])
        roots = _merged(roots, ranks[left], ranks[right])
    summary = tile.drop_columns("copies").append_column(
        "root", [nodes[sort_order[roots[ranks]]]]
    )
    return summary.append_column("partners", [neighbor_counts]).filter(
        neighbor_counts > 0
    )


def assign_groups(df: DataFrame, classes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to each row. Rows with a null digest are singletons."""
    summaries = materialize(summaries, release_shuffles=True)
    components = connected_components(summaries.selectExpr("node AS a", "root AS b"))
    neighbor_counts = summaries.groupBy("digest").agg(
        F.sum("partners").alias("partners")
    )
    # Materialize so both sides of the final join are plain shuffles, which Spark can split on skew.
    groups = materialize(
        classes.select("digest", "node", "copies")
        .join(neighbor_counts, "digest", "left")
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "coalesce(component, node) AS component_id",
            "copies - 1 + coalesce(partners, 0) AS n_links",
        )
    )
    digest_counts = classes.selectExpr("digest", "copies AS count")
    grouped = join_skewed(
        df.where("digest IS NOT NULL"), groups, ["digest"], counts=digest_counts
    )
    singletons = df.where("digest IS NULL").selectExpr(
        "*", "id AS component_id", "0L AS n_links"
    )
    return grouped.unionByName(singletons).drop("digest")


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge linked components by union-find with path compression, keeping the smaller root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
