"""Exact Jaccard similarity self-join of documents on their sets of word n-grams (shingles).

1. Shingles are sorted by ascending frequency, and documents with too few shared ones are pruned.
2. Documents with identical shingle sets are deduplicated into one distinct set.
3. Distinct sets are partitioned into cells of bounded size, co-locating near-duplicates where they
   fit. In a large cluster of near-duplicates, sets that a bound proves mutually similar form a
   clique and are not compared with each other.
4. Cells are joined on their prefix shingles. Each matching pair of cells forms a tile containing
   only the sets whose prefixes matched; each cell also forms a tile on its own.
5. Each tile applies the prefix, length, positional and suffix filters and verifies the remaining
   candidates. Two sets are compared in exactly one tile, so every pair is verified once.

Cell assignment only affects how the work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from colsieve.llm.columns import sanitize_text
from colsieve.llm.linking import (
    TILE_SUMMARY_SCHEMA,
    assign_groups,
    deduplicate_by_digest,
    summarize_tile,
)
from colsieve.llm.prefix_filter import JaccardBounds, PrefixIndex
from colsieve.llm.ragged import from_lists
from colsieve.llm.seating import CellPartitioner, mark_cliques
from colsieve.llm.shingle_ranking import rank_shingles
from colsieve.operators.joins import MaterializedLookup
from colsieve.sources.shared import materialize


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Reads ``doc_id`` and ``text`` and ignores other columns. A text's shingle set contains its
    distinct n-grams of ``shingle_size`` words, split on ASCII whitespace with A-Z lowercased. A
    shorter text yields its whole word sequence as one shingle. Shingles are compared by 56-bit hash.

    Texts are never truncated. A text that is null or has no words has an empty set and no links.
    Rows with a null id have no links either. Repeated rows are treated as exact duplicates. The
    threshold is inclusive. Empty input gives empty results.

    ``block_bytes`` sets how much text is shingled per batch, and near-duplicate clusters larger
    than ``cell_size`` are split across cells. Neither setting affects the results.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_size: int = 5,
        threshold: float = 0.75,
        *,
        block_bytes: int = 4 << 20,
        cell_size: int = 128,
    ):
        if shingle_size < 1:
            raise ValueError(f"a shingle needs at least one word: {shingle_size}")
        self._documents = documents
        self._bounds = JaccardBounds(threshold)
        texts = documents.select(
            F.col("doc_id").cast("long").alias("id"),
            sanitize_text("text").alias("text"),
        )
        ranked = rank_shingles(texts, shingle_size, self._bounds, block_bytes)
        self._rows = materialize(ranked, release_shuffles=True)

        content_cols = ("n_shingles", "shared", "anchor", "lowest_count", "n_lowest")
        # Shingles that occur only in a set's exact duplicates cannot link it to another set.
        max_overlap_sql = "n_shingles - IF(lowest_count = copies, n_lowest, 0)"
        can_link = F.expr(
            f"{max_overlap_sql} >= {_size_fraction_sql(self._bounds.share)}"
        )
        distinct_sets = deduplicate_by_digest(self._rows, *content_cols)
        distinct_sets = distinct_sets.withColumn(
            "shared", F.when(can_link, F.col("shared"))
        )
        self._classes = materialize(distinct_sets, release_shuffles=True)
        self._linkable = self._classes.where("shared IS NOT NULL")
        self._cell_size = cell_size

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the smallest id in the document's connected component, including its
        own. ``n_links`` counts the other documents directly linked to it, including exact duplicates.
        """
        bounds = self._bounds

        def summarize(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("n_shingles")
            return summarize_tile(
                tile, (pairs[:2] for pairs in _find_similar_pairs(tile, bounds))
            )

        partitioner = CellPartitioner(
            mark_cliques(self._linkable, bounds, self._cell_size), self._cell_size
        )
        tile_summaries = _group_by_tile(partitioner, bounds).applyInArrow(
            summarize, TILE_SUMMARY_SCHEMA
        )
        summaries = tile_summaries.unionByName(partitioner.clique_summaries())
        rows = self._rows.select("id", "n_shingles", "digest")
        grouped = assign_groups(rows, self._classes, summaries)
        return grouped.selectExpr(
            "id AS doc_id", "n_shingles", "component_id", "n_links"
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets as ``doc_a`` < ``doc_b`` with their ``similarity``.

        Documents with identical sets are represented by the one with the smallest id.
        """
        bounds = self._bounds

        def compute_pairs(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("n_shingles")
            batches = [
                np.empty((3, 0), np.int64),
                *map(np.array, _find_similar_pairs(tile, bounds)),
            ]
            left, right, overlap = np.hstack(batches)
            nodes = tile["node"].to_numpy()
            sizes = tile["n_shingles"].to_numpy()
            doc_a, doc_b = np.sort([nodes[left], nodes[right]], axis=0)
            similarity = overlap / (sizes[left] + sizes[right] - overlap)
            return pa.table({"doc_a": doc_a, "doc_b": doc_b, "similarity": similarity})

        partitioner = CellPartitioner(
            self._linkable.withColumn("in_clique", F.lit(False)), self._cell_size
        )
        tiles = _group_by_tile(partitioner, bounds)
        return tiles.applyInArrow(
            compute_pairs, "doc_a long, doc_b long, similarity double"
        )

    def deduplicated(self) -> DataFrame:
        """Return the documents with all columns, keeping one row with the smallest id per group.

        An id identifies one document: dropping it drops all of its rows, regardless of their text.
        """
        documents = self._documents
        linked_by_id = self.groups().where("n_links > 0").groupBy("doc_id")
        is_canonical = F.expr("min(component_id) = doc_id AS stays")
        id_stats = linked_by_id.agg(is_canonical, F.expr("count(*) AS n"))
        removed_ids = MaterializedLookup(
            id_stats.where("NOT stays OR n > 1").drop("n"), ["doc_id"]
        )
        retained = removed_ids.attach(documents, "anti")

        # The anti join drops every row of a canonical id that has several rows, so add one back.
        repeated_ids = removed_ids.frame.where("stays").select("doc_id")
        if repeated_ids.count():
            repeated_rows = MaterializedLookup(repeated_ids, ["doc_id"]).attach(
                documents, "semi"
            )
            representatives = repeated_rows.groupBy("doc_id").agg(
                F.max_by(F.struct("*"), "text").alias("row")
            )
            retained = retained.unionByName(representatives.select("row.*"))
        return documents.limit(0).unionByName(retained)


def _size_fraction_sql(fraction: Fraction) -> str:
    """Return a SQL expression for ``ceil(n_shingles * fraction)`` using integer arithmetic."""
    return f"((n_shingles * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator})"


def _group_by_tile(partitioner: CellPartitioner, bounds: JaccardBounds) -> GroupedData:
    """Group sets into their own cell's tile and a cross-cell tile for each other cell they match."""
    candidates = materialize(
        _find_candidate_groups(partitioner.members, bounds), release_shuffles=True
    )
    with_cells = partitioner.with_cells(candidates, "party", "cell")
    cross_cell = partitioner.with_cells(with_cells, "other_party", "other_cell")
    cross_cell = cross_cell.selectExpr("cell", "other_cell", "explode(seats) AS seat")
    same_cell = partitioner.members.where("NOT in_clique").withColumn(
        "other_cell", F.col("cell")
    )
    tiles = same_cell.unionByName(
        partitioner.members.join(cross_cell, ["cell", "seat"])
    ).selectExpr(
        "least(cell, other_cell) AS low_cell",
        "greatest(cell, other_cell) AS high_cell",
        *("cell", "node", "digest", "copies", "n_shingles", "shared"),
    )
    return tiles.groupBy("low_cell", "high_cell")


def _find_candidate_groups(members: DataFrame, bounds: JaccardBounds) -> DataFrame:
    """Return pairs of groups (``party``, ``other_party``) that share a prefix shingle.

    ``seats`` identifies the matching members of ``party``. Postings are aggregated per group before
    the self-join so that large near-duplicate clusters do not cause a row explosion.
    """
    prefix_sql = (
        f"slice(shared, 1, int(size(shared) - {_size_fraction_sql(bounds.share)} + 1))"
    )
    postings = members.selectExpr(
        "party",
        "seat",
        "n_shingles",
        f"size(shared) - {_size_fraction_sql(2 * bounds.pair_share)} AS last_indexed",
        f"posexplode({prefix_sql}) AS (position, shingle)",
    )
    group_postings = postings.groupBy("shingle", "party").agg(
        F.expr("sort_array(collect_set(seat)) AS seats"),
        F.expr("max(n_shingles) AS largest"),
        F.expr(f"min({_size_fraction_sql(bounds.share)}) AS smallest_partner"),
        F.expr("any(position <= last_indexed) AS indexed"),
    )
    join_condition = F.expr(
        """own.shingle = other.shingle AND own.party != other.party
        AND (own.indexed OR other.indexed)
        AND own.largest >= other.smallest_partner AND other.largest >= own.smallest_partner"""
    )
    return (
        group_postings.alias("own")
        .join(group_postings.alias("other"), join_condition)
        .groupBy("own.party", F.col("other.party").alias("other_party"))
        .agg(F.expr("array_distinct(flatten(collect_set(own.seats))) AS seats"))
    )


def _find_similar_pairs(
    tile: pa.Table, bounds: JaccardBounds
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield all similar pairs in a single-cell tile, or only cross-cell pairs in a two-cell tile."""
    is_single_cell = tile["low_cell"][0] == tile["high_cell"][0]
    sides = np.arange(len(tile)) if is_single_cell else tile["cell"].to_numpy()
    if len(tile) > 1:
        shared_shingles = from_lists(tile["shared"].combine_chunks())
        yield from PrefixIndex(
            tile["n_shingles"].to_numpy(), *shared_shingles, bounds
        ).similar_pairs(sides)
