"""Partition the classes of a Jaccard join into bounded-size cells, co-locating near-duplicates.

A large group of near-duplicates would need one tile per pair of its cells. Most of that work is
avoided by computing a *core*: the shingles present in most of the group. The overlap of two sets is
at least the core size minus the core shingles that each is missing. Sets that miss few enough are
therefore pairwise similar and form a *clique*, whose edges are counted without comparing pairs. The
bound holds for any core, so the choice of core affects performance but never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsieve.llm.prefix_filter import JaccardBounds
from colsieve.operators.joins import MaterializedLookup

_SHINGLES_PER_CELL = 1 << 19
_CORE_SAMPLE_SIZE = 24
_GROUP_KEY = ("anchor", "in_clique")


class CellPartitioner:
    """Assign a ``cell``, ``party`` and ``seat`` to each class. The input must have ``in_clique``.

    ``party`` identifies the unit that the prefix join pairs up, and ``seat`` distinguishes members
    within it. A clique is one party with a single seat; any other cell is a party with one seat per
    class.
    """

    def __init__(self, classes: DataFrame, cell_size: int):
        # Very large groups get larger cells, since every pair of cells may have to be compared.
        cells_by_count = f"least(count(*) / {cell_size}, sqrt(count(*)) / 2)"
        cells_by_shingles = f"sum(size(shared)) / {_SHINGLES_PER_CELL}"
        groups_df = classes.groupBy(*_GROUP_KEY).agg(
            F.expr(f"ceil(greatest({cells_by_count}, {cells_by_shingles})) AS cells"),
            F.expr("sum(copies) AS rows"),
            F.expr("min(node) AS root"),
        )
        self._large = MaterializedLookup(
            groups_df.where("cells > 1 OR in_clique"), _GROUP_KEY
        )
        cell_id = F.xxhash64(
            *_GROUP_KEY, F.expr("pmod(xxhash64(digest), coalesce(cells, 1))")
        )
        assigned_df = self._large.attach(classes, "left").withColumn("cell", cell_id)
        self.members = assigned_df.selectExpr(
            "*",
            "IF(in_clique, anchor, cell) AS party",
            "IF(in_clique, 0, node) AS seat",
        )

    def clique_summaries(self) -> DataFrame:
        """Summarize the edges within cliques, using the same schema as the tile summaries."""
        clique_members = self.members.where("in_clique")
        return clique_members.selectExpr(
            "digest", "node", "root", "rows - copies AS partners"
        )

    def with_cells(self, df: DataFrame, party_col: str, cell_col: str) -> DataFrame:
        """Explode each row into one row per cell of its ``party_col``, with the id in ``cell_col``."""
        keyed_df = df.withColumns(
            {"anchor": F.col(party_col), "in_clique": F.lit(True)}
        )
        clique_cells = (
            "transform(sequence(0L, cells - 1), n -> xxhash64(anchor, in_clique, n))"
        )
        cells = F.expr(
            f"explode(IF(cells IS NULL, array({party_col}), {clique_cells})) AS {cell_col}"
        )
        return self._large.attach(keyed_df, "left").select(*df.columns, cells)


def mark_cliques(
    classes: DataFrame, bounds: JaccardBounds, hot_key_threshold: int
) -> DataFrame:
    """Add ``in_clique``, finding cliques among the classes that share a hot ``anchor``.

    An anchor is hot if more than ``hot_key_threshold`` classes have it. A near-duplicate that lacks
    its group's anchor is anchored on another core shingle instead. It is reassigned to the anchor of
    the largest group whose core contains that shingle.
    """
    anchor_counts = classes.groupBy("anchor").agg(F.expr("count(*) AS crowd"))
    hot_anchors = MaterializedLookup(
        anchor_counts.where(f"crowd > {hot_key_threshold}"), ["anchor"]
    )
    if not hot_anchors.row_count:
        return classes.withColumn("in_clique", F.lit(False))
    cores = MaterializedLookup(
        _compute_core_shingles(hot_anchors.attach(classes)), ["anchor"]
    )
    candidates = cores.frame.selectExpr(
        "explode(core) AS anchor", "struct(crowd, anchor) AS claim"
    )
    anchor_map = MaterializedLookup(
        candidates.groupBy("anchor").agg(F.max("claim").alias("claim")), ["anchor"]
    )
    remapped_df = anchor_map.attach(classes, "left").withColumn(
        "anchor", F.coalesce("claim.anchor", "anchor")
    )

    # Each member must cover its own share of the required overlap, so that any pair meets the bound.
    overlap_ratio = bounds.pair_share
    surplus = "size(core) - 2 * size(array_except(core, shared))"
    in_clique = f"{overlap_ratio.denominator}L * ({surplus}) >= {2 * overlap_ratio.numerator} * n_shingles"
    joined_df = cores.attach(remapped_df, "left")
    return joined_df.selectExpr(
        *classes.columns, f"core IS NOT NULL AND {in_clique} AS in_clique"
    )


def _compute_core_shingles(members: DataFrame) -> DataFrame:
    """Compute each group's ``core``: the shingles in most members of a small digest-based sample."""
    sampled_df = members.where(f"pmod(xxhash64(digest), crowd) < {_CORE_SAMPLE_SIZE}")
    shingles_df = sampled_df.selectExpr("anchor", "crowd", "explode(shared) AS shingle")
    shingle_counts = shingles_df.groupBy("anchor", "crowd", "shingle").count()
    group_counts = shingle_counts.groupBy("anchor", "crowd").agg(
        F.expr("collect_list(struct(shingle, count)) AS tally"),
        F.expr("max(count) AS most"),
    )
    core_expr = "filter(tally, votes -> 2 * votes.count > most).shingle AS core"
    return group_counts.selectExpr("anchor", "crowd", core_expr)
