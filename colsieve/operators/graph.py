"""Ancestor search and connected components over column graphs, in logarithmically many steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsieve.operators.joins import MaterializedLookup, join_skewed
from colsieve.operators.reshape import union_all
from colsieve.sources.shared import materialize


def find_nearest_labeled_ancestors(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` links from each ``node`` to the nearest node with a ``label``.

    Returns ``node``, ``origin``, ``label`` and ``hops``. Labeled nodes are their own origin, and
    nodes that reach no label are omitted. Each iteration uses pointer jumping to double the
    distance covered. Hop counts are contiguous, so once an iteration resolves no new nodes, the
    remaining ones can never be resolved.
    """
    pointers = nodes.where("label IS NOT NULL OR parent IS NOT NULL").selectExpr(
        "node",
        "IF(label IS NULL, parent, node) AS origin",
        "label",
        "IF(label IS NULL, 1L, 0L) AS hops",
    )
    resolved_count = None
    while True:
        lookup = MaterializedLookup(pointers, ["node"])
        resolved = lookup.frame.where("label IS NOT NULL")
        resolved_count, previous_count = resolved.count(), resolved_count
        if resolved_count in (previous_count, lookup.row_count):
            return resolved
        unresolved = lookup.frame.where("label IS NULL").selectExpr(
            "node AS walker", "origin AS node", "hops AS walked"
        )
        advanced = lookup.attach(unresolved).selectExpr(
            "walker AS node", "origin", "label", "walked + hops AS hops"
        )
        pointers = union_all([resolved, advanced]).hint("rebalance", "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to the smallest node in its component.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). It converges when every component is a star around its smallest node, that is,
    when every node with a smaller neighbour has no other neighbour.
    """
    oriented_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    current_edges = materialize(oriented_edges.distinct())
    while True:
        symmetric_edges = current_edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        node_stats = _aggregate_neighbours(symmetric_edges)
        if not node_stats.where("count > 1 AND lowest < node").count():
            return node_stats.selectExpr("node", "lowest AS component")
        current_edges = _small_star(_large_star(current_edges, node_stats))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute each node's degree (``count``) and the ``lowest`` of itself and its neighbours."""
    lowest = F.expr("least(node, min(other)) AS lowest")
    return materialize(edges.groupBy("node").agg(lowest, F.expr("count(*) AS count")))


def _join_min_neighbour(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    return join_skewed(edges, node_stats.drop("count"), ["node"], counts=node_stats)


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = _join_min_neighbour(
        edges.selectExpr("other AS node", "node AS other"), node_stats
    )
    return materialize(reversed_edges.selectExpr("other AS node", "lowest AS other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    rewired_edges = _join_min_neighbour(edges, _aggregate_neighbours(edges)).selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    )
    return materialize(rewired_edges.distinct())
