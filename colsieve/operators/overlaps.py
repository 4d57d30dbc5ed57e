"""Link nodes that share many items, without an all-pairs comparison per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsieve.operators.joins import MaterializedLookup
from colsieve.sources.shared import materialize


class OverlapGraph:
    """A graph of nodes connected by shared items.

    Two nodes have an edge if they share at least ``min_shared`` items and those make up at least
    ``min_percent`` of each node's items.

    ``inverted_index`` has one row per item, with a sorted, bounded ``members`` array of the nodes
    that contain it.
    """

    def __init__(self, inverted_index: DataFrame, min_shared: int, min_percent: int):
        self._min_shared = min_shared
        self._min_percent = min_percent
        item_counts = inverted_index.groupBy("members").agg(F.expr("count(*) AS items"))
        self._sets = materialize(
            item_counts.withColumn("set_id", F.expr("sha2(string(members), 256)"))
        )
        by_node = self._sets.selectExpr("explode(members) AS node", "items").groupBy(
            "node"
        )
        self._sizes = MaterializedLookup(
            by_node.agg(F.expr("sum(items) AS size")), ["node"]
        )

    @property
    def sizes(self) -> DataFrame:
        """The item count (``size``) of each ``node``."""
        return self._sizes.frame

    def spanning_links(self) -> DataFrame:
        """Return edges ``(a, b)`` that yield the same connected components as the full graph.

        The first pass pairs each node only with the lowest node that has the same item. This can
        only undercount shared items, so it yields no false edges, and it connects each group of
        duplicates to one *hub*. The second pass compares only nodes with different hubs, pruning
        nodes that are too small and pairs whose sizes differ too much to form an edge.
        """
        min_node_pairs = self._sets.selectExpr(
            "explode(members) AS a", "members[0] AS b", "items"
        )
        confirmed_edges = self._links(min_node_pairs.where("a != b"))
        hubs = MaterializedLookup(
            confirmed_edges.groupBy(F.expr("a AS node")).agg(F.expr("min(b) AS hub")),
            ["node"],
        )
        memberships = self._sets.selectExpr(
            "set_id", "items", "explode(members) AS node"
        )
        eligible_members = self._sizes.attach(memberships).where(
            f"size >= {self._min_shared}"
        )
        sorted_by_hub = (
            hubs.attach(eligible_members, "left")
            .withColumn("hub", F.coalesce("hub", "node"))
            .groupBy("set_id", "items")
            .agg(F.expr("sort_array(collect_list(struct(hub, node, size))) AS members"))
        )
        lower_hub_members = (
            "slice(members, 1, int(array_position(members.hub, hub)) - 1)"
        )
        size_filter = f"100 * least(size, other.size) >= {self._min_percent} * greatest(size, other.size)"
        cross_hub_pairs = sorted_by_hub.selectExpr("*", "inline(members)").selectExpr(
            "node AS a",
            f"explode(filter({lower_hub_members}, other -> {size_filter}).node) AS b",
            "items",
        )
        return self._links(cross_hub_pairs).unionByName(
            hubs.frame.selectExpr("node AS a", "hub AS b")
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``(a, b)`` whose summed ``items`` meet the thresholds for both nodes."""
        shared_counts = pairs.groupBy("a", "b").agg(F.expr("sum(items) AS shared"))
        edges = shared_counts.where(f"shared >= {self._min_shared}")
        for endpoint in ("a", "b"):
            with_size = self._sizes.attach(edges.withColumn("node", F.col(endpoint)))
            edges = with_size.where(f"100 * shared >= {self._min_percent} * size").drop(
                "node", "size"
            )
        return edges.select("a", "b")
