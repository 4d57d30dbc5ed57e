"""Track sensitive data across columns using catalog lineage and value overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.estate import NON_SENSITIVE_LABEL, DataEstate
from colsieve.keys import COLUMN_KEY
from colsieve.operators.graph import (
    connected_components,
    find_nearest_labeled_ancestors,
)
from colsieve.operators.joins import MaterializedLookup
from colsieve.operators.overlaps import OverlapGraph
from colsieve.operators.ranking import collect_small_groups
from colsieve.plans.exposure import extract_email_addresses
from colsieve.sources.shared import materialize


def lineage_label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate sensitive steward labels downstream through column lineage, to any depth.

    Each column inherits the label of its nearest sensitive ancestor, ``hops`` edges away; columns
    without one are omitted. ``contradicted`` is true if a steward labeled the column non-sensitive.
    """
    columns_df = DataEstate(spark, data_dir).read("catalog_columns")
    ancestors_df = find_nearest_labeled_ancestors(
        columns_df.selectExpr(
            "column_id AS node",
            "source_column_id AS parent",
            f"nullif(steward_label, '{NON_SENSITIVE_LABEL}') AS label",
        )
    )
    return ancestors_df.join(columns_df, F.expr("node = column_id")).selectExpr(
        "column_id",
        "origin AS origin_column_id",
        "label AS inherited_label",
        "int(hops) AS hops",
        f"steward_label <=> '{NON_SENSITIVE_LABEL}' AS contradicted",
    )


def linked_column_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    mailbox_above: int = 100,
    min_shared: int = 3,
    min_shared_percent: int = 10,
) -> DataFrame:
    """Cluster columns by shared email addresses to find copies missing from the catalog lineage.

    Addresses in more than ``mailbox_above`` columns are treated as shared mailboxes and ignored,
    since they do not identify a person. Two columns are linked if they share at least
    ``min_shared`` of the remaining addresses, making up at least ``min_shared_percent`` of each
    column's addresses. ``group_id`` is the smallest ``cell_id`` among the group's columns.
    """
    estate = DataEstate(spark, data_dir)
    nodes_df = (
        estate.read("cell_values")
        .groupBy(*COLUMN_KEY)
        .agg(F.min("cell_id").alias("node"))
    )
    node_lookup = MaterializedLookup(nodes_df, COLUMN_KEY)
    addresses_df = (
        node_lookup.attach(extract_email_addresses(estate))
        .select("address", "node")
        .distinct()
    )
    nodes_by_address_df = collect_small_groups(
        addresses_df, "address", "node", mailbox_above
    )
    overlap_graph = OverlapGraph(nodes_by_address_df, min_shared, min_shared_percent)
    components_df = connected_components(overlap_graph.spanning_links())
    grouped_df = materialize(
        overlap_graph.sizes.join(components_df, "node", "left")
        .join(node_lookup.frame, "node")
        .withColumn("group_id", F.coalesce("component", "node"))
    )
    group_sizes_df = grouped_df.groupBy("group_id").agg(
        F.expr("count(*) AS group_size")
    )
    return (
        MaterializedLookup(group_sizes_df, ["group_id"])
        .attach(grouped_df)
        .select(
            *COLUMN_KEY, "group_id", "group_size", F.col("size").alias("address_count")
        )
    )
