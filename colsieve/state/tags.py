"""Column tags merged from data steward labels and scan proposals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colsieve.sources.stored import SnapshotTable

_SCHEMA = "column_id bigint, proposed_tag string, tag string, tag_source string, disputed boolean"


class ColumnTags:
    """Stores a tag for each column. Steward labels always take precedence over scan proposals.

    A proposal is used for unlabelled columns, and marks a conflicting label as disputed.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._table = SnapshotTable(spark, f"{state_dir}/tags", _SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def publish(self, table_name: str) -> None:
        self._table.publish(table_name)

    def merge_labels(self, catalog_columns: DataFrame) -> None:
        """Sync the columns and their ``steward_label`` from the catalog, preserving proposals."""
        self._store(catalog_columns, self.read())

    def merge_proposals(self, proposals: DataFrame) -> None:
        """Replace every ``proposed_tag`` from a scan of all columns, preserving steward labels."""
        label_expr = "IF(tag_source = 'steward', tag, NULL) AS steward_label"
        self._store(self.read().selectExpr("column_id", label_expr), proposals)

    def _store(self, labels: DataFrame, proposals: DataFrame) -> None:
        joined = labels.select("column_id", "steward_label").join(
            proposals.select("column_id", "proposed_tag"), "column_id", "left"
        )
        tags = joined.selectExpr(
            "*",
            "coalesce(steward_label, proposed_tag) AS tag",
            """CASE WHEN steward_label IS NOT NULL THEN 'steward'
                WHEN proposed_tag IS NOT NULL THEN 'scan' ELSE 'none' END AS tag_source""",
            "(steward_label != proposed_tag) IS TRUE AS disputed",
        )
        self._table.replace(tags)
