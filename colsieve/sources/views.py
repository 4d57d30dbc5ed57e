"""Catalog views over results that span multiple directories."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colsieve.functions import sql

_RESULT_PROPERTY = "colsieve.result"
RESULT_TBLPROPERTIES = f"TBLPROPERTIES ('{_RESULT_PROPERTY}' = 'true')"


def require_name_available(spark: SparkSession, name: str) -> None:
    """Raise ``ValueError`` if ``name`` is taken by a table or view that is not a saved result."""
    if spark.catalog.tableExists(name):
        properties = spark.sql("SHOW TBLPROPERTIES IDENTIFIER(?)", [name])
        if _RESULT_PROPERTY not in dict(properties.collect()):
            raise ValueError(f"{name} exists and is not a saved result")


@dataclass(frozen=True)
class View:
    """A SQL projection (``columns``) and filter (``where``) applied to a stored table for readers.

    If ``name`` is set, it is a regular catalog view that Spark can query without this library.
    """

    name: str | None = None
    columns: Sequence[str] = ("*",)
    where: str = "true"

    def of(self, df: DataFrame) -> DataFrame:
        return df.where(self.where).selectExpr(*self.columns)

    def point_at(
        self,
        spark: SparkSession,
        root: str,
        subdirs: Collection[str],
        schema: StructType,
    ) -> None:
        """Create or replace the view over the Parquet files in ``subdirs`` of ``root``."""
        if subdirs:
            relation = "parquet." + sql.name(f"{root}/{{{','.join(sorted(subdirs))}}}")
        else:
            relation = f"inline(CAST(array() AS array<{schema.simpleString()}>))"
        require_name_available(spark, self.name)
        quoted_name = ".".join(
            sql.name(part.strip("`")) for part in self.name.split(".")
        )
        spark.sql(f"""CREATE OR REPLACE VIEW {quoted_name} {RESULT_TBLPROPERTIES}
            AS SELECT {", ".join(self.columns)} FROM {relation} WHERE {self.where}""")
