"""Settings tables, which are compiled into a job rather than joined to its data."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from colsieve.functions import sql
from colsieve.limits import Limit


def create_settings_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` as a SQL literal, so reading it starts no Python worker."""
    json_literal = sql.string(json.dumps(rows, default=list))
    array_expr = (
        f"from_json({json_literal}, 'array<struct<{schema}>>', map('mode', 'FAILFAST'))"
    )
    return spark.sql(f"SELECT inline({array_expr})")


def read_settings(df: DataFrame, limit: Limit) -> list[Row]:
    """Collect a settings table, raising an error rather than truncating if it exceeds ``limit``."""
    rows = df.take(limit.value(df.sparkSession) + 1)
    limit.enforce(df.sparkSession, len(rows))
    return rows
