"""Join a large, possibly skewed DataFrame to a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsieve.limits import BROADCAST_BYTES, ROWS_PER_KEY
from colsieve.sources.shared import materialize

NUM_SALTS = 32

_MAX_HOT_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 32


def salt(num_salts: int = NUM_SALTS) -> Column:
    """Return a salt derived from each row's partition ID, for splitting hot keys.

    Unlike a row hash, this also separates exact duplicates. Unlike a random number, it is stable
    across task retries.
    """
    return F.expr(f"pmod(spark_partition_id(), {num_salts})")


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys to spread them across tasks.

    Only keys measured as hot are salted, so only their lookup rows are replicated. If the row
    ``count`` per key is already known, pass it as ``counts`` to save a pass over the data.
    """
    spark, keys = df.sparkSession, list(keys)
    rows_per_task = ROWS_PER_KEY.value(spark)
    counts = df.groupBy(keys).count() if counts is None else counts
    join_key = F.struct(*keys)
    # Use random suffixes to avoid collisions with input column names.
    hot_key_col, num_salts_col, salt_col = (
        f"_{name}_{uuid4().hex[:8]}" for name in ("hot", "salts", "salt")
    )
    skewed_keys = counts.where(f"count > {rows_per_task}").select(
        join_key.alias(hot_key_col),
        F.expr(f"ceil(count / {rows_per_task}) AS {num_salts_col}"),
    )
    # Any key outside the top 10,000 accounts for less than 1/10,000 of the rows.
    top_keys = skewed_keys.orderBy(F.desc(num_salts_col)).take(_MAX_HOT_KEYS)
    if not top_keys:
        return df.join(lookup, keys, how)
    hot_keys_df = F.broadcast(spark.createDataFrame(top_keys, skewed_keys.schema))

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined = input_df.join(hot_keys_df, join_key == F.col(hot_key_col), "left")
        joined = joined.withColumn(num_salts_col, F.coalesce(num_salts_col, F.lit(1)))
        return joined.withColumn(salt_col, F.expr(salt_expr)).drop(
            hot_key_col, num_salts_col
        )

    replicated_lookup = add_salt(lookup, f"explode(sequence(0L, {num_salts_col} - 1))")
    salted_df = add_salt(df, f"pmod(spark_partition_id(), {num_salts_col})")
    return salted_df.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


class MaterializedLookup:
    """A materialized lookup table that picks a join strategy based on its estimated size."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.frame = materialize(df)
        self._keys = list(keys)
        row_bytes = f"octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES}"
        size_stats = self.frame.selectExpr("count(*)", f"coalesce(sum({row_bytes}), 0)")
        self.row_count, self._bytes = size_stats.first()

    def where(self, condition: str) -> MaterializedLookup:
        """Return a filtered lookup that keeps the original's row count and size estimate."""
        filtered = copy(self)
        filtered.frame = self.frame.where(condition)
        return filtered

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup with an inner, left, semi or anti join.

        A lookup within the broadcast limit is broadcast to avoid shuffling ``df``. A larger one
        uses a shuffle join with hot keys salted. Skew cannot be measured up front for a streaming
        DataFrame, but its micro-batches are bounded, so it uses a plain join instead.
        """
        if self._bytes <= BROADCAST_BYTES.value(df.sparkSession):
            return df.join(F.broadcast(self.frame), self._keys, how)
        if df.isStreaming:
            return df.join(self.frame, self._keys, how)
        return join_skewed(df, self.frame, self._keys, how)
