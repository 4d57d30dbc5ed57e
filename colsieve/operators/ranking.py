"""Select the top N rows per group without shuffling an entire large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colsieve.operators.joins import salt

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    For small limits, Spark's window group limit optimization truncates each group before the
    shuffle. Above its threshold, a salted pre-ranking serves the same purpose.
    """

    def rank_and_limit(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit}")

    if limit > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        df = rank_and_limit(
            df.withColumn("_salt", salt()), [*group_cols, "_salt"]
        ).drop("_salt", rank_col)
    return rank_and_limit(df, group_cols)


def collect_small_groups(
    df: DataFrame, key_col: str, member_col: str, max_size: int
) -> DataFrame:
    """Collect a sorted ``members`` array for each key with at most ``max_size`` rows.

    One extra row is enough to exclude a group, so larger groups are never collected in full.
    """
    return (
        top_n_per_group(df, [key_col], [member_col], max_size + 1, "_place")
        .groupBy(key_col)
        .agg(F.sort_array(F.collect_list(member_col)).alias("members"))
        .where(f"size(members) <= {max_size}")
    )
