"""Table and column sampling.

Repeatable samples select the keys with the smallest MD5 digests. They are independent of row order
and partitioning and stable across task retries, and a smaller sample is a prefix of a larger one.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from colsieve.functions import sql
from colsieve.functions.text import digest
from colsieve.keys import TABLE_KEY
from colsieve.operators.joins import MaterializedLookup
from colsieve.operators.ranking import top_n_per_group
from colsieve.sources.catalog import Table
from colsieve.sources.shared import materialize
from colsieve.threads import map_concurrently

DEFAULT_SAMPLE_SIZE = 100

_MAX_LOOKUP_KEYS = 1_000


def sample_tables(
    spark: SparkSession, tables: Sequence[Table], size: int, **options
) -> list[Table]:
    """Run ``sample_table`` on multiple tables concurrently."""
    if size < 1:
        raise ValueError(f"the sample size must be at least 1, got {size}")
    return map_concurrently(
        spark, lambda table: sample_table(table, size, **options), tables
    )


def sample_table(
    table: Table,
    size: int,
    *,
    key_column: str | None = None,
    seed: int | None = None,
    repeatable: bool = True,
) -> Table:
    """Sample ``size`` rows by the digest of ``key_column``, falling back to the first column.

    Ties are broken by a hash of the string columns. If the column does not identify rows (such as
    a tenant or a date), or if ``seed`` is set, rows are sampled randomly instead; that sample is
    reproducible as long as the files are unchanged. With ``repeatable=False``, arbitrary rows are
    returned and the scan stops as soon as it has enough.
    """
    df = table.rows
    key_col = key_column if key_column in table.rows.columns else table.key_column
    if repeatable:
        candidates = _get_candidate_rows(table, key_col, size) if seed is None else None
        if candidates is None:
            df = df.withColumn("_order", F.rand(seed or 0))
        else:
            content_hash = F.xxhash64(F.lit(0), *map(sql.name, table.string_columns))
            df = candidates.withColumn(
                "_order", F.struct(digest(sql.name(key_col)), content_hash)
            )
        df = df.orderBy("_order")
    # Rebalance the sampled rows; otherwise Spark would read a union of small tables in one task.
    return replace(
        table, rows=df.limit(size).drop("_order").hint("rebalance"), coarse=True
    )


def _get_candidate_rows(table: Table, key_col: str, size: int) -> DataFrame | None:
    """Return a superset of the rows with the first ``size`` keys in digest order.

    Returns ``None`` if ``key_col`` does not identify rows. The keys are found by reading only that
    column. For large tables they are pushed down as equality predicates, so the file scan skips
    the string data in row groups and pages that contain none of them.
    """
    quoted_key = sql.name(key_col)
    key_type = table.rows.schema[key_col].dataType
    keys = table.rows.selectExpr(f"binary(string({quoted_key})) AS key").withColumn(
        "md5", F.md5("key")
    )
    sampled_keys = [
        row.key for row in keys.orderBy("md5").take(min(size, _MAX_LOOKUP_KEYS))
    ]
    literals = {
        "NULL" if key is None else f"string(X'{key.hex()}')" for key in sampled_keys
    }
    is_integer_id = isinstance(key_type, IntegralType) and "NULL" not in literals
    if 2 * len(literals) < len(sampled_keys) and not (
        is_integer_id and _has_only_exact_duplicates(table, quoted_key)
    ):
        return None
    supports_pushdown = isinstance(key_type, (IntegralType, StringType))
    if table.coarse or not supports_pushdown or size > _MAX_LOOKUP_KEYS:
        return table.rows
    return table.rows.where(
        sql.any_of(f"{quoted_key} <=> {literal}" for literal in sorted(literals))
    )


def _has_only_exact_duplicates(table: Table, key_col: str) -> bool:
    """Check whether rows with the same key have identical strings, as with redelivered records."""
    content_hash = F.xxhash64(F.lit(0), *map(sql.name, table.string_columns))
    conflict_flags = table.rows.groupBy(key_col).agg(
        (F.min(content_hash) < F.max(content_hash)).alias("_differ")
    )
    return conflict_flags.where("_differ").isEmpty()


def sample_keys_by_hash(
    df: DataFrame, group_cols: Sequence[str], key_col: str, size: int, *measures: str
) -> DataFrame:
    """Return each group's first ``size`` distinct keys in digest order.

    The result includes ``sample_rank`` and the SQL aggregates in ``measures``.

    Ranking all keys would send each group to a single task. Since digests are uniformly
    distributed, a large group's approximate distinct count gives the fraction of the digest range
    that holds about twice the sample size, and only rows in that range are shuffled. If a group
    gets too few keys, its fraction is increased and sampling is retried, so the result is exact.
    """
    fraction_sql = f"try_divide({2 * size + 50}, approx_count_distinct({key_col}, 0.1))"
    fractions = df.groupBy(*group_cols).agg(F.expr(f"{fraction_sql} AS _share"))
    bound_sql = "format_string('%015x', bigint(_share * pow(16, 15))) AS _bound"
    while True:
        bounds = MaterializedLookup(
            fractions.where("_share < 1").selectExpr(*group_cols, "_share", bound_sql),
            group_cols,
        )
        candidates = bounds.attach(df, "left").where(
            f"_bound IS NULL OR md5(string({key_col})) < _bound"
        )
        keys = candidates.groupBy(*group_cols, key_col).agg(
            digest(key_col).alias("digest"), *map(F.expr, measures)
        )
        sample = materialize(
            top_n_per_group(keys, group_cols, ["digest"], size, "sample_rank")
        )
        group_status = bounds.frame.join(
            sample.where(f"sample_rank = {size}"), list(group_cols), "left"
        )
        if not bounds.row_count or group_status.where("sample_rank IS NULL").isEmpty():
            return sample
        fractions = group_status.withColumn(
            "_share", F.expr("_share * IF(sample_rank IS NULL, 8, 1)")
        )


def with_sample_cutoffs(
    cells: DataFrame, sizes: Collection[int], source_df: DataFrame
) -> DataFrame:
    """Add to long-format cells the digest cutoff that ``in_row_sample_sql`` needs for each size.

    Rows are sampled from ``source_df``. Only tables that reach a sample size need a cutoff, and the
    lookup has at most one row per table.
    """
    cutoffs = (
        sample_keys_by_hash(source_df, TABLE_KEY, "row_id", max(sizes))
        .where(F.col("sample_rank").isin(list(sizes)))
        .groupBy(*TABLE_KEY)
        .agg(
            *(
                F.expr(f"max(IF(sample_rank = {n}, digest, NULL)) AS _cutoff{n}")
                for n in sizes
            )
        )
    )
    return MaterializedLookup(cutoffs, TABLE_KEY).attach(cells, "left")


def in_row_sample_sql(size: int) -> str:
    """Build a SQL predicate for whether a cell is in its table's sample of ``size`` rows."""
    return f"(_cutoff{size} IS NULL OR md5(string(row_id)) <= _cutoff{size})"


def random_sample_per_group(
    df: DataFrame, group_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Draw a simple random sample of ``size`` rows per group, with its row count in ``population``.

    Each row gets its own random number, including duplicates. Pass a DataFrame read directly from
    files so that retried tasks see rows in the same order. Only rows with small numbers are
    shuffled; oversampling keeps the probability that a group gets too few rows below 10^-20.
    """
    oversample_size = size + 10 * math.sqrt(size) + 100
    counts = df.groupBy(*group_cols).agg(F.count("*").alias("population"))
    large_groups = MaterializedLookup(
        counts.where(f"population > {oversample_size}"), group_cols
    )
    with_random = large_groups.attach(df.withColumn("_draw", F.rand(seed)), "left")
    window = Window.partitionBy(*group_cols)
    return (
        with_random.where(
            f"population IS NULL OR _draw * population < {oversample_size}"
        )
        .withColumn("_place", F.row_number().over(window.orderBy("_draw")))
        .withColumn("population", F.coalesce("population", F.count("*").over(window)))
        .where(f"_place <= {size}")
        .drop("_draw", "_place")
    )
