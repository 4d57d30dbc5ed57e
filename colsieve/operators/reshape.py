"""Unpivot tables of any schema to long format: one row per value, with its source table and column."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from colsieve.functions import sql
from colsieve.keys import COLUMN_FIELDS, COLUMN_KEY, TABLE_FIELDS, TABLE_KEY
from colsieve.sources.catalog import STRING_TYPES, Table
from colsieve.sources.parquet import repartition_evenly
from colsieve.sources.settings import create_settings_table

LONG_FORMAT_COLUMNS = (*COLUMN_KEY, "string_value")


def melt(
    spark: SparkSession, tables: Sequence[Table], carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the tables' top-level string columns to one row per value, including nulls.

    The result has the long-format columns, the ``carry`` passthrough columns, the row's key as a
    string in ``row_key``, and a ``column_no`` that is cheaper to group by than ``COLUMN_KEY``.
    """
    packed_dfs = [df for _, df in _pack_string_columns(tables, carry)]
    return _unpack_string_columns(spark, packed_dfs, tables, carry)


def get_values_to_scan(
    spark: SparkSession,
    tables: Sequence[Table],
    carry: Sequence[str] = (),
    most_tasks: int | None = None,
) -> DataFrame:
    """Like ``melt``, but drop nulls and repartition coarsely partitioned tables across the cores."""
    packed_tables = _pack_string_columns(tables, carry)
    dfs = [df for table, df in packed_tables if not table.coarse]
    coarse_dfs = [df for table, df in packed_tables if table.coarse]
    if coarse_dfs:
        dfs.append(repartition_evenly(union_all(coarse_dfs), most_tasks))
    return _unpack_string_columns(spark, dfs, tables, carry).where(
        "string_value IS NOT NULL"
    )


def with_column_key(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Add the ``COLUMN_KEY`` columns for each ``column_no`` of the melted tables."""
    with_names = df.selectExpr(
        f"get({_column_keys_sql(tables)}, column_no) AS _names", "*"
    )
    return with_names.selectExpr("_names.*", "* EXCEPT (_names)")


def list_string_columns(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    """Return the ``COLUMN_KEY`` of every top-level string column, so empty tables can be reported."""
    return spark.sql(f"SELECT inline({_column_keys_sql(tables)})")


def union_table_rows(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    """Union all tables into a common schema: ``TABLE_KEY``, ``row_key`` and the string ``cells``."""
    fields = (
        "row_key string, cells array<struct<column_name: string, string_value: string>>"
    )
    dfs = [create_settings_table(spark, [], f"{TABLE_FIELDS}, {fields}")]
    for table in tables:
        cells = ", ".join(
            f"struct({sql.string(name)} AS column_name, string({sql.name(name)}) AS string_value)"
            for name in table.string_columns
        )
        row_key = f"string({sql.name(table.key_column)}) AS row_key"
        dfs.append(
            table.rows.selectExpr(
                *_table_key_exprs(table), row_key, f"array({cells}) AS cells"
            )
        )
    return union_all(dfs)


def melt_nested(table: Table) -> DataFrame:
    """Flatten struct, array and map columns to one row per non-null nested string.

    ``column_name`` holds the path: ``.field`` for struct fields, ``[]`` for array elements and
    ``{}`` for map values.
    """
    leaves = (
        f"array(struct({sql.string(path)} AS column_name, {strings_sql} AS strings))"
        for column in table.rows.schema
        if not isinstance(column.dataType, STRING_TYPES)
        for path, strings_sql in _iter_string_leaves(
            column.name, column.dataType, f"array({sql.name(column.name)})"
        )
    )
    paths = sql.concat(leaves, "struct<column_name: string, strings: array<string>>")
    values = (
        table.rows.selectExpr(f"inline({paths})")
        .selectExpr(
            *_table_key_exprs(table), "column_name", "explode(strings) AS string_value"
        )
        .where("string_value IS NOT NULL")
    )
    return repartition_evenly(values) if table.coarse else values


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name as a balanced tree to keep the query plan shallow."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def unnest(
    df: DataFrame, array_col: str, number: str | None = None, keep_failed: bool = False
) -> DataFrame:
    """Explode an array of structs to one row per element, with the struct fields as columns.

    ``number`` names an optional 1-based position column. With ``keep_failed``, rows that have an
    ``error`` and no elements are kept, with null fields.

    For a plain ``explode``, Spark infers a non-empty filter and pushes it below the projection that
    builds the array, which would run the detector twice. The outer variant avoids that filter.
    """
    exploded = df.select("*", F.posexplode_outer(array_col).alias("_position", "_item"))
    error_filter = "error IS NOT NULL" if keep_failed else "false"
    return exploded.where(f"_position IS NOT NULL OR {error_filter}").selectExpr(
        f"* EXCEPT ({array_col}, _position, _item)",
        *([f"_position + 1 AS {number}"] if number else []),
        "_item.*",
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive columns, blocking the predicate pushdown that would recompute them."""
    keep_flag = F.explode_outer(F.expr(f"array({condition})")).alias("_keep")
    return df.select("*", keep_flag).where("_keep").drop("_keep")


def _pack_string_columns(
    tables: Sequence[Table], carry: Sequence[str]
) -> list[tuple[Table, DataFrame]]:
    """Pack each table's string columns into one array column, skipping tables that have none.

    The results share a schema. Unioning them before exploding the array means the downstream
    operators appear in the plan once, rather than once per table.
    """
    packed_tables, column_offset = [], 0
    for table in tables:
        if string_exprs := [
            f"string({sql.name(name)})" for name in table.string_columns
        ]:
            df = table.rows.selectExpr(
                f"{column_offset} AS _first_no",
                f"array({', '.join(string_exprs)}) AS _strings",
                f"string({sql.name(table.key_column)}) AS row_key",
                *carry,
            )
            packed_tables.append((table, df))
            column_offset += len(string_exprs)
    return packed_tables


def _unpack_string_columns(
    spark: SparkSession,
    packed_dfs: Sequence[DataFrame],
    tables: Sequence[Table],
    carry: Sequence[str],
) -> DataFrame:
    if not packed_dfs:
        null_exprs = (
            f"string(NULL) AS {name}"
            for name in (*LONG_FORMAT_COLUMNS, "row_key", *carry)
        )
        return spark.range(0).selectExpr("0 AS column_no", *null_exprs)
    values = union_all(packed_dfs).selectExpr(
        "* EXCEPT (_strings)", "posexplode_outer(_strings) AS (_at, string_value)"
    )
    numbered = values.selectExpr(
        "_first_no + _at AS column_no", "* EXCEPT (_first_no, _at)"
    )
    return with_column_key(numbered, tables)


def _column_keys_sql(tables: Sequence[Table]) -> str:
    """Build a SQL array with the ``COLUMN_KEY`` of every string column."""
    key_structs = ", ".join(
        f"struct({', '.join(_table_key_exprs(table))}, {sql.string(name)} AS column_name)"
        for table in tables
        for name in table.string_columns
    )
    return f"CAST(array({key_structs}) AS array<struct<{COLUMN_FIELDS}>>)"


def _table_key_exprs(table: Table) -> list[str]:
    names = (table.catalog, table.schema, table.name)
    return [f"{sql.string(name)} AS {column}" for column, name in zip(TABLE_KEY, names)]


def _iter_string_leaves(
    path: str, data_type: DataType, array_sql: str
) -> Iterator[tuple[str, str]]:
    """Yield the path and SQL for each string leaf under ``array_sql``, an array of ``data_type``."""
    if isinstance(data_type, STRING_TYPES):
        yield path, array_sql
    elif isinstance(data_type, StructType):
        for field in data_type:
            child_sql = f"{array_sql}.{sql.name(field.name)}"
            yield from _iter_string_leaves(
                f"{path}.{field.name}", field.dataType, child_sql
            )
    elif isinstance(data_type, ArrayType):
        yield from _iter_string_leaves(
            f"{path}[]", data_type.elementType, f"flatten(array_compact({array_sql}))"
        )
    elif isinstance(data_type, MapType):
        child_sql = f"flatten(transform(array_compact({array_sql}), entries -> map_values(entries)))"
        yield from _iter_string_leaves(f"{path}{{}}", data_type.valueType, child_sql)
