"""Catalogs that discover tables by name pattern and read them regardless of schema."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import CharType, StringType, VarcharType

from colsieve.functions import sql
from colsieve.functions.table_pattern import TablePattern, segment_matches
from colsieve.sources import parquet
from colsieve.sources.files import FileSystemClient
from colsieve.threads import map_concurrently

STRING_TYPES = (StringType, CharType, VarcharType)
READ_ERRORS = (PySparkException, Py4JJavaError, FileNotFoundError)

_PARQUET_SUFFIX = ".parquet"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UnreadableTable:
    """A table that is listed in its catalog but cannot be opened or read."""

    names: tuple[str, str, str]
    reason: str

    @classmethod
    def logged(cls, names: tuple[str, str, str], error: Exception) -> UnreadableTable:
        """Log and record only the first line of the error, since the rest may contain row data."""
        message = str(
            error.java_exception if isinstance(error, Py4JJavaError) else error
        )
        reason = message.strip().partition("\n")[0] or type(error).__name__
        _log.warning("%s is not scanned: %s", ".".join(names), reason)
        return cls(names, reason)


@dataclass(frozen=True)
class Table:
    """A named table. ``coarse`` means its files have too few splits to scan in parallel."""

    catalog: str
    schema: str
    name: str
    rows: DataFrame
    coarse: bool = False

    @property
    def names(self) -> tuple[str, str, str]:
        return self.catalog, self.schema, self.name

    @property
    def string_columns(self) -> list[str]:
        """The names of the top-level string columns."""
        return [
            f.name for f in self.rows.schema if isinstance(f.dataType, STRING_TYPES)
        ]

    @property
    def key_column(self) -> str:
        """The row key column, which by convention is the first column."""
        return self.rows.columns[0]

    def first_rows(self, count: int) -> DataFrame:
        """Return the first ``count`` rows, ordered by the key column."""
        return self.rows.orderBy(sql.name(self.key_column)).limit(count)

    def check(self) -> UnreadableTable | None:
        """Read the columns a scan needs and return an ``UnreadableTable`` if that fails."""
        df = self.rows.select(*map(sql.name, {self.key_column, *self.string_columns}))
        try:
            df.write.format("noop").mode("append").save()
        except READ_ERRORS as error:
            return UnreadableTable.logged(self.names, error)
        return None


class Catalog(ABC):
    """A three-level namespace of tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def tables(self, pattern: str) -> list[Table]:
        """Return the matching tables, logging and skipping any that cannot be opened."""
        return [table for table in self.open(pattern) if isinstance(table, Table)]

    def open(self, pattern: str) -> list[Table | UnreadableTable]:
        """Open the tables matching ``catalog.schema.table``, reading their schemas concurrently."""

        def try_read(names: tuple[str, str, str]) -> Table | UnreadableTable:
            try:
                return self.read(*names)
            except READ_ERRORS as error:
                return UnreadableTable.logged(names, error)

        table_pattern = TablePattern.parse(pattern)
        identifiers = [
            (catalog, schema, table)
            for catalog in self._matching(table_pattern.catalog)
            for schema in self._matching(table_pattern.schema, catalog)
            for table in self._matching(table_pattern.table, catalog, schema)
        ]
        return map_concurrently(self.spark, try_read, identifiers)

    def table(self, name: str) -> Table:
        """Return the single table matching ``catalog.schema.table``, or raise ``LookupError``."""
        matches = self.tables(name)
        if len(matches) != 1:
            raise LookupError(f"{name!r} names {len(matches)} tables instead of one")
        return matches[0]

    @abstractmethod
    def read(self, catalog: str, schema: str, name: str) -> Table:
        """Read a table by its exact catalog, schema and name."""

    def _matching(self, segment: str, *parents: str) -> list[str]:
        return sorted(
            name for name in set(self._list(*parents)) if segment_matches(segment, name)
        )

    @abstractmethod
    def _list(self, *parents: str) -> Iterable[str]:
        """List the catalogs, a catalog's schemas or a schema's tables, depending on ``parents``."""


class SessionCatalog(Catalog):
    """The tables and views in the Spark session's catalogs."""

    def _list(self, *parents: str) -> Iterable[str]:
        if not parents:
            prefix = "spark.sql.catalog."
            plugin_keys = (
                key for key in self.spark.conf.getAll if key.startswith(prefix)
            )
            return [
                "spark_catalog",
                *(key.removeprefix(prefix).split(".")[0] for key in plugin_keys),
            ]
        parent = ".".join(map(sql.name, parents))
        if len(parents) == 1:
            rows = self.spark.sql(f"SHOW NAMESPACES IN {parent}").collect()
            return (row.namespace.strip("`") for row in rows)
        rows = self.spark.sql(f"SHOW TABLES IN {parent}").collect()
        return (row.tableName for row in rows if not row.isTemporary)

    def read(self, catalog: str, schema: str, name: str) -> Table:
        quoted_name = ".".join(map(sql.name, (catalog, schema, name)))
        # Spark reads a table with a missing location as empty, which would be reported as clean.
        details = [
            row[:2]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {quoted_name}").collect()
        ]
        df = self.spark.table(quoted_name)
        location = dict(details[len(df.columns) :]).get("Location")
        if location and not (
            FileSystemClient(self.spark).exists(location) or df.inputFiles()
        ):
            raise FileNotFoundError(f"{location} does not exist")
        return Table(catalog, schema, name, df)


class FolderCatalog(Catalog):
    """A catalog of Parquet files or directories, each named ``<table>`` or ``<table>.parquet``.

    By default, tables are stored under ``root/<catalog>/<schema>/``. If they are all directly under
    ``root``, pass a ``layout`` that maps each ``(catalog, schema)`` to its table names.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Mapping[tuple[str, str], Collection[str]] | None = None,
    ):
        super().__init__(spark)
        self._root = root
        self._layout = layout
        self._files = FileSystemClient(spark)

    def _list(self, *parents: str) -> Iterable[str]:
        depth = len(parents)
        if self._layout is not None and depth < 2:
            return (
                namespace[depth]
                for namespace in self._layout
                if namespace[:depth] == parents
            )
        names = {
            name.removesuffix(_PARQUET_SUFFIX)
            for name in self._files.children(self._folder(parents))
        }
        return (
            names if self._layout is None else names.intersection(self._layout[parents])
        )

    def read(self, catalog: str, schema: str, name: str) -> Table:
        path = f"{self._folder((catalog, schema))}/{name}"
        if self._files.exists(path + _PARQUET_SUFFIX):
            path += _PARQUET_SUFFIX
        df = self.spark.read.parquet(path)
        return Table(catalog, schema, name, df, parquet.is_coarse(self.spark, path))

    def _folder(self, parents: tuple[str, ...]) -> str:
        return "/".join((self._root, *parents)) if self._layout is None else self._root
