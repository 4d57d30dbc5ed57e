"""Versioned result tables with atomic commits, safe to overwrite and resume.

Every write goes to a new Parquet directory and becomes visible only once its commit marker exists.
A job that fails mid-write therefore leaves the table unchanged, and a table can be computed from
its own previous version.

Old versions may contain personal data that has since been erased. A running application deletes the
versions it wrote as soon as they are superseded. It never deletes anything else: versions left by
earlier applications are logged and listed by ``superseded``, for their owner to delete.
"""

from __future__ import annotations

import logging
import math
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import accumulate, islice
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colsieve.limits import ROWS_PER_KEY, ROWS_PER_UPSERT_TASK
from colsieve.operators.ranking import top_n_per_group
from colsieve.sources.files import FileSystemClient
from colsieve.sources.views import RESULT_TBLPROPERTIES, View, require_name_available
from colsieve.threads import map_concurrently

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"(\d{8})-[0-9a-f]{8}-([\w-]+)(?:\.(\w+))?")

# Hash groups per bucket for skew detection. A group's row count is an upper bound for its keys.
_NUM_KEY_GROUPS = 256

# Version directories created by this application, and the directory backing each published table.
_created_by_process: set[str] = set()
_published: dict[str, str] = {}

_log = logging.getLogger(__name__)


class _Version(NamedTuple):
    folder: str
    number: int
    label: str
    revision: str | None


class _VersionStore:
    """A directory of numbered versions, each labelled with the load that produced it.

    The ``keep`` snapshots before the current one are retained for in-flight readers.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 0):
        self.path = path
        self._spark = spark
        self._keep = keep
        self._files = FileSystemClient(spark)

    @property
    def label(self) -> str | None:
        """The label of the latest commit, which lets a job check whether it is up to date."""
        return next((version.label for version in self._committed()), None)

    @property
    def location(self) -> str | None:
        """The directory of the latest commit."""
        return next((version.folder for version in self._committed()), None)

    def superseded(self) -> list[str]:
        """List the remaining directories of superseded and uncommitted writes."""
        snapshots = (
            islice(self._committed(), offset, None) for offset in range(self._keep + 1)
        )
        live_dirs = set(_published.values()).union(*map(self._content, snapshots))
        live_parents = {directory.rpartition("/")[0] for directory in live_dirs}
        stale_dirs = []
        for directory, *_ in self._attempts():
            candidates = [directory]
            if directory in live_parents:
                candidates = [
                    f"{directory}/{name}" for name in self._files.children(directory)
                ]
            stale_dirs += [path for path in candidates if path not in live_dirs]
        return stale_dirs

    def _content(self, versions: Iterator[_Version]) -> Collection[str]:
        """Return the directories that make up the table, given its commits, newest first."""
        return [version.folder for version in islice(versions, 1)]

    def _attempts(self) -> list[_Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._files.children(self.path))
        )
        return [_Version(f"{self.path}/{m[0]}", int(m[1]), m[2], m[3]) for m in matches]

    def _committed(self) -> Iterator[_Version]:
        """Iterate over the committed versions, newest first."""
        newest_first = reversed(self._attempts())
        return (
            v
            for v in newest_first
            if self._files.exists(f"{v.folder}/{_COMMIT_MARKER}")
        )

    def _commit(self, label: str, write_fn: Callable[[str], None]) -> str:
        next_version = (
            max((version.number for version in self._attempts()), default=0) + 1
        )
        name = f"{next_version:08d}-{uuid4().hex[:8]}-{label}"
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        version_dir = f"{self.path}/{name}"
        _created_by_process.add(version_dir)
        write_fn(version_dir)
        self._files.touch(f"{version_dir}/{_COMMIT_MARKER}")
        return version_dir

    def _prune(self) -> None:
        num_skipped = 0
        for path in self.superseded():
            if (
                path in _created_by_process
                or path.rpartition("/")[0] in _created_by_process
            ):
                self._files.remove(path)
            else:
                num_skipped += 1
        if num_skipped:
            _log.warning(
                "%s holds %s superseded folders of earlier runs", self.path, num_skipped
            )


class _ParquetTable(_VersionStore):
    """A versioned Parquet table.

    If ``schema`` is given, only its columns are written and a new table reads as empty.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None, keep: int = 0
    ):
        super().__init__(spark, path, keep)
        self._schema = StructType.fromDDL(schema) if schema else None

    def _write(
        self,
        df: DataFrame,
        label: str,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> DataFrame:
        schema = self._schema or df.schema
        writer = df.select(schema.names).write.partitionBy(list(partition_by))
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        return self._read([self._commit(label, writer.parquet)], schema)

    def _read(
        self, paths: Collection[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self._schema
        if schema:
            return self._spark.read.schema(schema).parquet(*paths).select(schema.names)
        if not paths:
            raise LookupError(f"nothing has been stored in {self.path}")
        return self._spark.read.parquet(*paths)


class SnapshotTable(_ParquetTable):
    """A table that is fully overwritten on each write. Readers see the latest commit."""

    def read(self) -> DataFrame:
        return self._read(self._content(self._committed()))

    def replace(
        self,
        df: DataFrame,
        label: str = "data",
        partition_by: Sequence[str] = (),
        table_name: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage.

        If ``table_name`` is given, also register the data as an external table in the session
        catalog. This replaces an earlier result with that name, but never any other table.
        """
        if table_name:
            require_name_available(self._spark, table_name)
        stored_df = self._write(df, label, partition_by)
        if table_name:
            self._publish(table_name, stored_df.schema, partition_by)
        self._prune()
        return stored_df

    def publish(self, table_name: str) -> None:
        """Register the current snapshot in the catalog, as ``replace`` does."""
        require_name_available(self._spark, table_name)
        self._publish(table_name, self.read().schema, ())
        self._prune()

    def _publish(
        self, table_name: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        version_dir = self.location
        location = (
            self._files.qualified(version_dir).replace("\\", "\\\\").replace("'", "\\'")
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self._spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [table_name])
        self._spark.sql(
            f"""CREATE TABLE IDENTIFIER(?) ({schema.toDDL()}) USING parquet {partition_clause}
            LOCATION '{location}' {RESULT_TBLPROPERTIES}""",
            [table_name],
        )
        if partition_by:
            self._spark.catalog.recoverPartitions(table_name)
        _published[table_name] = version_dir


class _MultiPartTable(_ParquetTable):
    """A table spanning several commits. Its ``view`` is refreshed before old data is pruned."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keep: int = 0,
        view: View = View(),
    ):
        super().__init__(spark, path, schema, keep)
        self._view = view
        # Also repairs a view that a crash left one commit behind.
        self._show()

    def _commit(self, label: str, write_fn: Callable[[str], None]) -> str:
        version_dir = super()._commit(label, write_fn)
        self._show()
        return version_dir

    def _data_folders(self) -> Collection[str]:
        return self._content(self._committed())

    def _show(self) -> None:
        if self._view.name:
            subdirs = [
                path.removeprefix(f"{self.path}/") for path in self._data_folders()
            ]
            self._view.point_at(
                self._spark, self._files.qualified(self.path), subdirs, self._schema
            )


class AppendTable(_MultiPartTable):
    """A table built by appending labelled loads. A new revision of a load replaces the old one."""

    @property
    def revisions(self) -> dict[str, str | None]:
        """The current revision of each load, oldest commit first."""
        latest = self._latest(self._committed())
        return {label: version.revision for label, version in reversed(latest.items())}

    @property
    def labels(self) -> list[str]:
        return list(self.revisions)

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read the loads with the given labels, or all loads by default."""
        latest = self._latest(self._committed())
        selected = (
            latest if labels is None else [label for label in labels if label in latest]
        )
        return self._read([latest[label].folder for label in selected])

    def append(
        self,
        df: DataFrame,
        label: str,
        revision: str | None = None,
        rows_per_file: int = 0,
    ) -> DataFrame:
        """Write a load unless this revision is already stored, and return the stored rows."""
        if (label, revision) in self.revisions.items():
            return self.read([label])
        stored_df = self._write(
            df, f"{label}.{revision}" if revision else label, (), rows_per_file
        )
        self._prune()
        return stored_df

    def _content(self, versions: Iterator[_Version]) -> Collection[str]:
        return [version.folder for version in self._latest(versions).values()]

    @staticmethod
    def _latest(versions: Iterator[_Version]) -> dict[str, _Version]:
        latest = {}
        for version in versions:
            latest.setdefault(version.label, version)
        return latest


class BucketedTable(_MultiPartTable):
    """A table hash-bucketed by the SQL expressions ``key``. Merges rewrite only affected buckets.

    The first write fixes the number of ``buckets``, which defaults to two per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        buckets: int | None = None,
        keep: int = 0,
        view: View = View(),
    ):
        super().__init__(spark, path, schema, keep, view)
        self._key = key
        self._buckets = buckets or 2 * spark.sparkContext.defaultParallelism

    def read(self) -> DataFrame:
        return self._read(self._data_folders())

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str = "merge",
    ) -> None:
        """Rewrite the affected buckets by applying ``merge_fn`` to their rows plus ``updates``.

        The updates are read twice, the first time only for their keys. ``merge_fn`` must return at
        least one row per key. Use this for aggregates; to select rows, ``upsert`` shuffles less.
        """
        bucket_col = self._bucket()
        bucket_ids = [
            row.bucket for row in updates.select(bucket_col).distinct().collect()
        ]
        existing = self._read_buckets(bucket_ids)
        merged = merge_fn(existing.unionByName(updates, allowMissingColumns=True))
        self._replace(
            merged.select(*self._schema.names, bucket_col).hint("rebalance", "bucket"),
            label,
        )

    def upsert(
        self, updates: DataFrame, row_key: Sequence[str], order_by: Sequence[Column]
    ) -> None:
        """Keep the first row per ``row_key`` by ``order_by``, across existing rows and ``updates``.

        ``row_key`` must determine the bucket. The updates are read twice, the first time only to
        count their keys. Rows in the affected buckets are read and shuffled once, and each task
        deduplicates and writes a bounded part of one bucket. Files are sorted by ``row_key``, which
        reduces both their size and that of the next shuffle.
        """
        bucket_col = self._bucket()
        key_hash = F.xxhash64(*row_key)
        group_counts = updates.groupBy(
            bucket_col, F.pmod(key_hash, _NUM_KEY_GROUPS)
        ).count()
        bucket_stats = (
            group_counts.groupBy("bucket").agg(F.sum("count"), F.max("count")).collect()
        )
        bucket_sizes = Counter({bucket_id: size for bucket_id, size, _ in bucket_stats})
        existing = self._read_buckets(bucket_sizes)
        bucket_sizes.update(self._row_counts(bucket_sizes))
        if max((peak for *_, peak in bucket_stats), default=0) > ROWS_PER_KEY.value(
            self._spark
        ):
            # Possible hot key: deduplicate first so its rows don't all land in one task.
            updates = top_n_per_group(updates, row_key, order_by, 1, "_place").drop(
                "_place"
            )
        combined = existing.unionByName(updates, allowMissingColumns=True)
        partitioned = self._deal(
            combined.select(*self._schema.names, bucket_col), key_hash, bucket_sizes
        )
        # Including the partition ID in the ranking keys avoids another shuffle.
        deduped = top_n_per_group(
            partitioned, ["bucket", "_task", *row_key], order_by, 1, "_place"
        )
        self._replace(deduped.drop("_task", "_place"), "merge")

    def _deal(
        self, df: DataFrame, key_hash: Column, bucket_sizes: Counter[int]
    ) -> DataFrame:
        """Repartition each bucket according to its size, adding the partition ID as ``_task``."""
        rows_per_task = ROWS_PER_UPSERT_TASK.value(self._spark)
        num_tasks = [
            math.ceil(bucket_sizes[i] / rows_per_task)
            for i in range(self._bucket_count())
        ]
        offsets = list(accumulate(num_tasks, initial=0))
        task_id = F.get(F.lit(offsets), "bucket") + F.pmod(
            key_hash, F.get(F.lit(num_tasks), "bucket")
        )
        return df.withColumn("_task", task_id.cast("int")).repartitionById(
            sum(num_tasks) or 1, "_task"
        )

    def _bucket_count(self) -> int:
        return next(
            (int(version.revision) for version in self._committed()), self._buckets
        )

    def _bucket(self) -> Column:
        bucket_id = F.expr(
            f"pmod(xxhash64({', '.join(self._key)}), {self._bucket_count()})"
        )
        return bucket_id.cast("int").alias("bucket")

    def _read_buckets(self, bucket_ids: Iterable[int]) -> DataFrame:
        bucket_dirs = self._folders(self._committed())
        return self._read([bucket_dirs[i] for i in bucket_ids if i in bucket_dirs])

    def _row_counts(self, bucket_ids: Iterable[int]) -> dict[int, int]:
        """Return the row count of each given bucket without reading any rows."""
        bucket_dirs = self._folders(self._committed())
        paths = {i: bucket_dirs[i] for i in bucket_ids if i in bucket_dirs}
        return dict(
            zip(
                paths,
                map_concurrently(self._spark, self._files.row_count, paths.values()),
            )
        )

    def _replace(self, df: DataFrame, label: str) -> None:
        """Overwrite only the buckets that appear in ``df``."""
        self._commit(
            f"{label}.{self._bucket_count()}", df.write.partitionBy("bucket").parquet
        )
        self._prune()

    def _content(self, versions: Iterator[_Version]) -> Collection[str]:
        """Return the live directories. The latest commit is kept for its label, even if empty."""
        versions = list(versions)
        return [*super()._content(iter(versions)), *self._folders(versions).values()]

    def _data_folders(self) -> Collection[str]:
        return self._folders(self._committed()).values()

    def _folders(self, versions: Iterable[_Version]) -> dict[int, str]:
        """Map each bucket ID to its most recently written directory."""
        bucket_dirs = {}
        for version in versions:
            for name in self._files.children(version.folder):
                bucket_dirs.setdefault(
                    int(name.removeprefix("bucket=")), f"{version.folder}/{name}"
                )
            if len(bucket_dirs) == int(version.revision):
                break
        return bucket_dirs


class ModelStore(_VersionStore):
    """Versioned storage for a Spark ML model. Load the latest version from ``location``."""

    def save(self, model: MLWritable) -> None:
        self._commit("model", model.save)
