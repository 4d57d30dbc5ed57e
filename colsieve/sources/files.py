"""File metadata access via the Hadoop FileSystem API, which supports any path Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystemClient:
    """File system operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isDirectory(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def children(self, path: str) -> list[str]:
        """Return a directory's sorted non-hidden names, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.isDirectory(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not _is_hidden(name))

    def data_files(self, path: str) -> Iterator[str]:
        """Yield a table's data files, listing them lazily so that callers can stop early."""
        fs, hadoop_path = self._resolve(path)
        root = fs.makeQualified(hadoop_path).toString()
        listing = fs.listStatusIterator(hadoop_path)
        while listing.hasNext():
            status = listing.next()
            entry_path = status.getPath().toString()
            if entry_path == root or not _is_hidden(entry_path.rpartition("/")[2]):
                yield from (
                    self.data_files(entry_path)
                    if status.isDirectory()
                    else [entry_path]
                )

    def size(self, path: str) -> int:
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def stamp(self, path: str) -> str:
        """Return a fingerprint of the file's size and modification time, for change detection."""
        fs, hadoop_path = self._resolve(path)
        status = fs.getFileStatus(hadoop_path)
        return f"{status.getLen()}_{status.getModificationTime()}"

    def row_groups(self, parquet_file: str) -> int:
        """Return the number of row groups in a Parquet file, which limits read parallelism."""
        input_file_cls = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_cls.open(
            input_file_cls.fromPath(self._path(parquet_file), self._conf)
        )
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def row_count(self, parquet_dir: str) -> int:
        """Count the rows in a directory of Parquet files, reading only the footers."""
        parquet = self._jvm.org.apache.parquet
        options = parquet.HadoopReadOptions.builder(self._conf).build()
        total = 0
        for file in self.data_files(parquet_dir):
            input_file = parquet.hadoop.util.HadoopInputFile.fromPath(
                self._path(file), self._conf
            )
            with closing(
                parquet.hadoop.ParquetFileReader.open(input_file, options)
            ) as reader:
                total += reader.getRecordCount()
        return total

    def touch(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.create(hadoop_path, False).close()

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories this application run created."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))
