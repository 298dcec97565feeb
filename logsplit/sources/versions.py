"""Stored tables that are replaced as a whole while they are in use.

A table is a folder with one subfolder for each version, and an empty mark beside every
version that is complete. The last mark tells which version is current. Readers of an
older version are not disturbed by a new one, and a version whose write failed has no
mark: it is never read, and the next write replaces it.

One process may write to a table at a time.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logsplit.sources.writes import OPEN_FILES, open_files

_MARK = "complete-"


class VersionedTable:
    """A table at ``path`` whose rows have ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self._spark, self.path, self._schema = spark, path, schema
        self._made: set[int] = set()
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def current(self, before: int | None = None) -> int | None:
        """The last complete version (below ``before`` if given), or None."""
        folder = self._path(self.path)
        names = [status.getPath().getName() for status in self._files.listStatus(folder)] if self._files.exists(folder) else []
        versions = [int(name.removeprefix(_MARK)) for name in names if name.startswith(_MARK)]
        return max((version for version in versions if before is None or version < before), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """The rows of that version; none when there is no version yet."""
        version = self.current(before)
        if version is None:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(self._folder(version)).select(*self._schema.names)

    def replace(self, rows: DataFrame, version: int | None = None, partition_by: tuple[str, ...] = ()) -> int:
        """Store the rows as a new version, by default the next one, and make it current."""
        if version is None:
            current = self.current()
            version = 0 if current is None else current + 1
        with open_files(self._spark, OPEN_FILES):
            written = rows.select(*self._schema.names).write.mode("overwrite").option("compression", "zstd")
            written.partitionBy(*partition_by).parquet(self._folder(version))
        self._files.create(self._path(posixpath.join(self.path, f"{_MARK}{version}")), True).close()
        self._made.add(version)
        return version

    def append(self, rows: DataFrame) -> None:
        """Add rows to the current version."""
        version = self.current()
        if version is None:
            self.replace(rows)
        else:
            rows.select(*self._schema.names).write.mode("append").parquet(self._folder(version))

    def drop_older(self) -> None:
        """Delete the versions before the current one that this object wrote.

        Versions of other runs are for their owner to delete, once nobody reads them.
        """
        for version in self._made - {self.current()}:
            self._files.delete(self._path(posixpath.join(self.path, f"{_MARK}{version}")), False)
            self._files.delete(self._path(self._folder(version)), True)
        self._made &= {self.current()}

    def _folder(self, version: int) -> str:
        return posixpath.join(self.path, f"version-{version}")

    def _path(self, name: str):
        return self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
