"""Merge the small files that a stream's short batches leave in its output folder.

The sink gives every batch folders of its own. A merge copies the messages of finished
batches into a few larger files in a folder beside them, and then places an empty mark
that names the range of batches it covers. The mark is the switch: readers take the
largest marked ranges, and single batches only after those. A merge that fails midway
leaves no mark and is never read.

Nothing is deleted here, so readers that began before a merge aren't disturbed.
``unread_folders`` lists what no new reader opens, for the owner of the data to delete.

Batches that the stream hasn't finished are left alone, since a restart writes them again.
The stream may therefore go on during a merge; two merges at a time may not.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsplit.sources.writes import OPEN_FILES, open_files

_MARK = "complete-"

#: Earlier merges below this size are merged again with what came after them.
SMALL_BYTES = 1 << 30
#: Bytes that one task of a merge copies, about.
TASK_BYTES = 64 << 20


def _folder(spark: SparkSession, path: str):
    """The folder and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    folder, files = _folder(spark, path)
    return [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []


def last_finished_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The last batch that the stream with this checkpoint has finished, or None."""
    commits = _names(spark, posixpath.join(checkpoint, "commits"))
    return max((int(name) for name in commits if name.isdecimal()), default=None)


class MergedBatches:
    """Batches written under ``path`` into ``topic=/batch_id=`` folders, and their merged copies."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, batch_column: str):
        self._spark, self._path, self._schema, self._batch = spark, path, schema, batch_column
        self._merged = f"{path}_merged"

    def ranges(self) -> list[tuple[int, int]]:
        """First and last batch of each merge in use, oldest first. They leave no gaps."""
        marks = [name.removeprefix(_MARK) for name in _names(self._spark, self._merged) if name.startswith(_MARK)]
        in_use: list[tuple[int, int]] = []
        # By first batch, the longest range first: a range inside an earlier one is out of use.
        for first, last in sorted((tuple(map(int, mark.split("-"))) for mark in marks), key=lambda r: (r[0], -r[1])):
            if not in_use or last > in_use[-1][1]:
                in_use.append((first, last))
        return in_use

    def read(self) -> DataFrame:
        """Every message once for each time that it was written."""
        return self._rows(self.ranges())

    def merge(self, through: int | None, small_bytes: int = SMALL_BYTES) -> None:
        """Merge what was written up to batch ``through``, the last one that is finished.

        An earlier merge is merged again if it is small, or covers no more batches than
        came after it. Each message is thus copied a few times at most, and the number of
        merges in use grows with the logarithm of the number of batches.
        """
        kept = self.ranges()
        first = kept[-1][1] + 1 if kept else 0
        if through is None or through < first:
            return
        taken: list[tuple[int, int]] = []
        while kept and (kept[-1][1] - kept[-1][0] <= through - first or self._size(kept[-1]) < small_bytes):
            taken.insert(0, kept.pop())
            first = taken[0][0]
        # Files are copied side by side, many small ones by one task, so that no message is shuffled.
        rows = self._rows(taken, after=kept[-1][1] if kept else -1, through=through)
        size = sum(map(self._size, taken)) + self._batches_size(taken[-1][1] + 1 if taken else first, through)
        with open_files(self._spark, OPEN_FILES):
            copied = rows.coalesce(1 + size // TASK_BYTES).write.mode("overwrite").option("compression", "zstd")
            copied.partitionBy("topic").parquet(self._place((first, through)))
        mark, files = _folder(self._spark, posixpath.join(self._merged, f"{_MARK}{first}-{through}"))
        files.create(mark, True).close()

    def unread_folders(self) -> list[str]:
        """Folders of batches and merges that a later merge has replaced."""
        in_use = self.ranges()
        if not in_use:
            return []
        places = {posixpath.basename(self._place(part)) for part in in_use}
        merges = [name for name in _names(self._spark, self._merged) if not name.startswith(_MARK)]
        unread = [posixpath.join(self._merged, name) for name in merges if name not in places]
        for topic in (name for name in _names(self._spark, self._path) if name.startswith("topic=")):
            for name in _names(self._spark, posixpath.join(self._path, topic)):
                if int(name.removeprefix(f"{self._batch}=")) <= in_use[-1][1]:
                    unread.append(posixpath.join(self._path, topic, name))
        return unread

    def _rows(self, merges: list[tuple[int, int]], after: int = -1, through: int | None = None) -> DataFrame:
        """Messages of the given merges, and of the single batches after them."""
        after = merges[-1][1] if merges else after
        parts = [self._spark.read.schema(self._schema).parquet(self._place(part)) for part in merges]
        folder, files = _folder(self._spark, self._path)
        if files.exists(folder):
            with_batch = T.StructType([*self._schema.fields, T.StructField(self._batch, T.LongType())])
            batches = self._spark.read.schema(with_batch).parquet(self._path).where(F.col(self._batch) > after)
            parts.append(batches if through is None else batches.where(F.col(self._batch) <= through))
        if not parts:
            return self._spark.createDataFrame([], self._schema)
        return reduce(DataFrame.unionByName, [part.select(*self._schema.names) for part in parts])

    def _batches_size(self, first: int, last: int) -> int:
        """Bytes of the single batches in this range."""
        folder, files = _folder(self._spark, posixpath.join(self._path, "topic=*", f"{self._batch}=*", "*.parquet"))
        found = ((status.getPath().getParent().getName(), status.getLen()) for status in files.globStatus(folder) or [])
        return sum(size for name, size in found if first <= int(name.removeprefix(f"{self._batch}=")) <= last)

    def _size(self, part: tuple[int, int]) -> int:
        folder, files = _folder(self._spark, self._place(part))
        return files.getContentSummary(folder).getLength()

    def _place(self, part: tuple[int, int]) -> str:
        return posixpath.join(self._merged, f"batches-{part[0]}-{part[1]}")
