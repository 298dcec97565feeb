"""Start reading a topic at a time of arrival, without reading what was stored before.

Messages are stored in order of topic, partition and offset. An index beside them holds
the latest arrival in each block of offsets. The first block with an arrival at the chosen
time or later holds the partition's start, so only that block is searched. Reading then
asks for each partition's offsets from its start, and Parquet skips the files, row groups
and pages before them.
"""

from __future__ import annotations

import posixpath
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsplit.schemas import ENVELOPE
from logsplit.sources.sinks import path_exists

#: Offsets that one row of the index stands for.
INDEX_BLOCK = 4096
_INDEX = T.StructType([ENVELOPE["topic"], ENVELOPE["partition"]]).add("block", "long").add("latest", "timestamp")


class IndexedMessages:
    """Messages stored under ``path`` with an index of their arrival times."""

    def __init__(self, spark: SparkSession, path: str, block: int = INDEX_BLOCK):
        self._spark, self._path, self._block = spark, path, block

    def add(self, messages: DataFrame) -> None:
        """Store more messages and extend the index by them.

        The index goes first: entries without messages only cost a search.
        """
        block = F.expr(f"offset div {self._block}").alias("block")
        latest = messages.groupBy("topic", "partition", block).agg(F.max("timestamp").alias("latest"))
        latest.select(*_INDEX.names).write.mode("append").parquet(posixpath.join(self._path, "index"))
        ordered = messages.repartitionByRange("topic", "partition", "offset")
        ordered = ordered.sortWithinPartitions("topic", "partition", "offset").select(*ENVELOPE.names)
        ordered.write.mode("append").parquet(posixpath.join(self._path, "messages"))

    def read(self) -> DataFrame:
        """All messages."""
        return self._table("messages", ENVELOPE)

    def starts(self, topic: str, time: datetime) -> dict[int, int]:
        """Each partition's first offset that arrived at ``time`` or later; none for a partition without one.

        This is one number for each partition of the topic.
        """
        late = self._table("index", _INDEX).where((F.col("topic") == topic) & (F.col("latest") >= F.lit(time)))
        blocks = late.groupBy("partition").agg(F.min("block").alias("block")).collect()
        ranges = {row["partition"]: (row["block"] * self._block, (row["block"] + 1) * self._block) for row in blocks}
        inside = [F.col("offset").between(low, high - 1) & (F.col("partition") == at) for at, (low, high) in ranges.items()]
        rows = self._rows(topic, inside).where(F.col("timestamp") >= F.lit(time))
        return dict(map(tuple, rows.groupBy("partition").agg(F.min("offset")).collect()))

    def read_from(self, topic: str, time: datetime) -> DataFrame:
        """The topic's messages from each partition's start on, whatever their own time of arrival."""
        starts = self.starts(topic, time)
        return self._rows(topic, [(F.col("partition") == at) & (F.col("offset") >= start) for at, start in starts.items()])

    def _rows(self, topic: str, parts: list[Column]) -> DataFrame:
        chosen = reduce(lambda a, b: a | b, parts, F.lit(False))
        return self.read().where((F.col("topic") == topic) & chosen)

    def _table(self, name: str, schema: T.StructType) -> DataFrame:
        path = posixpath.join(self._path, name)
        if not path_exists(self._spark, path):
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(path)
