"""Publish rejected messages that can be repaired, each exactly once.

A run works on the rejects whose position isn't recorded yet. It publishes their messages
under the number of the run, and records the positions afterwards. A run that failed in
between has recorded nothing: the next one has the same number and replaces its messages.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsplit.operators import decode, encode
from logsplit.operators.repair import repaired_messages
from logsplit.plans.split_jobs import quarantine_log_split
from logsplit.plans.workspace import new_workspace
from logsplit.schemas import ENVELOPE
from logsplit.sources import tables
from logsplit.sources.channels import output_topics
from logsplit.sources.sinks import REJECTS_SCHEMA, read_batch_files, write_batch_files

POSITION = ["topic", "partition", "offset"]
PUBLISHED = T.StructType([ENVELOPE[name] for name in ("partition", "offset", "topic", "value")])
_RECORDED = T.StructType([ENVELOPE[name] for name in POSITION]).add("batch_id", "integer")


def repair_rejects(spark: SparkSession, rejects: DataFrame, topics: dict[str, str], folder: str) -> int:
    """Publish what can be repaired to ``folder``; returns how many positions this run repaired.

    ``published`` there holds the messages and ``left`` the rejects that can't be repaired, as
    they came and with their reason.
    """
    recorded = read_batch_files(spark, posixpath.join(folder, "positions"), _RECORDED)
    run = recorded.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).head()[0]
    open_rejects = rejects.dropDuplicates(POSITION).join(recorded, POSITION, "left_anti")
    kept = open_rejects.withColumns({"rejected": F.col("value"), "first_reason": F.col("reason")}).drop("reason")
    records = decode.decode_records(repaired_messages(kept)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        messages = encode.routed_messages(records, keep=["partition", "offset"])
        messages = messages.select("partition", "offset", encode.topic_for_route(topics).alias("topic"), "value")
        write_batch_files(messages, posixpath.join(folder, "published"), run, ["topic"])
        left = records.where(F.col("reason").isNotNull()).select(
            *POSITION, "key", F.col("rejected").alias("value"), F.col("first_reason").alias("reason")
        )
        left.write.mode("overwrite").parquet(posixpath.join(folder, f"left-{run}"))
        repaired = decode.valid_records(records).select(*POSITION)
        write_batch_files(repaired, posixpath.join(folder, "positions"), run)
        return repaired.count()
    finally:
        records.unpersist()


def unrepaired(spark: SparkSession, folder: str, run: int) -> DataFrame:
    """The rejects that run left as they are."""
    return spark.read.schema(REJECTS_SCHEMA).parquet(posixpath.join(folder, f"left-{run}"))


def repair_rejected_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the rejects of the input topic twice; everything published, with its message's position.

    The second run finds nothing left to publish.
    """
    folder = new_workspace(spark, "repair_rejected_logs")
    topics, rejects = output_topics(tables.channels(spark, data_dir)), quarantine_log_split(spark, data_dir)
    for _ in range(2):
        repair_rejects(spark, rejects, topics, folder)
    return read_batch_files(spark, posixpath.join(folder, "published"), PUBLISHED)
