"""Publish routed messages to a folder with one subfolder per output topic."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsplit.operators import encode
from logsplit.plans.split_jobs import records
from logsplit.plans.workspace import new_workspace
from logsplit.schemas import ROUTES
from logsplit.sources import tables
from logsplit.sources.channels import output_topics
from logsplit.sources.sinks import FileMessageSink, KeyedFileSink


def write_topic(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """Publish every routed message without a key; read the folder back.

    The batch is written twice under the same batch id: the second write
    replaces the first instead of adding copies. It takes the messages from
    the first, so that they are decoded and encoded once. Spark replaces the
    files only when all new ones are written.
    """
    messages = encode.route_logs(records(spark, data_dir), output_topics(tables.channels(spark, data_dir)))
    sink = FileMessageSink(posixpath.join(new_workspace(spark, "write_topic"), "messages"))
    sink.write(messages, batch_id)
    sink.write(sink.read(spark).drop("key"), batch_id)
    return sink.read(spark)


def write_topic_keyed(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """Publish messages keyed by device id, so a device's messages share a partition per topic."""
    channels = tables.channels(spark, data_dir)
    messages = encode.keyed_messages(records(spark, data_dir), output_topics(channels))
    counts = channels.where(F.col("route").isin(ROUTES)).select("topic", "partition_count")
    sink = KeyedFileSink(posixpath.join(new_workspace(spark, "write_topic_keyed"), "messages"), counts)
    sink.write(messages, batch_id)
    return sink.read(spark)
