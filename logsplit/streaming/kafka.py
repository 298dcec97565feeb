"""The splitter wired to Kafka: resume a reader group and publish to output topics.

Needs Spark's Kafka connector on the classpath. A new checkpoint starts each
partition at the group's stored position (Kafka's earliest marker where none
is stored); afterwards the checkpoint alone decides where reading resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logsplit.sources.channels import output_topics, topic_partitions
from logsplit.sources.sinks import KafkaMessageSink
from logsplit.sources.topics import (
    kafka_source_options,
    read_kafka_stream,
    starting_offsets,
    starting_offsets_json,
)
from logsplit.streaming.splitter import FAIL, SplitterSettings, read_ledger, start_splitter


def kafka_starting_offsets(ledger: DataFrame, channels: DataFrame, topic: str, group_id: str) -> str:
    """startingOffsets JSON naming every partition of ``topic``.

    One row per configured partition reaches the driver, bounded by the
    topic's partition count.
    """
    partitions = topic_partitions(channels, topic=topic)
    rows = starting_offsets(ledger, partitions, topic, group_id).collect()
    return starting_offsets_json([(r.topic, r.partition, r.start_offset) for r in rows])


def start_kafka_splitter(
    spark: SparkSession,
    bootstrap_servers: str,
    channels: DataFrame,
    ledger_path: str,
    checkpoint: str,
    topic: str,
    group_id: str,
    on_invalid: str = FAIL,
    rejects_path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run the splitter from Kafka to Kafka, saving positions to the ledger table."""
    ledger = read_ledger(spark, ledger_path)
    starting = kafka_starting_offsets(ledger, channels, topic, group_id)
    messages = read_kafka_stream(spark, kafka_source_options(bootstrap_servers, topic, starting))
    settings = SplitterSettings(
        topic=topic,
        group_id=group_id,
        routes_to_topics=output_topics(channels),
        checkpoint=checkpoint,
        ledger_path=ledger_path,
        sink=KafkaMessageSink(bootstrap_servers),
        on_invalid=on_invalid,
        rejects_path=rejects_path,
        trigger=trigger or {"processingTime": "5 seconds"},
    )
    return start_splitter(spark, messages, settings)
