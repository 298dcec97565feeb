"""Jobs that decode, validate, split, encode and route the input topic."""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from logsplit.operators import decode, encode, split
from logsplit.plans.workspace import new_workspace
from logsplit.sources import tables
from logsplit.sources.channels import output_topics
from logsplit.sources.sinks import REJECTS_SCHEMA, FileMessageSink, read_batch_files, write_batch_files
from logsplit.sources.topics import read_topic

# The input topic and reader group of the splitter.
INPUT_TOPIC = "app_log"
SPLITTER_GROUP = "log_splitter"


def records(spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """Decoded records of every message of ``topic``, repeated deliveries included."""
    return decode.decode_records(read_topic(tables.raw_log(spark, data_dir), topic))


def decode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections present and array sizes of each message that is a JSON object."""
    return decode.section_flags(records(spark, data_dir))


def validate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """First reason each message cannot be processed, or null when valid."""
    return decode.reasons(records(spark, data_dir))


def coerce_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """User id, new-user flag, event time and dwell time of valid non-error records."""
    return decode.coerced_fields(records(spark, data_dir))


def quarantine_log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the messages of valid records and write the others to a rejects table, which is returned.

    A rejected message is kept whole, with its first failing reason.
    """
    work = new_workspace(spark, "quarantine_log_split")
    topics = output_topics(tables.channels(spark, data_dir))
    decoded = decode.with_rejected_text(records(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        FileMessageSink(posixpath.join(work, "messages")).write(encode.route_logs(decoded, topics), 0)
        write_batch_files(decode.rejects(decoded), posixpath.join(work, "rejects"), 0)
    finally:
        decoded.unpersist()
    return read_batch_files(spark, posixpath.join(work, "rejects"), REJECTS_SCHEMA)


def error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.error_rows(records(spark, data_dir))


def common_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.common_context(records(spark, data_dir))


def page_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.page_rows(records(spark, data_dir))


def display_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.display_rows(records(spark, data_dir))


def action_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.action_rows(records(spark, data_dir))


def start_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.start_rows(records(spark, data_dir))


def fanout_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.fanout_counts(records(spark, data_dir))


def silent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.silent_rows(records(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.encoded_messages(records(spark, data_dir))


def route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(topic, value)`` row per message the splitter publishes."""
    topics = output_topics(tables.channels(spark, data_dir))
    return encode.route_logs(records(spark, data_dir), topics)
