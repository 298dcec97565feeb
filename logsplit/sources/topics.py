"""Read topic messages: whole topics, from given offsets, or resuming a group.

Readers work on any envelope DataFrame (``topic, partition, offset, key,
value`` and optionally ``timestamp``), whether read in batch from Parquet or
as a stream. The Kafka helpers render the same choices as options of Spark's
Kafka source.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsplit.operators.ledger import load_offsets
from logsplit.schemas import ENVELOPE, ENVELOPE_COLUMNS

# Kafka's marker for "start at the earliest offset" in startingOffsets.
EARLIEST = -2


def read_topic(raw: DataFrame, topic: str) -> DataFrame:
    """Envelope rows of one topic, repeated deliveries included."""
    return raw.where(F.col("topic") == F.lit(topic))


def envelope(df: DataFrame) -> DataFrame:
    """Keep the envelope columns, dropping the arrival timestamp."""
    return df.select(*ENVELOPE_COLUMNS)


def read_from_offsets(raw: DataFrame, topic: str, starts: DataFrame) -> DataFrame:
    """Rows of ``topic`` at or after each partition's start offset (inclusive).

    ``starts`` has columns ``partition`` and ``start_offset``, at most one row
    per partition, so Spark broadcasts it by its size. A partition missing from ``starts`` is read from its first
    row.
    """
    positions = starts.select(
        F.col("partition").alias("_start_partition"), F.col("start_offset").alias("_start_offset")
    )
    rows = read_topic(raw, topic)
    joined = rows.join(
        positions, rows["partition"] == positions["_start_partition"], "left"
    )
    return joined.where(
        F.col("_start_offset").isNull() | (F.col("offset") >= F.col("_start_offset"))
    ).drop("_start_partition", "_start_offset")


def stored_starts(ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Start offsets a reader group resumes from: its stored positions."""
    return load_offsets(ledger, topic, group_id).select(
        "partition", F.col("until_offset").alias("start_offset")
    )


def resume_topic(raw: DataFrame, ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Continue a reader group from its stored positions, else from the beginning.

    With no stored position for the pair, ``stored_starts`` is empty and the
    result is the whole topic.
    """
    return read_from_offsets(raw, topic, stored_starts(ledger, topic, group_id))


def starting_offsets(ledger: DataFrame, partitions: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Every partition of ``topic`` with the offset a new reader starts at.

    ``partitions`` lists the topic's partitions (see
    ``sources.channels.topic_partitions``). A partition without a stored
    position gets ``-2``, Kafka's earliest marker.
    """
    stored = load_offsets(ledger, topic, group_id).select("partition", "until_offset")
    parts = partitions.where(F.col("topic") == F.lit(topic)).select("topic", "partition")
    return parts.join(stored, "partition", "left").select(
        "topic",
        "partition",
        F.coalesce(F.col("until_offset"), F.lit(EARLIEST).cast("bigint")).alias("start_offset"),
    )


def starting_offsets_json(rows: list[tuple[str, int, int]]) -> str:
    """Render ``(topic, partition, start_offset)`` rows as Kafka startingOffsets JSON.

    Kafka's source needs every partition listed; ``starting_offsets`` provides
    one row per partition, bounded by the topic's partition count.
    """
    spec: dict[str, dict[str, int]] = {}
    for topic, partition, offset in rows:
        spec.setdefault(topic, {})[str(int(partition))] = int(offset)
    return json.dumps(spec, sort_keys=True)


def kafka_source_options(bootstrap_servers: str, topic: str, starting: str = "latest") -> dict[str, str]:
    """Options of Spark's Kafka source for one topic.

    ``starting`` is ``"latest"``, ``"earliest"`` or startingOffsets JSON.
    Offsets are tracked by the query's checkpoint, not by Kafka commits. A
    query whose next offsets have expired fails rather than skipping them.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream a Kafka topic as envelope rows with string key and value.

    Needs Spark's Kafka connector on the classpath.
    """
    return (
        spark.readStream.format("kafka")
        .options(**options)
        .load()
        .select(
            "topic",
            "partition",
            "offset",
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "timestamp",
        )
    )


def stream_path(path: str) -> str:
    """Path for the file stream source: folders as they are, a single file as a glob.

    The file source lists a path as a folder; a glob naming exactly one file
    lets a lone Parquet file be streamed too.
    """
    from pathlib import PurePosixPath

    name = PurePosixPath(path).name
    if not name.endswith(".parquet"):
        return path
    return str(PurePosixPath(path).with_name(f"{name[:-1]}[{name[-1]}]"))


def read_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream envelope rows from Parquet files as they land in ``path``."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))
