"""Jobs over the offset ledger and topic positions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsplit.operators import encode
from logsplit.operators import ledger as L
from logsplit.operators import positions as P
from logsplit.plans.split_jobs import INPUT_TOPIC, SPLITTER_GROUP, records
from logsplit.plans.workspace import new_workspace
from logsplit.sources import tables
from logsplit.sources.arrival_index import IndexedMessages
from logsplit.sources.channels import INPUT_ROUTE, output_topics, topic_partitions
from logsplit.sources.sinks import FileMessageSink
from logsplit.sources import topics as T

# Audit time of positions_as_of: the start of the fourth day of the log week.
AUDIT_TIME = datetime(2026, 3, 5, 0, 0, 0, tzinfo=timezone.utc)


def read_topic(spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """Envelope rows of one topic, repeated deliveries included."""
    return T.envelope(T.read_topic(tables.raw_log(spark, data_dir), topic))


def read_from_offsets(
    spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC, starts: DataFrame | None = None
) -> DataFrame:
    """Rows of ``topic`` from given start offsets; by default the splitter's stored positions."""
    if starts is None:
        starts = T.stored_starts(tables.offset_ledger(spark, data_dir), topic, SPLITTER_GROUP)
    return T.envelope(T.read_from_offsets(tables.raw_log(spark, data_dir), topic, starts))


def resume_topic(
    spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC, group_id: str = SPLITTER_GROUP
) -> DataFrame:
    """Continue a reader group from its stored positions, else from the beginning."""
    raw = tables.raw_log(spark, data_dir)
    return T.envelope(T.resume_topic(raw, tables.offset_ledger(spark, data_dir), topic, group_id))


def read_from_time(
    spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC, time: datetime = datetime(2026, 3, 6, tzinfo=timezone.utc)
) -> DataFrame:
    """Rows of ``topic`` from each partition's first arrival at ``time`` or later, by an index of arrivals."""
    stored = IndexedMessages(spark, new_workspace(spark, "read_from_time"))
    stored.add(tables.raw_log(spark, data_dir))
    return T.envelope(stored.read_from(topic, time))


def starting_offsets_map(
    spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC, group_id: str = SPLITTER_GROUP
) -> DataFrame:
    """Every configured partition with the offset a new reader starts at (-2: earliest)."""
    partitions = topic_partitions(tables.channels(spark, data_dir), topic=topic)
    return T.starting_offsets(tables.offset_ledger(spark, data_dir), partitions, topic, group_id)


def offset_ranges(spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """Offset range per partition of a batch: here every stored row of the topic."""
    return L.offset_ranges(T.read_topic(tables.raw_log(spark, data_dir), topic))


def save_offsets(
    spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC, group_id: str = SPLITTER_GROUP
) -> DataFrame:
    """Publish a batch, here the whole topic, then record its ranges as one save; returns the ledger after it.

    The ledger is copied into a fresh table under the checkpoint folder and
    the save is appended there; the result is read back from that table.
    """
    ledger_in = tables.offset_ledger(spark, data_dir).select(*L.LEDGER_COLUMNS)
    work = new_workspace(spark, "save_offsets")
    table = work + "/offset_ledger"
    ledger_in.write.mode("overwrite").parquet(table)
    ledger = spark.read.parquet(table)
    messages = encode.route_logs(records(spark, data_dir, topic), output_topics(tables.channels(spark, data_dir)))
    FileMessageSink(work + "/messages").write(messages, 0)
    # Only now is the batch done: a failure above leaves the stored positions as they were.
    ranges = L.offset_ranges(T.read_topic(tables.raw_log(spark, data_dir), topic))
    seq = L.next_commit_seq(ledger)
    saved_at = datetime.now(timezone.utc)
    L.save_rows(ranges, group_id, seq, saved_at).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def load_offsets(
    spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC, group_id: str = SPLITTER_GROUP
) -> DataFrame:
    """Stored next offset per partition of one reader group."""
    return L.load_offsets(tables.offset_ledger(spark, data_dir), topic, group_id)


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partition's current ledger row, written as the new ledger table.

    The compacted rows are computed from a copy of the ledger under the
    checkpoint folder, cut from their lineage with ``checkpoint()``, and then
    replace that copy.
    """
    table = new_workspace(spark, "compact_ledger") + "/offset_ledger"
    tables.offset_ledger(spark, data_dir).select(*L.LEDGER_COLUMNS).write.parquet(table)
    compacted = L.compact_ledger(spark.read.parquet(table)).checkpoint(eager=True)
    compacted.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def ledger_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.ledger_rewinds(tables.offset_ledger(spark, data_dir))


def positions_as_of(
    spark: SparkSession,
    data_dir: str,
    topic: str = INPUT_TOPIC,
    group_id: str = SPLITTER_GROUP,
    as_of: datetime = AUDIT_TIME,
) -> DataFrame:
    return L.positions_as_of(tables.offset_ledger(spark, data_dir), topic, group_id, as_of)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group's stored position trails the end of each partition.

    Per-partition bounds and stored positions are one row per partition. The
    backlog, distinct stored offsets at or above the position, is counted
    from offset bitmaps (see ``ledger.count_in_ranges``), so no message-level
    distinct is shuffled.
    """
    raw = tables.raw_log(spark, data_dir)
    ledger = tables.offset_ledger(spark, data_dir)
    pairs = ledger.select("topic", "group_id").distinct()
    partitions = topic_partitions(tables.channels(spark, data_dir)).select("topic", "partition")
    grid = pairs.join(partitions, "topic")
    bounds = L.partition_bounds(raw)
    stored = L.current_positions(ledger).withColumnRenamed("until_offset", "position")
    state = grid.join(stored, ["topic", "group_id", "partition"], "left").join(
        bounds, ["topic", "partition"], "left"
    )
    keys = ["topic", "group_id", "partition"]
    unread = state.where(F.col("end_offset").isNotNull()).select(
        *keys,
        F.coalesce(F.col("position"), F.col("first_offset")).alias("lo"),
        F.col("end_offset").alias("hi"),
    )
    backlog = L.count_in_ranges(raw, unread, keys)
    lag = (
        F.when(F.col("end_offset").isNull(), F.lit(0))
        .when(F.col("position").isNull(), F.col("end_offset") - F.col("first_offset"))
        .otherwise(F.col("end_offset") - F.col("position"))
    )
    return state.join(backlog, keys, "left").select(
        "topic",
        "group_id",
        F.col("partition").cast("int").alias("partition"),
        "end_offset",
        "position",
        lag.cast("bigint").alias("lag_offsets"),
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("backlog_rows"),
    )


def commit_coverage(
    spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC, group_id: str = SPLITTER_GROUP
) -> DataFrame:
    raw = tables.raw_log(spark, data_dir)
    return L.commit_coverage(raw, tables.offset_ledger(spark, data_dir), topic, group_id)


def ledger_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored position checked against the offsets actually held."""
    stored = L.current_positions(tables.offset_ledger(spark, data_dir))
    bounds = L.partition_bounds(tables.raw_log(spark, data_dir))
    status = (
        F.when(F.col("end_offset").isNull(), F.lit("no_data"))
        .when(F.col("until_offset") > F.col("end_offset"), F.lit("ahead"))
        .when(F.col("until_offset") < F.col("first_offset"), F.lit("before_first"))
        .otherwise(F.lit("ok"))
    )
    return stored.join(bounds, ["topic", "partition"], "left").select(
        "topic", "group_id", "partition", "until_offset", "first_offset", "end_offset", status.alias("status")
    )


def dedup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dedup_positions(tables.raw_log(spark, data_dir))


def resent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.resent_payloads(tables.raw_log(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.offset_gaps(tables.raw_log(spark, data_dir))


def top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_keys(tables.raw_log(spark, data_dir))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    partitions = topic_partitions(tables.channels(spark, data_dir), route=INPUT_ROUTE)
    return P.partition_skew(tables.raw_log(spark, data_dir), partitions)
