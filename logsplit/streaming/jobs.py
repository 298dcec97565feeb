"""Streaming jobs of ``(spark, data_dir)``: run, replay and monitor the splitter.

Each run reads ``raw_log.parquet`` of ``data_dir`` through Spark's file stream
source (the same envelope a Kafka source gives), works in a fresh folder under
the session's checkpoint folder, runs until everything available is read
(``availableNow``) and returns what its sink holds. Deployed, the same
functions of ``splitter``, ``tables`` and ``monitors`` run with the default
5-second processing-time trigger and a Kafka source and sink.
"""

from __future__ import annotations

import posixpath
import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsplit.operators import ledger as L
from logsplit.plans.split_jobs import INPUT_TOPIC, SPLITTER_GROUP
from logsplit.plans.workspace import new_workspace
from logsplit.sources import tables
from logsplit.sources.channels import output_topics
from logsplit.sources.sinks import FileMessageSink, KeyedFileSink, read_batch_files
from logsplit.sources.topics import read_file_stream
from logsplit.streaming import monitors, splitter
from logsplit.streaming import tables as stream_tables

RUN_TO_END = {"availableNow": True}


def copy_ledger(spark: SparkSession, data_dir: str, path: str) -> str:
    """Copy the stored ledger into ``path``, the splitter's own ledger table."""
    splitter.ledger_table(spark, path).replace(tables.offset_ledger(spark, data_dir))
    return path


def input_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_file_stream(spark, tables.table_path(data_dir, tables.RAW_LOG), max_files_per_trigger)


def splitter_settings(
    spark: SparkSession,
    data_dir: str,
    work: str,
    on_invalid: str = splitter.QUARANTINE,
    group_id: str = SPLITTER_GROUP,
    initial_starts: DataFrame | None = None,
) -> splitter.SplitterSettings:
    """Settings of a splitter run whose ledger, sink and checkpoint live under ``work``."""
    return splitter.SplitterSettings(
        topic=INPUT_TOPIC,
        group_id=group_id,
        routes_to_topics=output_topics(tables.channels(spark, data_dir)),
        checkpoint=posixpath.join(work, "checkpoint"),
        ledger_path=copy_ledger(spark, data_dir, posixpath.join(work, "offset_ledger")),
        sink=FileMessageSink(posixpath.join(work, "messages")),
        on_invalid=on_invalid,
        rejects_path=posixpath.join(work, "rejects") if on_invalid == splitter.QUARANTINE else None,
        trigger=RUN_TO_END,
        initial_starts=initial_starts,
    )


def _run(spark: SparkSession, data_dir: str, settings: splitter.SplitterSettings) -> None:
    query = splitter.start_splitter(spark, input_stream(spark, data_dir), settings)
    query.awaitTermination()


def run_log_splitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the splitter group from its stored positions and publish every new message.

    Invalid records are quarantined with their reason. Returns the published
    messages as ``topic, value``.
    """
    work = new_workspace(spark, "run_log_splitter")
    settings = replace(splitter_settings(spark, data_dir, work), trigger={"processingTime": "5 seconds"})
    query = splitter.start_splitter(spark, input_stream(spark, data_dir), settings)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return settings.sink.read(spark).select("topic", "value")


def run_keyed_log_splitter(
    spark: SparkSession, data_dir: str, group_id: str = "log_splitter_keyed", work: str | None = None
) -> DataFrame:
    """Publish the input topic keyed by device, so that each output topic has a device in one partition.

    The group reads each partition from its stored position, or from its first row.
    A run with the ``work`` folder of an earlier one goes on where that stopped.
    Returns everything published: ``topic, key, value, partition``.
    """
    work = work or new_workspace(spark, "run_keyed_log_splitter")
    settings = splitter_settings(spark, data_dir, work, group_id=group_id)
    counts = tables.channels(spark, data_dir).select("topic", "partition_count")
    sink = KeyedFileSink(posixpath.join(work, "messages"), counts)
    _run(spark, data_dir, replace(settings, sink=sink, keyed=True))
    return sink.read(spark)


def lower_median_commit(ledger: DataFrame, topic: str, group_id: str) -> int | None:
    """Lower median of the pair's distinct ``commit_seq`` values."""
    seqs = L.read_pair(ledger, topic, group_id).select("commit_seq").distinct()
    row = seqs.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY commit_seq)").alias("m")).first()
    return None if row is None or row.m is None else int(row.m)


def rewind_starts(ledger: DataFrame, topic: str, group_id: str, commit_seq: int) -> DataFrame:
    """Positions of the pair as stored by save ``commit_seq``: later saves ignored."""
    rows = L.read_pair(ledger, topic, group_id).where(F.col("commit_seq") <= F.lit(commit_seq))
    return rows.groupBy("partition").agg(
        F.max_by("until_offset", "commit_seq").alias("start_offset")
    )


def rewind_and_replay(spark: SparkSession, data_dir: str, commit_seq: int | None = None) -> DataFrame:
    """Replay the input topic from the positions stored as of an earlier save.

    Runs under a new checkpoint; its own saves continue ``commit_seq`` above
    the ledger's maximum. By default the save is the lower median of the
    splitter group's saves.
    """
    ledger = tables.offset_ledger(spark, data_dir)
    seq = commit_seq if commit_seq is not None else lower_median_commit(ledger, INPUT_TOPIC, SPLITTER_GROUP)
    starts = rewind_starts(ledger, INPUT_TOPIC, SPLITTER_GROUP, -1 if seq is None else seq)
    work = new_workspace(spark, "rewind_and_replay")
    settings = splitter_settings(spark, data_dir, work, initial_starts=starts)
    _run(spark, data_dir, settings)
    return settings.sink.read(spark).select("topic", "value")


_FAILURE = re.compile(r"batch (\d+): partition (\d+) offset (\d+): (\w+)")

_FAILURE_REPORT = T.StructType(
    [
        T.StructField("failed", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("published_messages", T.LongType()),
        T.StructField("positions_saved", T.LongType()),
    ]
)


def fail_on_invalid(spark: SparkSession, data_dir: str, group_id: str = "log_splitter_strict") -> DataFrame:
    """Run the splitter in its default mode, which stops on the first invalid record.

    The group reads the topic from its stored positions, or from the beginning
    when it has none. Returns one row: whether the run stopped, the batch and
    record that stopped it, and how many messages and ledger rows the run
    left behind (nothing of a failed batch is published or saved).
    """
    work = new_workspace(spark, "fail_on_invalid")
    settings = splitter_settings(spark, data_dir, work, on_invalid=splitter.FAIL, group_id=group_id)
    before = L.read_pair(splitter.read_ledger(spark, settings.ledger_path), INPUT_TOPIC, group_id).count()
    failure = None
    try:
        _run(spark, data_dir, settings)
    except Exception as exc:
        found = _FAILURE.search(str(exc))
        if found is None:
            raise
        failure = found
    published = settings.sink.read(spark).count()
    after = L.read_pair(splitter.read_ledger(spark, settings.ledger_path), INPUT_TOPIC, group_id).count()
    if failure is None:
        row = (False, None, None, None, None, published, after - before)
    else:
        row = (
            True,
            int(failure.group(1)),
            int(failure.group(2)),
            int(failure.group(3)),
            failure.group(4),
            published,
            after - before,
        )
    return spark.createDataFrame([row], _FAILURE_REPORT)


def stream_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input topic into five typed tables and a rejects table; returns the page table."""
    work = new_workspace(spark, "stream_typed_tables")
    out = posixpath.join(work, "tables")
    query = stream_tables.start_typed_tables(
        input_stream(spark, data_dir), INPUT_TOPIC, out, posixpath.join(work, "checkpoint"), RUN_TO_END
    )
    query.awaitTermination()
    return stream_tables.read_typed_table(spark, out, "page")


def route_logs_to_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream routed messages into a topic-partitioned folder, exactly once; read it back."""
    work = new_workspace(spark, "route_logs_to_files_stream")
    out = posixpath.join(work, "messages")
    query = stream_tables.start_routed_files(
        input_stream(spark, data_dir),
        INPUT_TOPIC,
        output_topics(tables.channels(spark, data_dir)),
        out,
        posixpath.join(work, "rejects"),
        posixpath.join(work, "checkpoint"),
        RUN_TO_END,
    )
    query.awaitTermination()
    return FileMessageSink(out).read(spark).select("topic", "value")


def stream_dedup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every topic and emit each position once; returns everything emitted."""
    work = new_workspace(spark, "stream_dedup_positions")
    out = posixpath.join(work, "positions")
    deduped = monitors.dedup_position_stream(input_stream(spark, data_dir))
    query = (
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", posixpath.join(work, "checkpoint"))
        .trigger(**RUN_TO_END)
        .start(out)
    )
    query.awaitTermination()
    return read_batch_files(spark, out, monitors.POSITION_ROWS)


def route_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute published messages per route, updated each trigger; the final counts."""
    work = new_workspace(spark, "route_counts_per_minute")
    out = posixpath.join(work, "counts")
    query = monitors.start_route_counts(
        input_stream(spark, data_dir), INPUT_TOPIC, out, posixpath.join(work, "checkpoint"), RUN_TO_END
    )
    query.awaitTermination()
    return monitors.latest_route_counts(spark, out)
