"""The continuous log splitter: read, split, publish, then save positions.

Each micro-batch runs through ``foreachBatch``:

1. decode and validate the batch's messages once (the batch is persisted);
2. in ``fail`` mode (the default), stop on the first invalid record before
   anything of the batch is published; in ``quarantine`` mode, divert invalid
   records whole to a rejects table;
3. publish every message of the valid records through the sink;
4. only then append one save to the offset ledger: one row per partition the
   batch covers, ``until_offset`` one past its largest offset.

Progress is kept twice. The streaming checkpoint is authoritative for
recovery: a batch that fails before its commit is replayed under the same
batch id, and file sinks replace that batch's files. The ledger is the
queryable record for audits, lag and replays. Its ``commit_seq`` is a base
fixed when the checkpoint is created plus the batch id, so a replayed batch
writes the same save and a save that already exists is not appended twice.
The start positions chosen from the ledger when the checkpoint is created are
stored beside it, so a restart applies the same start.

Each save adds a small file to the ledger, so the splitter itself compacts it from
time to time, between batches: each partition's current row goes into a new version
of the ledger, and further saves are added to that. Readers of the version before
go on undisturbed.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsplit.operators import decode, encode
from logsplit.operators import ledger as L
from logsplit.schemas import LEDGER
from logsplit.sources.sinks import path_exists, write_batch_files
from logsplit.sources.versions import VersionedTable

FAIL = "fail"
QUARANTINE = "quarantine"

_START_STORE = "logsplit_start_positions"
_BASE_STORE = "logsplit_commit_base"


class InvalidRecordError(RuntimeError):
    """Raised in fail mode when a batch holds a record that cannot be processed."""


@dataclass
class SplitterSettings:
    """What one splitter run reads, where it publishes and how it keeps progress."""

    topic: str
    group_id: str
    routes_to_topics: dict[str, str]
    checkpoint: str
    ledger_path: str
    sink: object
    on_invalid: str = FAIL
    rejects_path: str | None = None
    trigger: dict = field(default_factory=lambda: {"processingTime": "5 seconds"})
    # Start positions (partition, start_offset) for a new checkpoint; by
    # default the pair's stored positions in the ledger.
    initial_starts: DataFrame | None = None
    # Whether messages carry their device's id as key.
    keyed: bool = False
    # Batches between two compactions of the ledger; None leaves it to others.
    compact_every: int | None = 200

    def __post_init__(self):
        if self.on_invalid not in (FAIL, QUARANTINE):
            raise ValueError(f"on_invalid must be {FAIL!r} or {QUARANTINE!r}")
        if self.on_invalid == QUARANTINE and not self.rejects_path:
            raise ValueError("quarantine mode needs rejects_path")


def ledger_table(spark: SparkSession, ledger_path: str) -> VersionedTable:
    """The splitter's own ledger; one running splitter may write to it."""
    return VersionedTable(spark, ledger_path, LEDGER)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger table, or an empty one when none has been written yet."""
    return ledger_table(spark, ledger_path).read()


def compact(spark: SparkSession, ledger_path: str) -> None:
    """Replace the ledger by each partition's current row; no stored position changes."""
    ledger = ledger_table(spark, ledger_path)
    ledger.replace(L.compact_ledger(ledger.read()))


def pinned_start(spark: SparkSession, settings: SplitterSettings) -> tuple[DataFrame, int]:
    """Start positions and commit base of this checkpoint, chosen once at creation.

    On first start they come from the ledger (stored positions of the pair;
    the next free ``commit_seq``) and are written beside the checkpoint; later
    starts read them back.
    """
    starts_path = posixpath.join(settings.checkpoint, _START_STORE)
    base_path = posixpath.join(settings.checkpoint, _BASE_STORE)
    if not path_exists(spark, base_path):
        ledger = read_ledger(spark, settings.ledger_path)
        starts = settings.initial_starts
        if starts is None:
            starts = L.load_offsets(ledger, settings.topic, settings.group_id).select(
                "partition", F.col("until_offset").alias("start_offset")
            )
        starts.write.mode("overwrite").parquet(starts_path)
        base = L.next_commit_seq(ledger)
        spark.createDataFrame([(base,)], "commit_base BIGINT").write.mode("overwrite").parquet(base_path)
    base_row = spark.read.parquet(base_path).first()
    return spark.read.parquet(starts_path), int(base_row.commit_base)


def apply_start(stream: DataFrame, starts: DataFrame) -> DataFrame:
    """Drop messages before each partition's start; partitions without one start at their first row.

    ``starts`` holds at most one row per partition of the topic.
    """
    positions = starts.select(
        F.col("partition").alias("_start_partition"), F.col("start_offset").alias("_start_offset")
    )
    joined = stream.join(positions, stream["partition"] == positions["_start_partition"], "left")
    return joined.where(
        F.col("_start_offset").isNull() | (F.col("offset") >= F.col("_start_offset"))
    ).drop("_start_partition", "_start_offset")


def _save_exists(spark: SparkSession, settings: SplitterSettings, commit_seq: int) -> bool:
    pair = L.read_pair(read_ledger(spark, settings.ledger_path), settings.topic, settings.group_id)
    return not pair.where(F.col("commit_seq") == F.lit(commit_seq)).isEmpty()


def process_batch(
    spark: SparkSession,
    settings: SplitterSettings,
    commit_base: int,
    batch: DataFrame,
    batch_id: int,
    replayed: bool = True,
) -> None:
    """Split, publish and record one micro-batch; ``replayed`` tells whether it may have been saved before."""
    records = decode.with_rejected_text(decode.decode_records(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if settings.on_invalid == FAIL:
            bad = records.where(F.col("reason").isNotNull()).select("partition", "offset", "reason").first()
            if bad is not None:
                raise InvalidRecordError(
                    f"batch {batch_id}: partition {bad.partition} offset {bad.offset}: {bad.reason}"
                )
        else:
            write_batch_files(decode.rejects(records), settings.rejects_path, batch_id)
        route = encode.keyed_messages if settings.keyed else encode.route_logs
        settings.sink.write(route(records, settings.routes_to_topics), batch_id)
        commit_seq = commit_base + batch_id
        if not replayed or not _save_exists(spark, settings, commit_seq):
            ranges = L.offset_ranges(records.select("topic", "partition", "offset"))
            saved_at = datetime.now(timezone.utc)
            save = L.save_rows(ranges, settings.group_id, commit_seq, saved_at)
            ledger_table(spark, settings.ledger_path).append(save)
    finally:
        records.unpersist()


def start_splitter(spark: SparkSession, messages: DataFrame, settings: SplitterSettings) -> StreamingQuery:
    """Start the splitter over a streaming envelope DataFrame.

    ``messages`` may carry several topics; only ``settings.topic`` is read.
    """
    starts, base = pinned_start(spark, settings)
    rows = apply_start(messages.where(F.col("topic") == F.lit(settings.topic)), starts)

    unseen = iter([True])

    def run(batch: DataFrame, batch_id: int) -> None:
        # Only the first batch of a run can be one that an earlier run has saved.
        process_batch(spark, settings, base, batch, batch_id, next(unseen, False))
        if settings.compact_every and (batch_id + 1) % settings.compact_every == 0:
            compact(spark, settings.ledger_path)

    return (
        rows.writeStream.foreachBatch(run)
        .option("checkpointLocation", settings.checkpoint)
        .trigger(**settings.trigger)
        .start()
    )
