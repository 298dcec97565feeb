"""Streaming monitors: exact position de-duplication and per-minute route counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from logsplit.functions.time import minute_start
from logsplit.operators import decode, encode
from logsplit.sources.sinks import read_batch_files, write_batch_files

# Offsets per state entry of the de-duplicator: one bit each, 8 KiB per entry.
DEDUP_BLOCK = 65536

POSITION_ROWS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def _seen_bitmap_filter(block: int):
    # Built inside a function so the state function ships to Python workers
    # by value.
    def emit_unseen(key, batches, state):
        import numpy as np

        if state.exists:
            seen = np.frombuffer(state.get[0], dtype=np.uint8).copy()
        else:
            seen = np.zeros(block // 8, dtype=np.uint8)
        base = int(key[2]) * block
        for pdf in batches:
            pdf = pdf.drop_duplicates(subset=["offset"])
            idx = pdf["offset"].to_numpy(dtype=np.int64) - base
            byte = idx >> 3
            bit = (np.uint8(1) << (idx & 7).astype(np.uint8)).astype(np.uint8)
            fresh = (seen[byte] & bit) == 0
            np.bitwise_or.at(seen, byte[fresh], bit[fresh])
            out = pdf[fresh]
            if len(out):
                yield out[["topic", "partition", "offset", "key", "value", "timestamp"]]
        state.update((seen.tobytes(),))

    return emit_unseen


def dedup_position_stream(messages: DataFrame, block: int = DEDUP_BLOCK) -> DataFrame:
    """Emit each (topic, partition, offset) once, however late a repeat arrives.

    The state keeps one bit per offset: a bitmap per ``(topic, partition,
    offset block)``. State stays about an eighth of a byte per position
    whatever the arrival order, no watermark can drop a late row, and a hot
    partition spreads over many state keys.
    """
    keyed = messages.select(
        "topic", "partition", "offset", "key", "value", "timestamp",
        F.floor(F.col("offset") / block).alias("_block"),
    )
    return keyed.groupBy("topic", "partition", "_block").applyInPandasWithState(
        _seen_bitmap_filter(block),
        outputStructType=POSITION_ROWS,
        stateStructType="seen BINARY",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def route_counts(messages: DataFrame, topic: str) -> DataFrame:
    """Running count of published messages per arrival minute and route.

    No watermark: a late message still updates its minute. State is one
    count per (minute, route).
    """
    records = decode.decode_records(messages.where(F.col("topic") == F.lit(topic)))
    routed = encode.routed_messages(records, keep=["timestamp"])
    return routed.groupBy(minute_start(F.col("timestamp")).alias("window_start"), "route").agg(
        F.count("*").alias("messages")
    )


def start_route_counts(
    messages: DataFrame, topic: str, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write the counts each trigger updated, one batch-id folder per trigger."""
    counts = route_counts(messages, topic)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch_files(batch, out_dir, batch_id)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def latest_route_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count per (window_start, route): the row of the latest trigger."""
    schema = T.StructType.fromDDL("window_start TIMESTAMP, route STRING, messages BIGINT, batch_id BIGINT")
    rows = read_batch_files(spark, out_dir, schema)
    return rows.groupBy("window_start", "route").agg(
        F.max_by("messages", "batch_id").alias("messages")
    )


