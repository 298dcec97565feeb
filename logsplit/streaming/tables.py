"""Stream the input topic into typed tables or a topic-partitioned folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsplit.operators import decode, encode
from logsplit.plans.backfill import BACKFILL_OUTPUTS, all_output_rows, read_output
from logsplit.sources.sinks import FileMessageSink, write_batch_files


def start_typed_tables(
    messages: DataFrame, topic: str, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each batch's page, display, action, start, error and rejected rows.

    Each batch is decoded once and its six outputs are written in one pass,
    partitioned by output and batch id. The batch's folders are overwritten
    dynamically, so a batch replayed after a failure replaces its own rows and
    a restart on the same checkpoint neither loses nor doubles rows.
    """
    rows = messages.where(F.col("topic") == F.lit(topic))

    def run(batch: DataFrame, batch_id: int) -> None:
        outputs = all_output_rows(decode.decode_records(batch))
        write_batch_files(outputs, out_dir, batch_id, ["output"])

    return (
        rows.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def read_typed_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One table written by ``start_typed_tables``, with exactly its own columns."""
    if name not in BACKFILL_OUTPUTS:
        raise ValueError(f"unknown table {name!r}")
    return read_output(spark, out_dir, name)


def start_routed_files(
    messages: DataFrame,
    topic: str,
    routes_to_topics: dict[str, str],
    out_dir: str,
    rejects_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream routed messages into Parquet folders partitioned by output topic, and invalid records into another.

    A batch that is replayed after a failure replaces its own files in both, so
    output is exactly once across restarts without a ledger.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        records = decode.with_rejected_text(decode.decode_records(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_files(decode.rejects(records), rejects_dir, batch_id)
            FileMessageSink(out_dir).write(encode.route_logs(records, routes_to_topics), batch_id)
        finally:
            records.unpersist()

    return (
        messages.where(F.col("topic") == F.lit(topic))
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )
