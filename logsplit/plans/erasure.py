"""Erase everything that given devices sent, from the raw messages and from all that was split from them.

The split outputs are stored with the position of the message that each row stems from.
So rows that name no device, such as errors, are found too.
"""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsplit.operators import decode
from logsplit.operators.ledger import offset_bitmaps, without_positions
from logsplit.plans.backfill import BACKFILL_OUTPUTS, STORED, all_output_rows
from logsplit.plans.split_jobs import INPUT_TOPIC
from logsplit.plans.workspace import new_workspace
from logsplit.schemas import ENVELOPE
from logsplit.sources import tables
from logsplit.sources.topics import read_topic
from logsplit.sources.versions import VersionedTable

POSITION = ["topic", "partition", "offset"]
SOURCE = [f"source_{name}" for name in POSITION]
#: The six split outputs, each row with its message's position.
TRACED = T.StructType([T.StructField(f"source_{name}", ENVELOPE[name].dataType) for name in POSITION] + STORED.fields)

#: Ids that JSON text holds as they are, unless one of their characters is written as ``\u00..``.
_PLAIN_ID = re.compile(r"[A-Za-z0-9_.:-]+")


@dataclass(frozen=True)
class StoredLog:
    """Raw messages and the outputs split from them."""

    raw: VersionedTable
    outputs: VersionedTable


def traced_outputs(messages: DataFrame) -> DataFrame:
    """The rows of the six outputs with the position of their message."""
    source = [F.col(name).alias(f"source_{name}") for name in POSITION]
    return all_output_rows(decode.decode_records(messages), source)


def store_log(spark: SparkSession, raw: DataFrame, folder: str, topic: str = INPUT_TOPIC) -> StoredLog:
    """Store the messages of all topics, and the outputs of ``topic``, in a new folder."""
    log = StoredLog(
        VersionedTable(spark, posixpath.join(folder, "raw"), ENVELOPE),
        VersionedTable(spark, posixpath.join(folder, "outputs"), TRACED),
    )
    log.raw.replace(raw)
    log.outputs.replace(traced_outputs(read_topic(log.raw.read(), topic)), partition_by=("output",))
    return log


def may_name(text: Column, devices: list[str]) -> Column:
    """False for messages whose text can't name any of the devices, which is told without decoding it."""
    if not all(_PLAIN_ID.fullmatch(device) for device in devices if device is not None):
        return F.lit(True)
    ids = F.array(*map(F.lit, devices)).cast("array<string>")
    return F.exists(ids, lambda device: F.contains(text, device)) | F.contains(text, F.lit("\\u00"))


def sent_by(messages: DataFrame, devices: list[str]) -> DataFrame:
    """Positions of the messages that any of the devices sent, once for each message.

    The device is the message's key or its record's ``common.mid``, also in error records
    and invalid ones. Text that is no JSON object counts when it holds the id in quotes.
    """
    ids = F.array(*map(F.lit, devices)).cast("array<string>")
    messages = messages.where(F.array_contains(ids, F.col("key")) | may_name(F.col("value"), devices))
    broken = F.col("reason") == "malformed_json"
    named = F.exists(ids, lambda device: F.contains("value", F.concat(F.lit('"'), device, F.lit('"'))))
    signs = [F.array_contains(ids, F.col("key")), F.array_contains(ids, F.col("common.mid")), broken & named]
    mine = F.lit(False)
    for sign in signs:
        mine = mine | F.coalesce(sign, F.lit(False))
    return decode.decode_records(messages).where(mine).select(*POSITION)


def erase_devices(spark: SparkSession, log: StoredLog, devices: list[str]) -> DataFrame:
    """Replace the stored tables by versions without the devices' rows; rows removed and kept for each.

    The raw messages go last: after a failure they still tell what to erase, so the job
    can simply run again. Versions that this run wrote itself are deleted once they are
    replaced; older ones are for their owner to delete.
    """
    # One bit for each position: few enough for every task, however many messages a device sent.
    positions = posixpath.join(new_workspace(spark, "erasure"), "positions")
    bitmaps = offset_bitmaps(sent_by(log.raw.read(), devices))
    bitmaps.write.parquet(positions)
    erased = spark.read.schema(bitmaps.schema).parquet(positions)
    before = _counts(log).withColumnRenamed("rows", "before").collect()

    log.outputs.replace(without_positions(log.outputs.read(), erased, SOURCE), partition_by=("output",))
    log.raw.replace(without_positions(log.raw.read(), erased, POSITION))
    log.outputs.drop_older()
    log.raw.drop_older()

    kept = {row["output"]: row["rows"] for row in _counts(log).collect()}
    held = {row["output"]: row["before"] for row in before}
    rows = [(name, held.get(name, 0) - kept.get(name, 0), kept.get(name, 0)) for name in ["raw", *BACKFILL_OUTPUTS]]
    return spark.createDataFrame(rows, "output STRING, removed BIGINT, kept BIGINT")


def _counts(log: StoredLog) -> DataFrame:
    outputs = log.outputs.read().groupBy("output").agg(F.count("*").alias("rows"))
    return outputs.unionByName(log.raw.read().agg(F.lit("raw").alias("output"), F.count("*").alias("rows")))


def erase_device_data(
    spark: SparkSession, data_dir: str, devices: tuple[str, ...] = ("mid_7", "mid_1000", "mid_1001")
) -> DataFrame:
    """Carry out an erasure request on a stored copy of all messages and the tables split from them."""
    log = store_log(spark, tables.raw_log(spark, data_dir), new_workspace(spark, "erase_device_data"))
    return erase_devices(spark, log, list(devices))
