"""Offset ledger: saved read positions as an append-only table.

Each save appends one row per partition it covers, all sharing one
``commit_seq``; a partition's stored position is ``until_offset`` of its row
with the largest ``commit_seq`` for the ``(topic, group_id)`` pair, even when
that is smaller than earlier values (manual rewinds). ``until_offset`` is the
next offset to read, one past the last one read.

The ledger grows by a few rows per save, far slower than the data; the
aggregations here shuffle only ledger rows. Where a ledger query meets the
message table, the message side is pre-aggregated first (one row per
partition or per offset block) before it is joined.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsplit.schemas import LEDGER_COLUMNS

_PAIR = ["topic", "group_id"]
_KEY = ["topic", "group_id", "partition"]

# Offsets per bucket of Spark's bitmap functions.
BITMAP_BUCKET = 32768


def distinct_saves(ledger: DataFrame) -> DataFrame:
    """Ledger rows, one per (topic, group, partition, commit_seq).

    Rows equal in that key are copies of one save, so any copy may stand.
    """
    return ledger.dropDuplicates(_KEY + ["commit_seq"])


def offset_ranges(batch: DataFrame) -> DataFrame:
    """First offset and one past the last, per (topic, partition) of a batch.

    Every row counts, valid or not: the range describes what was read.
    """
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
    )


def next_commit_seq(ledger: DataFrame) -> int:
    """The ``commit_seq`` for a new save: one above every stored one (0 when empty)."""
    top = ledger.agg(F.max("commit_seq").alias("m")).first()
    return 0 if top is None or top.m is None else int(top.m) + 1


def save_rows(ranges: DataFrame, group_id: str, commit_seq: int, committed_at: datetime) -> DataFrame:
    """Ledger rows of one save: one per range, sharing ``commit_seq``."""
    return ranges.select(
        "topic",
        F.lit(group_id).alias("group_id"),
        F.col("partition").cast("int").alias("partition"),
        F.col("until_offset").cast("bigint").alias("until_offset"),
        F.lit(commit_seq).cast("bigint").alias("commit_seq"),
        F.lit(committed_at).cast("timestamp").alias("committed_at"),
    )


def save_offsets(
    ledger: DataFrame, ranges: DataFrame, group_id: str, committed_at: datetime, commit_seq: int | None = None
) -> DataFrame:
    """The ledger after one save: existing rows unchanged plus the new rows.

    Partitions outside the batch keep their stored position; a smaller
    ``until_offset`` is still written.
    """
    seq = next_commit_seq(ledger) if commit_seq is None else commit_seq
    return ledger.select(*LEDGER_COLUMNS).unionByName(
        save_rows(ranges, group_id, seq, committed_at)
    )


def current_positions(ledger: DataFrame) -> DataFrame:
    """Stored next offset of every (topic, group, partition): the last save wins."""
    return ledger.groupBy(*_KEY).agg(
        F.max_by("until_offset", "commit_seq").alias("until_offset")
    )


def load_offsets(ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Stored next offset per partition for one pair; empty when nothing is stored."""
    pair = ledger.where((F.col("topic") == F.lit(topic)) & (F.col("group_id") == F.lit(group_id)))
    return current_positions(pair)


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """Each (topic, group, partition)'s current row, all columns unchanged."""
    latest = F.max_by(F.struct(*LEDGER_COLUMNS), F.col("commit_seq"))
    return ledger.groupBy(*_KEY).agg(latest.alias("_row")).select("_row.*")


def positions_as_of(ledger: DataFrame, topic: str, group_id: str, as_of: datetime) -> DataFrame:
    """Positions of one pair as they stood at ``as_of``: saves made by then."""
    rows = ledger.where(
        (F.col("topic") == F.lit(topic))
        & (F.col("group_id") == F.lit(group_id))
        & (F.col("committed_at") <= F.lit(as_of).cast("timestamp"))
    )
    return rows.groupBy("partition").agg(
        F.max_by("until_offset", "commit_seq").alias("until_offset"),
        F.max("commit_seq").alias("commit_seq"),
    )


def ledger_rewinds(ledger: DataFrame) -> DataFrame:
    """Saves that moved a partition's stored position backwards."""
    w = Window.partitionBy(*_KEY).orderBy("commit_seq")
    saves = distinct_saves(ledger).withColumn("previous_offset", F.lag("until_offset").over(w))
    return saves.where(F.col("until_offset") < F.col("previous_offset")).select(
        *_KEY,
        "commit_seq",
        "committed_at",
        "previous_offset",
        F.col("until_offset").alias("new_offset"),
        (F.col("previous_offset") - F.col("until_offset")).alias("rewound_by"),
    )


def partition_bounds(raw: DataFrame) -> DataFrame:
    """Smallest offset and one past the largest, per (topic, partition) with rows."""
    return raw.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
    )


def offset_bitmaps(raw: DataFrame) -> DataFrame:
    """Stored offsets as bitmaps: one row per (topic, partition, bucket of 32768 offsets).

    ``bitmap_construct_agg`` combines map-side, so the shuffle carries about
    one bit per stored offset instead of one row per message, and repeated
    deliveries collapse into the same bit. Offsets are shifted by one because
    Spark's bitmap buckets start at value 1.
    """
    v = F.col("offset") + 1
    return (
        raw.select(
            "topic",
            "partition",
            F.bitmap_bucket_number(v).alias("_bucket"),
            F.bitmap_bit_position(v).alias("_bit"),
        )
        .groupBy("topic", "partition", "_bucket")
        .agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    )


def bits_below(bitmap: Column, position: Column) -> Column:
    """Set bits of a bitmap before ``position`` (0 counts none)."""
    whole = F.floor(position / 8).cast("int")
    byte = F.conv(F.hex(F.substring(bitmap, whole + 1, F.lit(1))), 16, 10).cast("int")
    rest = byte.bitwiseAND((F.pow(F.lit(2), F.pmod(position, F.lit(8))) - 1).cast("int"))
    return F.bitmap_count(F.substring(bitmap, F.lit(1), whole)) + F.coalesce(F.bit_count(rest), F.lit(0))


def has_bit(bitmap: Column, position: Column) -> Column:
    """Whether the bit of a bitmap at ``position`` is set."""
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, F.pmod(position, F.lit(8)).cast("int")) == 1


def without_positions(rows: DataFrame, bitmaps: DataFrame, position: list[str]) -> DataFrame:
    """The rows whose position is in none of the ``offset_bitmaps``; ``position`` names topic, partition and offset."""
    found = bitmaps.toDF("_topic", "_partition", "_of", "_bitmap")
    topic, partition, offset = (F.col(name) for name in position)
    near = (topic == F.col("_topic")) & (partition == F.col("_partition")) & (F.bitmap_bucket_number(offset + 1) == F.col("_of"))
    return rows.join(found, near & has_bit(F.col("_bitmap"), F.bitmap_bit_position(offset + 1)), "left_anti")


def count_in_ranges(raw: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Count distinct stored offsets inside each half-open range ``[lo, hi)``.

    ``ranges`` has ``topic, partition, lo, hi`` plus ``keys``, which identify a
    range. Each range is joined to the offset bitmaps that it touches and counted
    from their bits, so no message row meets a range. Returns ``keys`` and
    ``messages`` for every range, 0 when it holds nothing.
    """
    buckets = F.sequence(F.bitmap_bucket_number(F.col("lo") + 1), F.bitmap_bucket_number("hi"))
    touched = ranges.where(F.col("hi") > F.col("lo")).select(
        *keys, "topic", "partition", "lo", "hi", F.explode(buckets).alias("_bucket")
    )
    bitmaps = offset_bitmaps(raw).toDF("_topic", "_partition", "_of", "_bitmap")
    joined = touched.join(
        bitmaps,
        (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")) & (F.col("_bucket") == F.col("_of")),
    )
    start = (F.col("_bucket") - 1) * BITMAP_BUCKET
    first = F.greatest(F.col("lo") - start, F.lit(0))
    last = F.least(F.col("hi") - start, F.lit(BITMAP_BUCKET))
    inside = bits_below(F.col("_bitmap"), last) - bits_below(F.col("_bitmap"), first)
    counts = joined.select(*keys, inside.alias("_n")).groupBy(*keys).agg(F.sum("_n").alias("_n"))
    total = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return ranges.select(*keys).join(counts, keys, "left").select(*keys, total.alias("messages"))


def commit_coverage(raw: DataFrame, ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Stored messages each save of one pair newly covered, per partition.

    A save covers ``[previous until_offset, until_offset)``; the first save of
    a partition starts at the partition's smallest stored offset. A rewind
    covers nothing.
    """
    topic_rows = raw.where(F.col("topic") == F.lit(topic))
    bounds = partition_bounds(topic_rows).select("partition", "first_offset")
    w = Window.partitionBy("partition").orderBy("commit_seq")
    saves = (
        distinct_saves(read_pair(ledger, topic, group_id))
        .join(bounds, "partition", "left")
        .select(
            "partition",
            "commit_seq",
            F.coalesce(F.lag("until_offset").over(w), F.col("first_offset")).alias("from_offset"),
            "until_offset",
        )
    )
    ranges = saves.where(F.col("from_offset").isNotNull()).select(
        F.lit(topic).alias("topic"),
        "partition",
        "commit_seq",
        F.col("from_offset").alias("lo"),
        F.col("until_offset").alias("hi"),
    )
    keys = ["partition", "commit_seq"]
    counts = count_in_ranges(topic_rows, ranges, keys)
    return saves.join(counts, keys, "left").select(
        "partition",
        "commit_seq",
        "from_offset",
        "until_offset",
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
    )


def read_pair(ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Ledger rows of one (topic, group) pair."""
    return ledger.where((F.col("topic") == F.lit(topic)) & (F.col("group_id") == F.lit(group_id)))
