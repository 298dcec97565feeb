"""Checks over topic positions: repeats, resends, gaps, hot keys and skew.

These read the message envelope only. Orderings inside a partition are done
per offset block, never over a whole partition in one task: one topic
partition may hold a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION = ["topic", "partition", "offset"]

# Offsets per block when ordering offsets inside a partition.
OFFSET_BLOCK = 65536


def dedup_positions(raw: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies at one position are identical.

    Spark drops copies map-side before the shuffle on the position key, so
    a re-landed batch costs little network.
    """
    return raw.dropDuplicates(POSITION).select(*POSITION, "key", "value", "timestamp")


def resent_payloads(raw: DataFrame) -> DataFrame:
    """Payloads (exact value text) found at more than one position of a topic.

    A first pass groups on a 64-bit hash of the value with the smallest and
    largest position: copies of one position are identical, so a payload sits
    at several positions exactly when those differ. Both aggregate map-side
    and only hashes and positions cross the network. Only rows of repeated
    hashes are then grouped on their full text, which also separates hash
    collisions.
    """
    rows = raw.where(F.col("value").isNotNull()).select(
        *POSITION, "value", "timestamp", F.xxhash64("value").alias("_h")
    )
    position = F.struct("partition", "offset")
    repeated = (
        rows.groupBy("topic", "_h")
        .agg(F.min(position).alias("_first"), F.max(position).alias("_last"))
        .where(F.col("_first") != F.col("_last"))
        .select("topic", "_h")
    )
    candidates = rows.join(repeated, ["topic", "_h"], "left_semi")
    copies = (
        candidates.groupBy("topic", "value")
        .agg(
            F.count_distinct("partition", "offset").alias("copies"),
            F.count_distinct("partition").cast("int").alias("partitions"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("copies") > 1)
    )
    return copies.select("topic", "value", "copies", "partitions", "first_seen", "last_seen")


def offset_gaps(raw: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Offset ranges missing between consecutive stored offsets of each partition.

    Offsets are ordered inside ``(topic, partition, block)`` groups; the gaps
    that cross a block border come from the blocks' first and last offsets,
    one row per non-empty block. Repeated offsets sit next to each other in
    the order and never form a gap.
    """
    keyed = raw.select(*POSITION, F.floor(F.col("offset") / block).alias("_block"))
    w = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    inside = (
        keyed.withColumn("_prev", F.lag("offset").over(w))
        .where(F.col("offset") - F.col("_prev") > 1)
        .select("topic", "partition", "_prev", "offset")
    )
    bounds = keyed.groupBy("topic", "partition", "_block").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    wb = Window.partitionBy("topic", "partition").orderBy("_block")
    across = (
        bounds.withColumn("_prev", F.lag("_hi").over(wb))
        .where(F.col("_lo") - F.col("_prev") > 1)
        .select("topic", "partition", "_prev", F.col("_lo").alias("offset"))
    )
    return inside.unionByName(across).select(
        "topic",
        "partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


def top_keys(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` message keys sending the most rows, with their share of all rows.

    Counting is a partial aggregation, so a hot key is summed map-side; the
    ranking keeps only the top ``n`` (a take-ordered, no global sort). The
    total is a scalar subquery over all rows, null keys included.
    """
    total = raw.select(F.count("*")).scalar()
    counts = raw.where(F.col("key").isNotNull()).groupBy("key").agg(F.count("*").alias("messages"))
    top = counts.orderBy(F.desc("messages"), F.asc("key")).limit(n)
    w = Window.orderBy(F.desc("messages"), F.asc("key"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "key",
        "messages",
        (F.col("messages") / total).cast("double").alias("share"),
    )


def partition_skew(raw: DataFrame, partitions: DataFrame) -> DataFrame:
    """Rows per partition of each topic, with share and ratio to the mean.

    ``partitions`` lists ``topic, partition, partition_count`` (every
    configured partition, empty ones included); it is bounded by
    configuration.
    """
    counts = raw.groupBy("topic", "partition").agg(F.count("*").alias("_n"))
    # Both sides hold one row per partition: counts are aggregated before the join.
    spread = partitions.join(counts, ["topic", "partition"], "left").select(
        "topic", "partition", "partition_count", F.coalesce(F.col("_n"), F.lit(0)).alias("messages")
    )
    total = F.sum("messages").over(Window.partitionBy("topic"))
    share = F.when(total > 0, F.col("messages") / total).otherwise(F.lit(0.0))
    ratio = F.when(total > 0, F.col("messages") / (total / F.col("partition_count"))).otherwise(
        F.lit(0.0)
    )
    return spread.select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("messages").cast("bigint").alias("messages"),
        share.cast("double").alias("share"),
        ratio.cast("double").alias("ratio_to_mean"),
    )
