"""Topic configuration from the channels table.

Channels is configuration: one row per topic the job reads or writes, a
handful of rows that does not grow with the data. Reading the route-to-topic
map onto the driver is therefore bounded; it is checked to hold one topic per
route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsplit.schemas import ROUTES

INPUT_ROUTE = "input"


def output_topics(channels: DataFrame) -> dict[str, str]:
    """Map each output route (page, display, action, start, error) to its topic."""
    rows = channels.where(F.col("route").isin(ROUTES)).select("route", "topic").distinct().collect()
    mapping: dict[str, str] = {}
    for row in rows:
        if row.route in mapping and mapping[row.route] != row.topic:
            raise ValueError(f"route {row.route!r} names more than one topic")
        mapping[row.route] = row.topic
    missing = [r for r in ROUTES if r not in mapping]
    if missing:
        raise ValueError(f"channels name no topic for routes {missing}")
    return mapping


def topic_partitions(channels: DataFrame, topic: str | None = None, route: str | None = None) -> DataFrame:
    """One row per partition number ``0 .. partition_count - 1`` of the chosen topics.

    Built from the configuration rows with ``sequence`` and ``explode``, so it
    lists partitions that hold no data as well.
    """
    rows = channels
    if topic is not None:
        rows = rows.where(F.col("topic") == F.lit(topic))
    if route is not None:
        rows = rows.where(F.col("route") == F.lit(route))
    return rows.select(
        "topic",
        F.explode(F.sequence(F.lit(0), F.col("partition_count") - 1)).alias("partition"),
        F.col("partition_count"),
    ).where(F.col("partition_count") > 0)
