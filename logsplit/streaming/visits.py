"""Keep each device's visits up to date while page views arrive, however late.

The state of a device is its list of visits. New views are summed up before they are
dealt out by device, so a device that sends many costs little. A view may extend a visit,
start one between older ones, or join two. Each batch writes only the visits that it
changed, and an empty row for each start that is no longer one; a replayed batch replaces
its own rows. ``current_visits`` reads the latest row of each start.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logsplit.operators.decode import decode_records
from logsplit.operators.split import page_rows
from logsplit.operators.visits import SESSION_GAP_MS
from logsplit.sources.sinks import read_batch_files, write_batch_files

VISITS = "mid STRING, session_start BIGINT, session_end BIGINT, page_views BIGINT, total_during_time BIGINT"
_STATE = "visits ARRAY<ARRAY<BIGINT>>"


def join_visits(visits: list[list[int]], gap_ms: int) -> list[list[int]]:
    """Visits as ``[start, end, views, dwell time]``, with those no further apart than the gap joined."""
    joined: list[list[int]] = []
    for start, end, views, dwell in sorted(visits):
        if joined and start - joined[-1][1] <= gap_ms:
            last = joined[-1]
            joined[-1] = [last[0], max(last[1], end), last[2] + views, last[3] + dwell]
        else:
            joined.append([start, end, views, dwell])
    return joined


def live_visits(messages: DataFrame, topic: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """For each batch the visits that it changed; ``page_views`` is 0 for a start that is gone."""
    columns = T.StructType.fromDDL(VISITS).names

    def summed_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = rows.groupby([rows["mid"], rows["ts"] // (gap_ms + 1)])
            sums = parts.agg(start=("ts", "min"), end=("ts", "max"), views=("ts", "size"), dwell=("during_time", "sum"))
            yield sums.reset_index(level=0)[["mid", "start", "end", "views", "dwell"]]

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = {int(visit[0]): list(map(int, visit)) for visit in state.get[0]} if state.exists else {}
        # There are many devices with few visits, so plain lists are taken from and given to pandas.
        sums = ([rows[name].tolist() for name in ("start", "end", "views", "dwell")] for rows in batches)
        new = [list(row) for columns_of_rows in sums for row in zip(*columns_of_rows, strict=True)]
        visits = join_visits([*known.values(), *new], gap_ms)
        state.update((visits,))
        changed = [visit for visit in visits if visit != known.pop(visit[0], None)]
        changed += [[start, end, 0, 0] for start, end, _, _ in known.values()]
        if changed:
            yield pd.DataFrame(dict(zip(columns, [[key[0]] * len(changed), *map(list, zip(*changed))], strict=True)))

    pages = page_rows(decode_records(messages.where(F.col("topic") == F.lit(topic))))
    views = pages.where(F.col("mid").isNotNull()).select("mid", "ts", "during_time")
    parts = views.mapInPandas(summed_up, "mid STRING, start BIGINT, end BIGINT, views BIGINT, dwell BIGINT")
    return parts.groupBy("mid").applyInPandasWithState(update, VISITS, _STATE, "update", GroupStateTimeout.NoTimeout)


def start_live_visits(
    messages: DataFrame, topic: str, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write the changed visits of every batch under ``out_dir``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch_files(batch, out_dir, batch_id)

    return (
        live_visits(messages, topic)
        .writeStream.outputMode("update")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def current_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """All visits as of the last batch."""
    rows = read_batch_files(spark, out_dir, T.StructType.fromDDL(f"{VISITS}, batch_id BIGINT"))
    latest = F.max_by(F.struct("session_end", "page_views", "total_during_time"), "batch_id").alias("latest")
    visits = rows.groupBy("mid", "session_start").agg(latest).where("latest.page_views > 0")
    duration = (F.col("latest.session_end") - F.col("session_start")).alias("duration_ms")
    return visits.select(
        "mid", "session_start", "latest.session_end", duration, "latest.page_views", "latest.total_during_time"
    )
