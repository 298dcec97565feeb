"""Reading from a time of arrival equals a full scan and reads less."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from logsplit.plans import ledger_jobs
from logsplit.schemas import ENVELOPE
from logsplit.sources import tables
from logsplit.sources.arrival_index import IndexedMessages

DAY = datetime.datetime(2026, 3, 6, tzinfo=datetime.timezone.utc)


def _expected(raw, topic, time):
    rows = [row for row in raw.select(*ENVELOPE.names).collect() if row["topic"] == topic]
    starts = {}
    for row in rows:
        if row["timestamp"].astimezone(datetime.timezone.utc) >= time:
            starts[row["partition"]] = min(row["offset"], starts.get(row["partition"], row["offset"]))
    return Counter(tuple(row)[:5] for row in rows if row["partition"] in starts and row["offset"] >= starts[row["partition"]])


def test_rows_equal_those_of_a_full_scan(spark, odd_dir):
    raw = tables.raw_log(spark, odd_dir)
    for time in (DAY, datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc), datetime.datetime(2030, 1, 1, tzinfo=datetime.timezone.utc)):
        found = ledger_jobs.read_from_time(spark, odd_dir, time=time).collect()
        assert Counter(map(tuple, found)) == _expected(raw, "app_log", time)


def test_most_messages_before_the_start_are_skipped(spark, scratch):
    start = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    at = F.timestamp_seconds(F.lit(start.timestamp()) + F.col("id")).alias("timestamp")
    columns = [F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(None).cast("string").alias("key")]
    messages = spark.range(400_000).select(*columns, F.col("id").cast("string").alias("value"), at)
    stored = IndexedMessages(spark, scratch)
    stored.add(messages.where("offset < 300000"))
    stored.add(messages.where("offset >= 300000"))
    late = stored.read_from("t", start + datetime.timedelta(seconds=390_000))
    assert len(late.collect()) == 10_000
    leaves = late._jdf.queryExecution().executedPlan().collectLeaves()
    read = sum(leaves.apply(at).metrics().apply("numOutputRows").value() for at in range(leaves.size()))
    assert 10_000 <= read < 60_000
