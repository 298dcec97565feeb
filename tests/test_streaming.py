"""Streaming jobs equal their batch counterparts, across batches and restarts."""

import datetime
import os
import posixpath
from collections import Counter

from pyspark.sql import functions as F

from logsplit.functions.time import minute_start
from logsplit.operators import decode, encode
from logsplit.operators import positions as P
from logsplit.plans import split_jobs
from logsplit.schemas import ENVELOPE
from logsplit.sources import tables
from logsplit.sources.sinks import KeyedFileSink
from logsplit.sources.topics import read_file_stream
from logsplit.streaming import jobs, monitors, splitter


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_typed_tables_stream_equals_batch(spark, sf_small):
    assert _bag(jobs.stream_typed_tables(spark, sf_small)) == _bag(split_jobs.page_logs(spark, sf_small))


def test_routed_files_stream_equals_routing(spark, sf_small):
    assert _bag(jobs.route_logs_to_files_stream(spark, sf_small)) == _bag(split_jobs.route_logs(spark, sf_small))


def test_dedup_stream_equals_batch_dedup(spark, sf_small):
    got = _bag(jobs.stream_dedup_positions(spark, sf_small))
    want = _bag(P.dedup_positions(tables.raw_log(spark, sf_small)))
    assert got == want


def _land(spark, folder, rows):
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def test_dedup_stream_drops_late_repeats_across_batches_and_restarts(spark, scratch):
    ts = datetime.datetime(2026, 3, 2)
    landing = posixpath.join(scratch, "landing")
    out = posixpath.join(scratch, "out")
    checkpoint = posixpath.join(scratch, "checkpoint")

    def run():
        stream = read_file_stream(spark, landing, max_files_per_trigger=1)
        q = (
            monitors.dedup_position_stream(stream, block=8)
            .writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(out)
        )
        q.awaitTermination()

    # Offsets out of order, spanning several blocks, with repeats inside and across files.
    _land(spark, landing, [("t", 0, o, None, f"v{o}", ts) for o in [5, 3, 3, 20, 9]])
    _land(spark, landing, [("t", 0, o, None, f"v{o}", ts) for o in [3, 21, 5, 0]] + [("u", 0, 3, None, "u3", ts)])
    run()
    # A restart on the same checkpoint sees more repeats and one new position.
    _land(spark, landing, [("t", 0, o, None, f"v{o}", ts) for o in [20, 0, 64]])
    run()
    got = Counter((r.topic, r.offset) for r in spark.read.parquet(out).collect())
    assert got == Counter({("t", o): 1 for o in [0, 3, 5, 9, 20, 21, 64]} | {("u", 3): 1})


def test_route_counts_stream_equals_batch(spark, sf_small):
    got = _bag(jobs.route_counts_per_minute(spark, sf_small).select("window_start", "route", "messages"))
    records = split_jobs.records(spark, sf_small)
    batch = (
        encode.routed_messages(records, keep=["timestamp"])
        .groupBy(minute_start(F.col("timestamp")).alias("window_start"), "route")
        .agg(F.count("*").alias("messages"))
    )
    assert got == _bag(batch)


def test_rewind_replays_from_the_chosen_save(spark, sf_small):
    ledger = tables.offset_ledger(spark, sf_small)
    seq = jobs.lower_median_commit(ledger, "app_log", "log_splitter")
    starts = jobs.rewind_starts(ledger, "app_log", "log_splitter", seq)
    from logsplit.sources.channels import output_topics
    from logsplit.sources.topics import read_from_offsets

    rows = read_from_offsets(tables.raw_log(spark, sf_small), "app_log", starts)
    want = encode.route_logs(decode.decode_records(rows), output_topics(tables.channels(spark, sf_small)))
    got = jobs.rewind_and_replay(spark, sf_small, commit_seq=seq)
    assert _bag(got) == _bag(want)
    assert got.count() > 0


def test_fail_mode_stops_before_publishing(spark, sf_small):
    row = jobs.fail_on_invalid(spark, sf_small).collect()[0]
    assert row.failed is True
    assert row.reason in {"malformed_json", "missing_common", "bad_section", "bad_number"}
    assert row.published_messages == 0
    assert row.positions_saved == 0


def test_splitter_saves_positions_after_each_batch(spark, sf_small, scratch):
    settings = jobs.splitter_settings(spark, sf_small, scratch, group_id="fresh_group")
    jobs._run(spark, sf_small, settings)
    ledger = splitter.read_ledger(spark, settings.ledger_path)
    saved = ledger.where(F.col("group_id") == "fresh_group")
    seqs = [r.commit_seq for r in saved.select("commit_seq").distinct().collect()]
    assert len(seqs) == 1 and seqs[0] > tables.offset_ledger(spark, sf_small).agg(F.max("commit_seq")).first()[0]
    raw = tables.raw_log(spark, sf_small).where("topic = 'app_log'")
    ends = {r.partition: r.m + 1 for r in raw.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    assert {r.partition: r.until_offset for r in saved.collect()} == ends
    assert _bag(settings.sink.read(spark).select("topic", "value")) == _bag(split_jobs.route_logs(spark, sf_small))
    rejects = spark.read.parquet(settings.rejects_path).drop("batch_id")
    assert _bag(rejects) == _bag(split_jobs.quarantine_log_split(spark, sf_small))
    assert os.path.basename(settings.ledger_path) == "offset_ledger"


def test_keyed_splitter_keeps_a_device_in_one_partition_after_a_restart(spark, sf_small, scratch):
    landing, work = posixpath.join(scratch, "landing"), posixpath.join(scratch, "work")
    raw, channels = tables.raw_log(spark, sf_small), tables.channels(spark, sf_small)
    counts = channels.select("topic", "partition_count")
    settings = jobs.splitter_settings(spark, sf_small, work, group_id="keyed_group")
    for part, more in [("offset % 2 = 0", 0), ("offset % 2 = 1", 3)]:
        raw.where(part).write.mode("append").parquet(landing)
        # More partitions in the configuration don't move the keys of a running splitter.
        grown = counts.withColumn("partition_count", (F.col("partition_count") + more).cast("int"))
        settings.sink, settings.keyed = KeyedFileSink(posixpath.join(work, "messages"), grown), True
        splitter.start_splitter(spark, read_file_stream(spark, landing), settings).awaitTermination()
    found = settings.sink.read(spark)
    assert _bag(found.select("topic", "value")) == _bag(split_jobs.route_logs(spark, sf_small))
    homes = found.where("key IS NOT NULL").groupBy("topic", "key").agg(F.count_distinct("partition").alias("n"))
    assert homes.where("n > 1").isEmpty() and not homes.isEmpty()
    assert found.join(counts, "topic").where("partition < 0 OR partition >= partition_count").isEmpty()
