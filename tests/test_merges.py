"""Merging the small files of short batches changes no message."""

import posixpath
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logsplit.sources import merges
from logsplit.sources.sinks import FileMessageSink


def _write(spark, sink, batch, rows):
    """Messages made up for the test, in two files for each topic."""
    sink.write(spark.createDataFrame(rows, "topic string, value string").repartition(2), batch)


def _bag(sink, spark):
    return Counter((row["topic"], row["value"]) for row in sink.read(spark).collect())


def _files(sink, spark):
    """Number of files that hold each topic's messages."""
    found = sink.read(spark).select("topic", F.input_file_name().alias("file")).distinct().collect()
    return Counter(row["topic"] for row in found), {row["file"] for row in found}


def _batch(number):
    return [("page", f"p{number}"), ("page", "same"), ("page", "same"), ("007", f"s{number}"), ("007", None)]


def test_merges_keep_every_message_and_leave_fewer_files(spark, scratch):
    sink, wanted = FileMessageSink(posixpath.join(scratch, "out")), Counter()
    for batch in range(6):
        _write(spark, sink, batch, _batch(batch))
        wanted.update(_batch(batch))
        if batch in (2, 5):
            before, _ = _files(sink, spark)
            sink.merged(spark).merge(batch)
            after, used = _files(sink, spark)
            assert all(after[topic] < before[topic] for topic in ("page", "007"))
            unread = sink.merged(spark).unread_folders()
            assert unread and not any(folder in file for folder in unread for file in used)
        assert _bag(sink, spark) == wanted
    assert sink.merged(spark).ranges() == [(0, 5)]


def test_a_merge_shuffles_no_message(spark, scratch):
    sink = FileMessageSink(posixpath.join(scratch, "out"))
    for batch in range(2):
        _write(spark, sink, batch, _batch(batch))
    spark.sparkContext.setJobGroup(scratch, "merge")
    try:
        sink.merged(spark).merge(1)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(scratch)]
    assert jobs and all(len(job.stageIds) == 1 for job in jobs)


def test_readers_of_before_and_unfinished_batches_are_not_disturbed(spark, scratch):
    sink = FileMessageSink(posixpath.join(scratch, "out"))
    for batch in range(3):
        _write(spark, sink, batch, _batch(batch))
    earlier, wanted = sink.read(spark), _bag(sink, spark)
    sink.merged(spark).merge(1)
    assert Counter((row["topic"], row["value"]) for row in earlier.collect()) == wanted
    _write(spark, sink, 2, _batch(2))  # the stream repeats its last batch after a failure
    assert _bag(sink, spark) == wanted


def test_a_merge_that_fails_before_its_mark_is_not_read(spark, scratch, monkeypatch):
    sink = FileMessageSink(posixpath.join(scratch, "out"))
    for batch in range(2):
        _write(spark, sink, batch, _batch(batch))
    wanted, folder = _bag(sink, spark), merges._folder

    def failing(session, path):
        if posixpath.basename(path).startswith("complete-"):
            raise OSError("made-up failure")
        return folder(session, path)

    monkeypatch.setattr(merges, "_folder", failing)
    with pytest.raises(OSError):
        sink.merged(spark).merge(1)
    monkeypatch.undo()
    assert sink.merged(spark).ranges() == [] and _bag(sink, spark) == wanted
    sink.merged(spark).merge(1)
    assert _bag(sink, spark) == wanted


def test_large_merges_are_left_until_as_many_batches_follow(spark, scratch):
    sink = FileMessageSink(posixpath.join(scratch, "out"))
    ranges = []
    for batch in range(8):
        _write(spark, sink, batch, _batch(batch))
        sink.merged(spark).merge(batch, small_bytes=0)
        ranges.append(sink.merged(spark).ranges())
    assert ranges[2] == [(0, 1), (2, 2)] and ranges[6] == [(0, 3), (4, 5), (6, 6)] and ranges[7] == [(0, 7)]
    assert _bag(sink, spark) == Counter(row for batch in range(8) for row in _batch(batch))


def test_nothing_written_or_finished(spark, scratch):
    sink = FileMessageSink(posixpath.join(scratch, "out"))
    assert merges.last_finished_batch(spark, posixpath.join(scratch, "checkpoint")) is None
    sink.merge(spark, posixpath.join(scratch, "checkpoint"))
    assert sink.merged(spark).ranges() == [] and sink.merged(spark).unread_folders() == []
    sink.merged(spark).merge(3)
    assert sink.read(spark).count() == 0
