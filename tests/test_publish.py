"""A batch that is published again replaces its files, and isn't decoded again."""

from collections import Counter

import pytest

from logsplit.plans import publish, split_jobs
from logsplit.sources import tables
from logsplit.sources.sinks import FileMessageSink


@pytest.fixture()
def written(monkeypatch):
    """For each write, whether its messages are made from the stored log."""
    from_log, write = [], FileMessageSink.write

    def noted(sink, messages, batch_id):
        from_log.append(any(tables.RAW_LOG in name for name in messages.inputFiles()))
        write(sink, messages, batch_id)

    monkeypatch.setattr(FileMessageSink, "write", noted)
    return from_log


def test_a_rewritten_batch_is_decoded_once(spark, odd_dir, written):
    rows = Counter(map(tuple, publish.write_topic(spark, odd_dir, 3).collect()))
    assert written == [True, False]
    assert rows == Counter((row["topic"], None, row["value"]) for row in split_jobs.route_logs(spark, odd_dir).collect())


def test_a_batch_without_messages_can_be_rewritten(spark, sf_small, scratch, written):
    tables.raw_log(spark, sf_small).limit(0).write.parquet(tables.table_path(scratch, tables.RAW_LOG))
    tables.channels(spark, sf_small).write.parquet(tables.table_path(scratch, tables.CHANNELS))
    rows = publish.write_topic(spark, scratch)
    assert rows.columns == ["topic", "key", "value"] and rows.collect() == []
    assert len(written) == 2
