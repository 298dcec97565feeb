"""A decoded batch is stored without the text of valid messages, and gives the same outputs."""

from helpers import envelope_of

from logsplit.schemas import ROUTES
from logsplit.sources.sinks import REJECTS_SCHEMA, FileMessageSink, read_batch_files
from logsplit.streaming import splitter

# Made-up messages.
VALID = '{"common": {"mid": "m1"}, "page": {"page_id": "home"}, "ts": 5}'
REJECTED = '{"common": {"mid": "m2"}, "page": 7}'


def test_only_rejected_messages_are_stored_with_their_text(spark, scratch, monkeypatch):
    batch = envelope_of(spark, [VALID, REJECTED, None])
    frame, texts = type(batch), []
    persist = frame.persist

    def noted(records, *level):
        texts.append([row.value for row in records.orderBy("offset").collect()])
        return persist(records, *level)

    monkeypatch.setattr(frame, "persist", noted)
    settings = splitter.SplitterSettings(
        topic="app_log",
        group_id="readers",
        routes_to_topics={route: route for route in ROUTES},
        checkpoint=f"{scratch}/checkpoint",
        ledger_path=f"{scratch}/ledger",
        sink=FileMessageSink(f"{scratch}/messages"),
        on_invalid=splitter.QUARANTINE,
        rejects_path=f"{scratch}/rejects",
    )
    splitter.process_batch(spark, settings, 0, batch, 0)
    assert texts == [[None, REJECTED, None]]
    rejects = read_batch_files(spark, settings.rejects_path, REJECTS_SCHEMA)
    assert sorted((row.offset, row.value) for row in rejects.collect()) == [(1, REJECTED), (2, None)]
    assert [row.topic for row in settings.sink.read(spark).collect()] == ["page"]
