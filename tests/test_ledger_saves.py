"""Saving, loading and resuming positions with small ledgers built by the tests."""

import datetime



from logsplit.operators import ledger as L
from logsplit.schemas import LEDGER
from logsplit.sources import topics as T
from tests.helpers import envelope_of

T0 = datetime.datetime(2026, 3, 2, 0, 0, 0)


def _ranges(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, from_offset long, until_offset long")


def _positions(df):
    return {r.partition: r.until_offset for r in df.collect()}


def _save(spark, ledger, rows, group="g", topic="t"):
    ranges = _ranges(spark, [(topic, p, 0, u) for p, u in rows])
    return L.save_offsets(ledger, ranges, group, T0)


def test_empty_ledger_loads_nothing(spark):
    empty = spark.createDataFrame([], LEDGER)
    assert L.load_offsets(empty, "t", "g").count() == 0
    assert L.next_commit_seq(empty) == 0


def test_save_of_a_batch_stores_one_past_the_last_offset(spark):
    batch = envelope_of(spark, ["{}"] * 5, topic="t", partition=0)
    ranges = L.offset_ranges(batch)
    ledger = L.save_offsets(spark.createDataFrame([], LEDGER), ranges, "g", T0)
    assert _positions(L.load_offsets(ledger, "t", "g")) == {0: 5}


def test_a_save_overwrites_only_its_partitions(spark):
    ledger = _save(spark, spark.createDataFrame([], LEDGER), [(0, 5), (1, 3)])
    ledger = _save(spark, ledger, [(0, 9)])
    assert _positions(L.load_offsets(ledger, "t", "g")) == {0: 9, 1: 3}
    assert ledger.select("commit_seq").distinct().count() == 2


def test_the_last_save_wins_even_when_smaller(spark):
    ledger = _save(spark, spark.createDataFrame([], LEDGER), [(0, 9)])
    ledger = _save(spark, ledger, [(0, 2)])
    assert _positions(L.load_offsets(ledger, "t", "g")) == {0: 2}
    rewinds = L.ledger_rewinds(ledger).collect()
    assert [(r.previous_offset, r.new_offset, r.rewound_by) for r in rewinds] == [(9, 2, 7)]


def test_pairs_are_separate(spark):
    ledger = spark.createDataFrame([], LEDGER)
    ledger = _save(spark, ledger, [(0, 4)], group="a", topic="t")
    ledger = _save(spark, ledger, [(0, 7)], group="b", topic="t")
    ledger = _save(spark, ledger, [(0, 1)], group="a", topic="u")
    assert _positions(L.load_offsets(ledger, "t", "a")) == {0: 4}
    assert _positions(L.load_offsets(ledger, "t", "b")) == {0: 7}
    assert _positions(L.load_offsets(ledger, "u", "a")) == {0: 1}
    assert L.load_offsets(ledger, "T", "a").count() == 0


def test_resume_reads_from_the_stored_offset(spark):
    raw = envelope_of(spark, ["{}"] * 8, topic="t", partition=0).unionByName(
        envelope_of(spark, ["{}"] * 3, topic="t", partition=1)
    )
    ledger = _save(spark, spark.createDataFrame([], LEDGER), [(0, 5)])
    rows = T.resume_topic(raw, ledger, "t", "g")
    got = sorted((r.partition, r.offset) for r in rows.collect())
    assert got == [(0, 5), (0, 6), (0, 7), (1, 0), (1, 1), (1, 2)]
    assert T.resume_topic(raw, ledger, "t", "nobody").count() == 11


def test_compaction_keeps_every_position(spark):
    ledger = spark.createDataFrame([], LEDGER)
    for rows in ([(0, 5), (1, 3)], [(0, 9)], [(1, 1), (2, 4)]):
        ledger = _save(spark, ledger, rows)
    compacted = L.compact_ledger(ledger)
    assert compacted.count() == 3
    assert _positions(L.load_offsets(compacted, "t", "g")) == _positions(L.load_offsets(ledger, "t", "g"))
    # A later save still wins over the compacted rows.
    later = _save(spark, compacted, [(0, 1)])
    assert _positions(L.load_offsets(later, "t", "g"))[0] == 1


def test_kafka_starting_offsets_json():
    text = T.starting_offsets_json([("t", 0, 5), ("t", 1, -2)])
    assert text == '{"t": {"0": 5, "1": -2}}'
    opts = T.kafka_source_options("b:9092", "t", text)
    assert opts["startingOffsets"] == text and opts["subscribe"] == "t"


def test_positions_as_of(spark):
    rows = [
        ("t", "g", 0, 5, 1, datetime.datetime(2026, 3, 1)),
        ("t", "g", 0, 9, 2, datetime.datetime(2026, 3, 3)),
        ("t", "g", 1, 2, 2, datetime.datetime(2026, 3, 3)),
    ]
    ledger = spark.createDataFrame(rows, LEDGER)
    got = L.positions_as_of(ledger, "t", "g", datetime.datetime(2026, 3, 2)).collect()
    assert [(r.partition, r.until_offset, r.commit_seq) for r in got] == [(0, 5, 1)]
    late = L.positions_as_of(ledger, "t", "g", datetime.datetime(2027, 1, 1))
    assert _positions(late) == _positions(L.load_offsets(ledger, "t", "g"))


def test_kafka_starting_offsets_cover_every_partition(spark, sf_mid):
    from logsplit.sources import tables
    from logsplit.streaming.kafka import kafka_starting_offsets

    import json

    text = kafka_starting_offsets(
        tables.offset_ledger(spark, sf_mid), tables.channels(spark, sf_mid), "app_log_canary", "log_splitter_canary"
    )
    spec = json.loads(text)["app_log_canary"]
    assert sorted(spec) == ["0", "1", "2"]
    stored = {r.partition: r.until_offset for r in L.load_offsets(
        tables.offset_ledger(spark, sf_mid), "app_log_canary", "log_splitter_canary").collect()}
    for p, offset in spec.items():
        assert offset == stored.get(int(p), -2)


def test_kafka_sink_settings():
    from logsplit.sources.sinks import KafkaMessageSink

    sink = KafkaMessageSink("b:9092")
    assert sink.options == {
        "kafka.bootstrap.servers": "b:9092",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
