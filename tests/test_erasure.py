"""Erasing devices removes all that they sent, and nothing else."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import envelope_of

from logsplit.operators.ledger import offset_bitmaps, without_positions
from logsplit.plans import erasure
from logsplit.sources import tables
from logsplit.sources.topics import read_topic
from logsplit.sources.versions import VersionedTable
from logsplit.sources.writes import session_setting

DEVICES = ["mid_7", "mid_1000", "mid_1001"]


def _bag(frame):
    return Counter(tuple(row) for row in frame.collect())


def _mine(row):
    try:
        record = json.loads(row["value"] or "")
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return row["key"] in DEVICES or any(f'"{device}"' in (row["value"] or "") for device in DEVICES)
    common = record.get("common")
    common = json.loads(common) if isinstance(common, str) and re.match(r"\s*\{", common) else common
    return row["key"] in DEVICES or (isinstance(common, dict) and common.get("mid") in DEVICES)


def test_erasure_keeps_its_laws(spark, odd_dir, scratch):
    raw = tables.raw_log(spark, odd_dir)
    log = erasure.store_log(spark, raw, scratch)
    counts = {row["output"]: (row["removed"], row["kept"]) for row in erasure.erase_devices(spark, log, DEVICES).collect()}
    rows = raw.collect()
    removed = sum(map(_mine, rows))
    assert counts["raw"] == (removed, len(rows) - removed) and 0 < removed < len(rows)
    # Splitting the kept messages again gives the kept rows.
    assert _bag(erasure.traced_outputs(read_topic(log.raw.read(), "app_log")).select(*erasure.TRACED.names)) == _bag(log.outputs.read())
    again = erasure.erase_devices(spark, log, DEVICES).collect()
    assert [(row["output"], row["removed"], row["kept"]) for row in again] == [(name, 0, kept) for name, (_, kept) in counts.items()]


# Made-up messages, some of them broken.
SENT = [
    '{"common": {"mid": "m-1"}}',
    r'{"common": {"mid": "m\u002d1"}}',
    r'{"common": "{\"mid\": \"m-1\"}"}',
    r'{"common": "{\"mid\": \"\\u006d-1\"}"}',
    '{"err": {"code": 1}, "common": {"mid": "m-1"}}',
    'broken "m-1"',
]
NOT_SENT = ['{"common": {"mid": "m-12"}}', '{"common": {"mid": "x"}, "page": {"page_id": "m-1"}}', "broken m-1"]
OTHERS = ['{"common": {"mid": "m-2"}}', '{"common": {"mid": {"a": 1}}}', '{"common": {"mid": 7.50}}', "broken", "", None]


def test_messages_that_name_no_erased_device_are_not_decoded(spark, monkeypatch):
    decode, decoded = erasure.decode.decode_records, []

    def noted(messages):
        decoded.append(messages.count())
        return decode(messages)

    monkeypatch.setattr(erasure.decode, "decode_records", noted)
    messages = envelope_of(spark, [*SENT, *NOT_SENT, *OTHERS])
    assert sorted(row["offset"] for row in erasure.sent_by(messages, ["m-1", "m-3"]).collect()) == [*range(len(SENT))]
    assert decoded == [len(SENT) + len(NOT_SENT)]


@pytest.mark.parametrize("device, text", [('{"a":1}', OTHERS[1]), ("7.50", OTHERS[2])])
def test_ids_that_are_no_json_strings_are_found(spark, device, text):
    found = erasure.sent_by(envelope_of(spark, [*SENT, *OTHERS]), [device]).collect()
    assert [row["offset"] for row in found] == [len(SENT) + OTHERS.index(text)]


def test_keys_tell_the_device_whatever_the_text(spark):
    keys = ["m-1", "m-2", None]
    messages = envelope_of(spark, [None] * 3).withColumn("key", F.element_at(F.lit(keys), F.col("offset").cast("int") + 1))
    assert [row["offset"] for row in erasure.sent_by(messages, ["m-1"]).collect()] == [0]


def test_rows_stay_where_they_are_when_many_positions_are_removed(spark, scratch):
    # Made-up positions around the ends of bitmaps, one without an offset.
    offsets = [*range(40_000), 65_535, 65_536, None]
    rows = spark.createDataFrame([("t", at % 2 if at else 0, at) for at in offsets], "topic string, partition int, offset long")
    offset_bitmaps(rows.where("offset % 3 = 0")).write.parquet(f"{scratch}/bitmaps")
    left = without_positions(rows, spark.read.parquet(f"{scratch}/bitmaps"), ["topic", "partition", "offset"])
    assert {row["offset"] for row in left.collect()} == {at for at in offsets if at is None or at % 3}
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "40k"):
        plan = left.select("*")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_only_the_last_complete_version_is_read(spark, scratch):
    schema = spark.range(0).schema
    table = VersionedTable(spark, f"{scratch}/numbers", schema)
    assert table.current() is None and table.read().collect() == []
    table.append(spark.range(3))
    before = table.read()
    with pytest.raises(Exception, match="made to fail"):
        table.replace(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")))
    assert table.current() == 0 and table.read().count() == 3
    table.replace(spark.range(5))
    table.append(spark.range(2))
    assert (before.count(), table.read().count(), table.read(before=1).count()) == (3, 7, 3)
    table.drop_older()
    assert table.current() == 1 and table.current(before=1) is None and table.read().count() == 7
