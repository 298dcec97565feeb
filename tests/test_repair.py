"""Rejected records are repaired where only parts of them are wrong, and published once."""

import json
from collections import Counter

import pytest

from logsplit.operators.decode import decode_records, rejects
from logsplit.operators.encode import routed_messages
from logsplit.plans import repair
from logsplit.plans.split_jobs import quarantine_log_split
from logsplit.sources import tables
from logsplit.sources.channels import output_topics
from tests.helpers import envelope_of

# Records made up for the test: as they came, and as they should be read.
COMMON = {"mid": "m", "uid": 7, "vc": "1.50"}
CASES = [
    ({"common": COMMON, "page": {"during_time": "soon"}, "ts": 5}, {"common": COMMON, "page": {}, "ts": 5}),
    ({"common": COMMON, "page": {"item": "1"}, "ts": "x"}, {"common": COMMON, "page": {"item": "1"}}),
    ({"common": COMMON, "start": {"open_ad_ms": "x", "entry": "i"}}, {"common": COMMON, "start": {"entry": "i"}}),
    (
        {"common": COMMON, "page": {}, "displays": {"order": 1, "item": "a"}, "ts": 1},
        {"common": COMMON, "page": {}, "displays": [{"order": 1, "item": "a"}], "ts": 1},
    ),
    (
        {"common": COMMON, "page": {}, "displays": [None, {"item": "a"}, 5, {"item": "a"}], "actions": [None, {"ts": "x"}, [1]]},
        {"common": COMMON, "page": {}, "displays": [{"item": "a"}, {"item": "a"}], "actions": [{}]},
    ),
    ({"page": {"during_time": "soon"}}, None),
    ({"common": COMMON, "page": "text"}, None),
    ({"common": COMMON, "err": "text"}, None),
]


def _messages(rows):
    return Counter((row["offset"], row["route"], json.dumps(json.loads(row["value"]), sort_keys=True)) for row in rows)


@pytest.fixture(scope="module")
def broken(spark):
    return rejects(decode_records(envelope_of(spark, [*[json.dumps(case) for case, _ in CASES], "{", None])))


def test_repaired_records_publish_what_the_right_ones_would(spark, broken, scratch):
    assert broken.count() == len(CASES) + 2
    topics = {route: route for route in ("page", "display", "action", "start", "error")}
    assert repair.repair_rejects(spark, broken.unionByName(broken), topics, scratch) == 5
    published = repair.read_batch_files(spark, f"{scratch}/published", repair.PUBLISHED).withColumnRenamed("topic", "route")
    right = envelope_of(spark, [right and json.dumps(right) for _, right in CASES])
    assert _messages(published.collect()) == _messages(routed_messages(decode_records(right), keep=["offset"]).collect())
    left = {row["offset"]: (row["value"], row["reason"]) for row in repair.unrepaired(spark, scratch, 0).collect()}
    assert left == {row["offset"]: (row["value"], row["reason"]) for row in broken.collect() if row["offset"] >= 5}
    assert repair.repair_rejects(spark, broken, topics, scratch) == 0


def test_a_second_run_publishes_nothing(spark, odd_dir, scratch):
    topics, found = output_topics(tables.channels(spark, odd_dir)), quarantine_log_split(spark, odd_dir)
    first = repair.repair_rejects(spark, found, topics, scratch)
    published = repair.read_batch_files(spark, f"{scratch}/published", repair.PUBLISHED).count()
    assert first > 0 and repair.repair_rejects(spark, found, topics, scratch) == 0
    assert repair.read_batch_files(spark, f"{scratch}/published", repair.PUBLISHED).count() == published > 0
