"""Ledger and position jobs against reference SQL, on regular and odd tables."""

import os

import pytest

from logsplit.plans import ledger_jobs as J
from logsplit.plans import ledger_sql as Q
from tests.oracle import assert_same

CASES = [
    (J.read_topic, Q.READ_TOPIC_SQL),
    (J.load_offsets, Q.STORED_POSITIONS_SQL),
    (J.read_from_offsets, Q.READ_FROM_STORED_POSITIONS_SQL),
    (J.resume_topic, Q.READ_FROM_STORED_POSITIONS_SQL),
    (J.starting_offsets_map, Q.STARTING_OFFSETS_SQL),
    (J.offset_ranges, Q.BATCH_OFFSET_RANGES_SQL),
    (J.compact_ledger, Q.COMPACTED_LEDGER_SQL),
    (J.ledger_rewinds, Q.LEDGER_REWINDS_SQL),
    (J.positions_as_of, Q.POSITIONS_AS_OF_SQL),
    (J.consumer_lag, Q.CONSUMER_LAG_SQL),
    (J.commit_coverage, Q.COMMIT_COVERAGE_SQL),
    (J.ledger_out_of_range, Q.LEDGER_OUT_OF_RANGE_SQL),
    (J.dedup_positions, Q.DEDUPED_POSITIONS_SQL),
    (J.resent_payloads, Q.RESENT_PAYLOADS_SQL),
    (J.offset_gaps, Q.OFFSET_GAPS_SQL),
    (J.top_keys, Q.TOP_KEYS_SQL),
    (J.partition_skew, Q.PARTITION_SKEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("block", [1, 3, 16])
def test_gaps_with_small_blocks(spark, data_root, block):
    """Small offset blocks force many cross-block links."""
    from logsplit.operators import positions as P
    from logsplit.sources import tables

    data_dir = os.path.join(data_root, "odd")
    assert_same(P.offset_gaps(tables.raw_log(spark, data_dir), block=block), data_dir, Q.OFFSET_GAPS_SQL)


def test_range_counts_across_bitmap_buckets(spark):
    """Offsets spread over several 32768-offset buckets, with copies, against brute force."""
    import datetime

    from logsplit.operators import ledger as L
    from logsplit.schemas import ENVELOPE

    ts = datetime.datetime(2026, 3, 2)
    offsets = [0, 1, 5, 32766, 32767, 32768, 32769, 65535, 65536, 70000, 100000, 100001, 131072, 200000]
    rows = [("t", p, o, None, "{}", ts) for p in (0, 1) for o in offsets]
    rows += [("t", 0, o, None, "{}", ts) for o in (5, 32768, 100000)]
    raw = spark.createDataFrame(rows, ENVELOPE)
    bounds = [(0, 1), (0, 32768), (1, 32769), (6, 65536), (5, 200001), (32767, 32770), (70000, 70000),
              (150000, 100), (65536, 131073), (32768, 65537)]
    ranges = spark.createDataFrame(
        [("t", p, lo, hi, i) for i, (lo, hi) in enumerate(bounds) for p in (0, 1)],
        "topic string, partition int, lo long, hi long, rid int",
    )
    got = {(r.partition, r.rid): r.messages for r in L.count_in_ranges(raw, ranges, ["partition", "rid"]).collect()}
    want = {
        (p, i): len({o for o in offsets if lo <= o < hi}) for i, (lo, hi) in enumerate(bounds) for p in (0, 1)
    }
    assert got == want
