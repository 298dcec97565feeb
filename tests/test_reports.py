"""Reports without a single fixed answer, checked against brute force and their laws."""

import datetime
import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logsplit.operators import reports as R
from logsplit.operators import split as S
from logsplit.plans import backfill, publish, report_jobs, split_jobs
from logsplit.sources import tables


@pytest.fixture(scope="module")
def page_rows(spark, sf_mid):
    return S.page_rows(split_jobs.records(spark, sf_mid))


def test_dwell_quantiles_stay_within_rank_bounds(spark, sf_mid, page_rows):
    values = defaultdict(list)
    for r in page_rows.select("page_id", "during_time").collect():
        values[r.page_id].append(r.during_time)
    got = report_jobs.approx_dwell_quantiles(spark, sf_mid).collect()
    assert {r.page_id for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.page_id])
        n = len(vals)
        assert r.views == n
        for q, est in [(0.5, r.p50_during_time), (0.9, r.p90_during_time)]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert est in vals
            assert vals[lo - 1] <= est <= vals[hi - 1]


def test_approx_active_devices_within_stated_error(spark, sf_mid):
    exact = {r.event_date: r.devices for r in report_jobs.daily_active_devices(spark, sf_mid).collect()}
    approx = {r.event_date: r.devices_estimate for r in report_jobs.approx_daily_active_devices(spark, sf_mid).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        if n <= 100:
            assert abs(approx[day] - n) <= 5
        else:
            assert abs(approx[day] - n) <= 0.05 * n


def _brute_sessions(rows, gap):
    by_mid = defaultdict(list)
    for mid, ts, dwell in rows:
        if mid is not None:
            by_mid[mid].append((ts, dwell))
    out = Counter()
    for mid, views in by_mid.items():
        views.sort()
        start = end = views[0][0]
        count, dwell = 0, 0
        for ts, d in views:
            if ts - end > gap:
                out[(mid, start, end, count, dwell)] += 1
                start, count, dwell = ts, 0, 0
            end = ts
            count += 1
            dwell += d
        out[(mid, start, end, count, dwell)] += 1
    return out


@pytest.mark.parametrize("gap", [1000, 30 * 60 * 1000])
def test_sessions_equal_brute_force(page_rows, gap):
    rows = [(r.mid, r.ts, r.during_time) for r in page_rows.select("mid", "ts", "during_time").collect()]
    got = Counter(
        (r.mid, r.session_start, r.session_end, r.page_views, r.total_during_time)
        for r in R.device_sessions(page_rows, gap_ms=gap).collect()
    )
    assert got == _brute_sessions(rows, gap)


def test_sessions_around_time_zero_equal_brute_force(spark):
    rows = [("m", ts, 1) for ts in (-25, -11, -10, -9, -1, 0, 1, 10, 11, 22, 22, 33, 43)] + [(None, 5, 1)]
    pages = spark.createDataFrame(rows, "mid string, ts long, during_time long")
    got = Counter(
        (r.mid, r.session_start, r.session_end, r.page_views, r.total_during_time)
        for r in R.device_sessions(pages, gap_ms=10).collect()
    )
    assert got == _brute_sessions(rows, 10)


def test_retention_equals_brute_force(spark, sf_mid):
    days = defaultdict(set)
    for r in split_jobs.common_context(spark, sf_mid).select("mid", "ts").collect():
        if r.mid is not None and r.ts != 0:
            days[r.mid].add(r.ts // 86_400_000)
    want = Counter((min(dates), day - min(dates)) for dates in days.values() for day in dates)
    epoch = datetime.date(1970, 1, 1)
    rows = report_jobs.device_retention(spark, sf_mid).collect()
    assert {((r.first_date - epoch).days, r.days_later): r.devices for r in rows} == want
    assert all(r.share == r.devices / want[(r.first_date - epoch).days, 0] for r in rows)


def _keyword(text):
    composed = unicodedata.normalize("NFC", text)
    return "".join(c.lower() for c in " ".join(composed.split()))


def test_keyword_counts_equal_brute_force(spark, sf_mid, page_rows):
    groups = defaultdict(lambda: [0, set(), set()])
    for r in page_rows.where("page_item_type = 'keyword' AND page_item IS NOT NULL").collect():
        k = _keyword(r.page_item)
        if not k:
            continue
        g = groups[k]
        g[0] += 1
        g[1].add(r.page_item)
        if r.mid is not None:
            g[2].add(r.mid)
    want = {k: (n, len(forms), len(mids)) for k, (n, forms, mids) in groups.items()}
    got = {r.keyword: (r.searches, r.raw_forms, r.devices) for r in report_jobs.search_keyword_counts(spark, sf_mid).collect()}
    assert got == want


def test_keyword_forms_collapse(spark):
    # Made-up search texts: case, white space runs and composed versus decomposed accents.
    texts = ["Café Press", "  café\tpress ", "CAFÉ  PRESS", "Straße", "STRASSE", "   "]
    df = spark.createDataFrame(
        [("m1", "p", t, "keyword") for t in texts], "mid string, page_id string, page_item string, page_item_type string"
    )
    got = {r.keyword: (r.searches, r.raw_forms) for r in R.search_keyword_counts(df).collect()}
    assert got == {"café press": (3, 3), "straße": (1, 1), "strasse": (1, 1)}


def test_keyword_devices_ignore_null_devices(spark):
    # Made-up searches: one keyword only ever searched without a device id.
    rows = [(None, "p", "Tea Cup", "keyword"), (None, "p", "tea cup", "keyword"), ("m1", "p", "mug", "keyword"),
            ("m1", "p", "mug", "keyword"), ("m2", "p", "MUG", "keyword"), ("m3", "p", "mug", "sku_id")]
    df = spark.createDataFrame(rows, "mid string, page_id string, page_item string, page_item_type string")
    got = {tuple(r) for r in R.search_keyword_counts(df).collect()}
    assert got == {("tea cup", 2, 2, 0), ("mug", 3, 2, 2)}


def test_profile_merge_equals_one_run(spark, sf_mid):
    context = report_jobs.context_with_positions(spark, sf_mid)
    cut = context.approxQuantile("ts", [0.5], 0.0)[0]
    early = R.device_profiles(context.where(F.col("ts") <= cut))
    late = R.device_profiles(context.where(F.col("ts") > cut))
    merged = R.profile_view(R.merge_device_profiles(early, late))
    whole = R.profile_view(R.device_profiles(context))
    assert Counter(tuple(r) for r in merged.collect()) == Counter(tuple(r) for r in whole.collect())


def test_batches_merged_into_the_stored_table_equal_one_run(spark, sf_small, scratch):
    context = report_jobs.context_with_positions(spark, sf_small)
    cut = context.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ts)")).first()[0]
    early, late = (R.device_profiles(context.where(part)) for part in (F.col("ts") <= cut, F.col("ts") > cut))
    early.limit(0).write.parquet(f"{scratch}/0")
    report_jobs.upsert_devices(spark, scratch, 0, early)
    report_jobs.upsert_devices(spark, scratch, 1, late)
    stored = R.profile_view(spark.read.parquet(f"{scratch}/2"))
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, R.profile_view(R.device_profiles(context)).collect()))


def test_backfill_counts_equal_queries(spark, sf_small, scratch):
    counts = {r.output: r.rows for r in backfill.backfill_log_split(spark, sf_small, scratch).collect()}
    for name, job in [("page", split_jobs.page_logs), ("rejected", split_jobs.quarantine_log_split)]:
        table = backfill.read_output(spark, scratch, name)
        assert table.columns == job(spark, sf_small).columns
        assert Counter(map(tuple, table.collect())) == Counter(map(tuple, job(spark, sf_small).collect()))
    want = {
        "page": split_jobs.page_logs(spark, sf_small).count(),
        "display": split_jobs.display_logs(spark, sf_small).count(),
        "action": split_jobs.action_logs(spark, sf_small).count(),
        "start": split_jobs.start_logs(spark, sf_small).count(),
        "error": split_jobs.error_logs(spark, sf_small).count(),
        "rejected": split_jobs.quarantine_log_split(spark, sf_small).count(),
    }
    assert counts == want
    # A rerun replaces the tables instead of appending.
    again = {r.output: r.rows for r in backfill.backfill_log_split(spark, sf_small, scratch).collect()}
    assert again == want


def test_backfill_files_are_well_compressed(spark, sf_small, scratch):
    backfill.backfill_log_split(spark, sf_small, scratch)
    assert all(".zstd." in name for name in backfill.read_outputs(spark, scratch).inputFiles())


def test_backfill_keeps_the_writer_setting(spark, sf_small, scratch):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    try:
        spark.conf.set(key, "2")
        got = {r.output: r.rows for r in backfill.backfill_log_split(spark, sf_small, scratch + "/low").collect()}
        assert spark.conf.get(key) == "2"
        spark.conf.set(key, "0")
        sorted_write = {r.output: r.rows for r in backfill.backfill_log_split(spark, sf_small, scratch + "/sorted").collect()}
        assert spark.conf.get(key) == "0"
        assert got == sorted_write
        page = Counter(map(tuple, backfill.read_output(spark, scratch + "/low", "page").collect()))
        assert page == Counter(map(tuple, backfill.read_output(spark, scratch + "/sorted", "page").collect()))
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def test_written_topics_read_back_once(spark, sf_small):
    got = Counter(tuple(r) for r in publish.write_topic(spark, sf_small).collect())
    want = Counter((r.topic, None, r.value) for r in split_jobs.route_logs(spark, sf_small).collect())
    assert got == want


def test_keyed_topics_keep_a_device_on_one_partition(spark, sf_small):
    rows = publish.write_topic_keyed(spark, sf_small).collect()
    counts = {r.topic: r.partition_count for r in tables.channels(spark, sf_small).collect()}
    placement = defaultdict(set)
    for r in rows:
        assert 0 <= r.partition < counts[r.topic]
        if r.key is not None:
            placement[(r.topic, r.key)].add(r.partition)
        else:
            assert r.topic == "dwd_error_log"
    assert all(len(p) == 1 for p in placement.values())
    want = Counter((r.topic, r.value) for r in split_jobs.route_logs(spark, sf_small).collect())
    assert Counter((r.topic, r.value) for r in rows) == want
