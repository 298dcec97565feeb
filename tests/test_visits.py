"""Funnels, click-through and live visits against plain Python over the same rows."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logsplit.operators import split as S
from logsplit.operators import visits as V
from logsplit.operators.decode import product_records
from logsplit.plans import report_jobs, split_jobs
from logsplit.streaming.visits import join_visits


def _funnel(rows, steps, gap):
    """Walk each device's views in order of time."""
    views = defaultdict(list)
    for mid, ts, page in rows:
        if mid is not None:
            views[mid].append((ts, page))
    visits, devices = Counter(), defaultdict(set)
    for mid, own in views.items():
        own.sort(key=lambda view: view[0])
        starts = [at for at, view in enumerate(own) if not at or view[0] - own[at - 1][0] > gap]
        for first, last in zip(starts, [*starts[1:], len(own)], strict=True):
            at = None
            for step, name in enumerate(steps, 1):
                times = [ts for ts, page in own[first:last] if page == name and (at is None or ts >= at)]
                if not times:
                    break
                at = min(times)
                visits[step] += 1
                devices[step].add(mid)
    share = {step: visits[step] / visits[step - 1] if step > 1 and visits[step - 1] else None for step in range(1, len(steps) + 1)}
    return [(step, name, visits[step], len(devices[step]), share[step]) for step, name in enumerate(steps, 1)]


@pytest.mark.parametrize("gap", [10, 100_000])
def test_funnel_follows_the_steps_in_order(spark, gap, monkeypatch):
    monkeypatch.setattr(V, "STEP_BLOCK_MS", 4)
    draw = random.Random(gap)
    rows = [(draw.choice(["a", "b", "c", None]), draw.randint(-400, 400), draw.choice(["x", "y", "z", "other", None])) for _ in range(400)]
    pages = spark.createDataFrame(rows, "mid string, ts long, page_id string")
    found = V.visit_funnel(pages, ("x", "y", "z"), gap).orderBy("step").collect()
    assert [tuple(row) for row in found] == _funnel(rows, ("x", "y", "z"), gap)
    none = V.visit_funnel(pages.limit(0), ("x", "y"), gap).orderBy("step").collect()
    assert [tuple(row) for row in none] == [(1, "x", 0, 0, None), (2, "y", 0, 0, None)]


def test_funnel_over_the_log(spark, sf_mid):
    pages = S.page_rows(split_jobs.records(spark, sf_mid)).select("mid", "ts", "page_id")
    want = _funnel([tuple(row) for row in pages.collect()], V.PURCHASE_STEPS, V.SESSION_GAP_MS)
    assert [tuple(row) for row in report_jobs.visit_funnel(spark, sf_mid).orderBy("step").collect()] == want


def _click_through(events, window):
    views = defaultdict(set)
    for mid, kind, item, ts, shown in events:
        if not shown and None not in (mid, kind, item):
            views[mid, kind, item].add(ts)
    shown, opened = Counter(), Counter()
    for mid, kind, item, ts, impression in events:
        if impression:
            shown[kind, item] += 1
            opened[kind, item] += any(0 < view - ts <= window for view in views.get((mid, kind, item), ()))
    return {(*key, n, opened[key], opened[key] / n) for key, n in shown.items()}


def test_each_impression_meets_its_next_view(spark):
    draw = random.Random(8)
    kinds, items = ["sku", "ad", None], ["1", "2", None]
    events = [
        (draw.choice(["a", "b", None]), draw.choice(kinds), draw.choice(items), draw.randint(-200, 200), draw.random() < 0.7)
        for _ in range(600)
    ]
    frame = spark.createDataFrame(events, "mid string, item_type string, item string, ts long, shown boolean")
    assert set(map(tuple, V.click_through(frame, 20).collect())) == _click_through(events, 20)


def test_click_through_over_the_log(spark, sf_mid):
    records = split_jobs.records(spark, sf_mid)
    shown = S.display_rows(records).select("mid", "display_item_type", "display_item", "ts", F.lit(True))
    views = S.page_rows(records).select("mid", "page_item_type", "page_item", "ts", F.lit(False))
    events = [tuple(row) for row in [*shown.collect(), *views.collect()]]
    assert set(map(tuple, report_jobs.display_click_through(spark, sf_mid).collect())) == _click_through(events, V.CLICK_WINDOW_MS)
    assert V.item_events(product_records(records).where("has_page")).count() == len(events)


def test_visits_join_in_any_order():
    draw = random.Random(2)
    parts = [[start, start + draw.randint(0, 9), 1, 2] for start in draw.sample(range(2_000), 80)]
    whole = join_visits(parts, 10)
    known = []
    for at in range(0, 80, 7):
        known = join_visits(known + parts[at : at + 7], 10)
    assert known == whole and sum(visit[2] for visit in whole) == 80


def test_merged_profiles_equal_one_run_over_everything(spark, sf_mid):
    merged = report_jobs.upsert_device_profile(spark, sf_mid).collect()
    assert Counter(map(tuple, merged)) == Counter(map(tuple, report_jobs.device_latest_profile(spark, sf_mid).collect()))
