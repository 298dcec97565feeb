"""Linked devices, baskets and crashes against plain Python over the same rows."""

import json
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from logsplit.operators import customers as C
from logsplit.operators import reports as R
from logsplit.operators.decode import decode_records
from logsplit.plans import report_jobs, split_jobs
from tests.helpers import envelope_of


def _groups(rows):
    """Walk from each device over the users it shares."""
    users, devices = defaultdict(set), defaultdict(set)
    for mid, user in rows:
        if mid is not None:
            users[mid] |= {user} - {None, ""}
            for known in users[mid]:
                devices[known].add(mid)
    found = {}
    for first in sorted(users):
        if first in found:
            continue
        group, open_ = {first}, [first]
        while open_:
            near = set().union(*(devices[user] for user in users[open_.pop()])) - group
            group |= near
            open_ += near
        size = len(group), len(set().union(*(users[mid] for mid in group)))
        found |= {mid: (mid, first, *size) for mid in group}
    return Counter(found.values())


def _linked(spark, rows, path):
    frame = spark.createDataFrame(rows, "mid string, user_id string")
    return Counter(map(tuple, C.link_devices(frame, path).collect()))


def test_devices_link_over_any_chain(spark, scratch):
    draw = random.Random(4)
    names = [f"m{at}" for at in range(300)]
    draw.shuffle(names)
    chain = [(names[at + step], f"chain{at}") for at in range(99) for step in (0, 1)]
    hot = [(mid, "everyone") for mid in names[100:160]]
    loose = [(draw.choice(names[160:]), f"u{draw.randrange(90)}") for _ in range(120)]
    odd = [(None, "everyone"), (None, None), ("alone", None), ("blank1", ""), ("blank2", ""), ("é", "chain3"), ("", "chain4")]
    rows = [*chain, *hot, *hot, *loose, *odd]
    assert _linked(spark, rows, f"{scratch}/all") == _groups(rows)
    assert _linked(spark, rows[:0], f"{scratch}/none") == Counter()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_devices_of_the_log_link(spark, data_root, folder):
    context = split_jobs.common_context(spark, f"{data_root}/{folder}").select("mid", "user_id")
    found = report_jobs.link_devices(spark, f"{data_root}/{folder}").collect()
    assert Counter(map(tuple, found)) == _groups([tuple(row) for row in context.collect()])


def test_baskets_count_each_pair_once(spark):
    # Made-up checkouts: empty parts, an item named twice, a resend, a single item, other pages.
    views = [("a", "2,10,2,,7"), ("b", "7,2"), ("b", "7,2"), ("c", "5"), ("d", ",,"), ("e", ""), ("f", None), ("g", "10,é,Z")]
    rows = [(mid, "sku_ids", item) for mid, item in views] + [("h", "sku_id", "2,7"), ("i", None, "2,7")]
    pages = spark.createDataFrame(rows, "mid string, page_item_type string, page_item string")
    baskets = [{"2", "10", "7"}, {"7", "2"}, {"5"}, {"10", "é", "Z"}]
    held = Counter(item for basket in baskets for item in basket)
    pairs = Counter(pair for basket in baskets for pair in combinations(sorted(basket), 2))
    want = {(a, b, n, n * len(baskets) / (held[a] * held[b])) for (a, b), n in pairs.items()}
    assert set(map(tuple, C.bought_together(pages).collect())) == want
    assert C.bought_together(pages.limit(0)).collect() == []


def test_crashes_group_by_exception_and_first_frame(spark):
    # Made-up crash messages.
    messages = [
        "app.Lost: node 7\n\tat app.Net.call(Net.java:12)\n\tat app.Main.run(Main.java:3)",
        "app.Lost: node 8\n  at app.Net.call(Net.java:99)",
        "app.Lost",
        "at app.Only.frame",
        "",
        "look at this\nnot at this",
        12,
        None,
        {"text": "at x"},
    ]
    values = [json.dumps({"common": {"mid": f"m{at % 2}", "vc": 3}, "err": {"msg": msg}}) for at, msg in enumerate(messages)]
    values.append(json.dumps({"err": json.dumps({"error_code": 1})}))
    found = R.crash_groups(decode_records(envelope_of(spark, values))).collect()
    assert {(row.exception, row.frame): (row.crashes, row.devices, row.versions) for row in found} == {
        ("app.Lost", "app.Net.call"): (2, 2, 1),
        ("app.Lost", None): (1, 1, 1),
        ("at app.Only.frame", "app.Only.frame"): (1, 1, 1),
        ("", None): (1, 1, 1),
        ("look at this", None): (1, 1, 1),
        (None, None): (4, 2, 1),
    }
