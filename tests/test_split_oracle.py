"""Decode, split and report jobs against reference SQL written with DuckDB's JSON functions."""

import json
import os
from collections import Counter

import pytest

from logsplit.plans import report_jobs as R
from logsplit.plans import split_jobs as J
from logsplit.plans import split_sql as Q
from tests.oracle import assert_same, duck_rows

CASES = [
    (J.validate_logs, Q.VALIDATION_REASONS_SQL),
    (J.decode_logs, Q.SECTION_FLAGS_SQL),
    (J.coerce_fields, Q.COERCED_FIELDS_SQL),
    (J.quarantine_log_split, Q.REJECTED_MESSAGES_SQL),
    (J.common_context, Q.COMMON_CONTEXT_SQL),
    (J.page_logs, Q.PAGE_VIEWS_SQL),
    (J.display_logs, Q.IMPRESSIONS_SQL),
    (J.action_logs, Q.USER_ACTIONS_SQL),
    (J.start_logs, Q.APP_STARTS_SQL),
    (J.fanout_per_record, Q.FANOUT_SQL),
    (J.silent_records, Q.SILENT_RECORDS_SQL),
    (R.reject_reasons_summary, Q.REJECT_SUMMARY_SQL),
    (R.section_mix, Q.SECTION_MIX_SQL),
    (R.reconcile_split_counts, Q.RECONCILE_SQL),
    (R.late_arrivals, Q.LATENESS_SQL),
    (R.error_code_counts, Q.ERROR_CODES_SQL),
    (R.crash_groups, Q.CRASH_GROUPS_SQL),
    (R.items_bought_together, Q.BOUGHT_TOGETHER_SQL),
    (R.impressions_per_item, Q.IMPRESSIONS_PER_ITEM_SQL),
    (R.actions_per_item, Q.ACTIONS_PER_ITEM_SQL),
    (R.page_transitions, Q.PAGE_TRANSITIONS_SQL),
    (R.dwell_time_by_page, Q.DWELL_BY_PAGE_SQL),
    (R.daily_active_devices, Q.DAILY_ACTIVE_DEVICES_SQL),
    (R.start_load_time_by_version, Q.START_LOAD_TIME_SQL),
    (R.error_rate_by_version, Q.ERROR_RATE_BY_VERSION_SQL),
    (R.open_ad_skip_rate, Q.OPEN_AD_SKIP_SQL),
    (R.device_latest_profile, Q.DEVICE_PROFILE_SQL),
    (R.unknown_keys_report, Q.UNKNOWN_KEYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def _json_bag(values, drop_nulls):
    out = []
    for v in values:
        obj = json.loads(v)
        if drop_nulls:
            obj = {k: x for k, x in obj.items() if x is not None}
        out.append(json.dumps(obj, sort_keys=True, ensure_ascii=False))
    return Counter(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_objects_match_as_json(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = _json_bag([r.err for r in J.error_logs(spark, data_dir).collect()], False)
    want = _json_bag([r[0] for r in duck_rows(data_dir, Q.ERROR_OBJECTS_SQL)], False)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_messages_match_typed_rows(spark, data_root, folder):
    """Every encoded message is its typed row as JSON without null fields."""
    data_dir = os.path.join(data_root, folder)
    got = Counter()
    for r in J.encode_messages(spark, data_dir).collect():
        got[(r.route, json.dumps(json.loads(r.value), sort_keys=True, ensure_ascii=False))] += 1
    want = Counter()
    for route, sql in [
        ("page", Q.PAGE_VIEWS_SQL),
        ("display", Q.IMPRESSIONS_SQL),
        ("action", Q.USER_ACTIONS_SQL),
        ("start", Q.APP_STARTS_SQL),
    ]:
        con_rows = duck_rows(data_dir, sql.rstrip() + "\n")
        names = _columns(data_dir, sql)
        for row in con_rows:
            obj = {k: v for k, v in zip(names, row) if v is not None}
            want[(route, json.dumps(obj, sort_keys=True, ensure_ascii=False))] += 1
    assert got == want
    routed = J.route_logs(spark, data_dir)
    assert routed.count() == sum(want.values()) + J.error_logs(spark, data_dir).count()


def _columns(data_dir, sql):
    import duckdb

    con = duckdb.connect()
    for name in ["raw_log", "offset_ledger", "channels"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


