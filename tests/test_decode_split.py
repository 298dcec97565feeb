"""Golden record and edge cases of decoding, validation and splitting."""

import json

import pytest

from logsplit.operators import decode, encode, split
from tests.helpers import envelope_of

# A made-up record that feeds all four typed outputs at once; each field has
# its own value so that a swapped column shows.
GOLDEN = (
    '{"common":{"ar":"11","uid":42,"ch":"web","os":"Android","is_new":"1","md":"M9","mid":"mid_7",'
    '"vc":"v2","ba":"Acme"},"page":{"page_id":"detail","item":"30","item_type":"sku_id",'
    '"during_time":1500,"last_page_id":"首页","source_type":"promotion"},'
    '"displays":[{"display_type":"query","item":"31","item_type":"activity_id","pos_id":5,"order":2}],'
    '"actions":[{"action_id":"cart_add","item":"32","item_type":"coupon_id","ts":1704067200700}],'
    '"start":{"entry":"icon","loading_time":900,"open_ad_id":8,"open_ad_ms":3000,"open_ad_skip_ms":1200},'
    '"ts":1704067200000}'
)

CONTEXT = {
    "mid": "mid_7",
    "user_id": "42",
    "province_id": "11",
    "channel": "web",
    "is_new": "1",
    "model": "M9",
    "operate_system": "Android",
    "version_code": "v2",
    "brand": "Acme",
}
PAGE = {
    "page_id": "detail",
    "last_page_id": "首页",
    "page_item": "30",
    "page_item_type": "sku_id",
    "sourceType": "promotion",
    "during_time": 1500,
}


def _counts(spark, value):
    records = decode.decode_records(envelope_of(spark, [value]))
    return (
        split.page_rows(records).count(),
        split.display_rows(records).count(),
        split.action_rows(records).count(),
        split.start_rows(records).count(),
        split.error_rows(records).count(),
    ), records


def test_golden_record_messages(spark):
    records = decode.decode_records(envelope_of(spark, [GOLDEN]))
    got = [(r.route, json.loads(r.value)) for r in encode.encoded_messages(records).collect()]
    ts = 1704067200000
    assert got == [
        ("page", {**CONTEXT, **PAGE, "ts": ts}),
        (
            "display",
            {
                **CONTEXT,
                **PAGE,
                "display_type": "query",
                "display_item": "31",
                "display_item_type": "activity_id",
                "display_order": "2",
                "display_pos_id": "5",
                "ts": ts,
            },
        ),
        (
            "action",
            {
                **CONTEXT,
                **PAGE,
                "action_id": "cart_add",
                "action_item": "32",
                "action_item_type": "coupon_id",
                "action_ts": 1704067200700,
                "ts": ts,
            },
        ),
        (
            "start",
            {
                **CONTEXT,
                "entry": "icon",
                "open_ad_id": "8",
                "loading_time_ms": 900,
                "open_ad_ms": 3000,
                "open_ad_skip_ms": 1200,
                "ts": ts,
            },
        ),
    ]


def test_typed_outputs_match_their_messages(spark):
    records = decode.decode_records(envelope_of(spark, [GOLDEN]))
    page = split.page_rows(records).collect()[0].asDict()
    assert page == {**CONTEXT, **PAGE, "ts": 1704067200000}
    assert split.page_rows(records).columns[:10] == [
        "mid", "user_id", "province_id", "channel", "is_new", "model",
        "operate_system", "version_code", "page_id", "last_page_id",
    ]


EDGE_CASES = [
    ('{"common":{},"page":{},"start":{},"err":{"code":7},"ts":1}', (0, 0, 0, 0, 1), None),
    ('{"err":{}}', (0, 0, 0, 0, 1), None),
    ('{"err":{"code":7},"page":5,"ts":"abc"}', (0, 0, 0, 0, 1), None),
    ('{"err":null,"common":{},"page":{},"ts":1}', (1, 0, 0, 0, 0), None),
    ('{"common":{},"page":{},"start":{},"ts":1}', (1, 0, 0, 1, 0), None),
    ('{"common":{},"displays":[{}],"actions":[{}],"ts":1}', (0, 0, 0, 0, 0), None),
    ('{"common":{},"start":{},"displays":5,"ts":1}', (0, 0, 0, 1, 0), None),
    ('{"common":{},"page":{},"displays":[],"actions":null,"ts":1}', (1, 0, 0, 0, 0), None),
    ('{"common":{},"ts":1,"extra":true}', (0, 0, 0, 0, 0), None),
    ('{"common":{},"page":{},"actions":[{"ts":9},{"ts":8}],"ts":1}', (1, 0, 2, 0, 0), None),
    ('{"common":{},"page":{}}', (1, 0, 0, 0, 0), None),
    ('{"common":{"is_new":true},"page":{"during_time":12.9},"ts":"13"}', (1, 0, 0, 0, 0), None),
    ('{"common":{},"page":"{\\"page_id\\":\\"x\\"}","ts":1}', (1, 0, 0, 0, 0), None),
    ('{"err":"","common":{},"page":{},"ts":""}', (1, 0, 0, 0, 0), None),
    (
        '{"common":{},"page":{},"displays":[{"order":1},{"order":1}],"actions":[{},{},{}],"ts":1}',
        (1, 2, 3, 0, 0),
        None,
    ),
    ('{"common":', (0, 0, 0, 0, 0), "malformed_json"),
    ('[{"ts":1}]', (0, 0, 0, 0, 0), "malformed_json"),
    (None, (0, 0, 0, 0, 0), "malformed_json"),
    ('{"err":"boom"}', (0, 0, 0, 0, 0), "bad_section"),
    ('{"page":{},"ts":1}', (0, 0, 0, 0, 0), "missing_common"),
    ('{"common":{},"page":{},"displays":{"order":1},"ts":1}', (0, 0, 0, 0, 0), "bad_section"),
    ('{"common":{},"page":{},"displays":[null],"ts":1}', (0, 0, 0, 0, 0), "bad_section"),
    ('{"common":{},"page":{},"ts":"abc"}', (0, 0, 0, 0, 0), "bad_number"),
    # More odd shapes: an empty text, a blank one, a number at the root.
    ("", (0, 0, 0, 0, 0), "malformed_json"),
    ("   ", (0, 0, 0, 0, 0), "malformed_json"),
    ("5", (0, 0, 0, 0, 0), "malformed_json"),
    ('{"common":"oops","ts":1}', (0, 0, 0, 0, 0), "bad_section"),
    ('{"common":{},"page":{},"actions":[{"ts":"x"}],"ts":1}', (0, 0, 0, 0, 0), "bad_number"),
    ('{"common":{},"start":{"open_ad_ms":true},"ts":1}', (0, 0, 0, 0, 0), "bad_number"),
    ('{"common":{},"start":{},"page":{"during_time":"oops"},"ts":1}', (0, 0, 0, 0, 0), "bad_number"),
    ('{"common":{},"displays":[null],"actions":"x","ts":1}', (0, 0, 0, 0, 0), None),
]


@pytest.mark.parametrize("value,expected,reason", EDGE_CASES)
def test_edge_cases(spark, value, expected, reason):
    counts, records = _counts(spark, value)
    assert counts == expected
    assert [r.reason for r in records.select("reason").collect()] == [reason]


def test_error_payload_is_err_alone(spark):
    _, records = _counts(spark, '{"common":{},"page":{},"start":{},"err":{"code":7},"ts":1}')
    assert [json.loads(r.err) for r in split.error_rows(records).collect()] == [{"code": 7}]


def test_missing_longs_are_zero_and_nulls_are_left_out(spark):
    records = decode.decode_records(envelope_of(spark, ['{"common":{},"page":{}}']))
    values = [json.loads(r.value) for r in encode.encoded_messages(records).collect()]
    assert values == [{"during_time": 0, "ts": 0}]


def test_loose_types_coerce(spark):
    value = '{"common":{"is_new":true},"page":{"during_time":12.9},"ts":"13"}'
    records = decode.decode_records(envelope_of(spark, [value]))
    values = [json.loads(r.value) for r in encode.encoded_messages(records).collect()]
    assert values == [{"is_new": "true", "during_time": 12, "ts": 13}]
    row = decode.coerced_fields(records).collect()[0]
    assert (row.user_id, row.is_new, row.ts, row.during_time) == (None, "true", 13, 12)


def test_section_as_string_holding_object(spark):
    value = '{"common":{},"page":"{\\"page_id\\":\\"x\\"}","ts":1}'
    records = decode.decode_records(envelope_of(spark, [value]))
    assert [r.page_id for r in split.page_rows(records).collect()] == ["x"]


def test_action_rows_keep_record_time(spark):
    value = '{"common":{},"page":{},"actions":[{"ts":9},{"ts":8}],"ts":1}'
    records = decode.decode_records(envelope_of(spark, [value]))
    got = sorted((r.action_ts, r.ts) for r in split.action_rows(records).collect())
    assert got == [(8, 1), (9, 1)]


def test_section_flags(spark):
    values = ['{"common":{},"page":{},"displays":[{},{}],"actions":5,"err":""}', "nope"]
    records = decode.decode_records(envelope_of(spark, values))
    rows = decode.section_flags(records).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.has_err, r.has_common, r.has_page, r.has_start, r.n_displays, r.n_actions) == (
        False, True, True, False, 2, None,
    )


def test_fanout_never_multiplies(spark):
    value = '{"common":{},"page":{},"displays":[{},{},{}],"actions":[{},{}],"start":{},"ts":1}'
    records = decode.decode_records(envelope_of(spark, [value]))
    r = split.fanout_counts(records).collect()[0]
    assert (r.page, r.display, r.action, r.start, r.error) == (1, 3, 2, 1, 0)
    assert encode.routed_messages(records).count() == 7


# Made-up messages in lenient, odd or broken shapes, each a case where the
# single parse of the whole text and the section-by-section parse could part.
LENIENT_SHAPES = [
    GOLDEN,
    '{"common":{"mid":"m1","ar":1.50},"page":{"page_id":"home","during_time":"7.9"},"ts":12345678901234567890123}',
    '{"common":{"mid":"m1"},"page":{"page_id":"x","item":{"a":[1,2]}},"ts":1}',
    '{"common":{"mid":"m\\u00e9\\n\\"q"},"start":{"entry":"icon","loading_time":"12.9"},"ts":"5"}',
    '{"common":"","page":{"page_id":"a"},"ts":1}',
    '{"common":{"mid":"m"},"page":"","ts":1}',
    '{"common":{"mid":"m"},"page":{"page_id":"a"},"displays":[null,{"item":"1"}],"ts":1}',
    '{"common":{"mid":"m"},"page":{"page_id":"a"},"displays":[],"actions":[{"ts":"x"}],"ts":1}',
    '{"common":{"mid":"m"},"common":{"mid":"n"},"page":{"page_id":"a"},"ts":1}',
    '{"common":"{\\"mid\\":\\"s\\"}","page":{"page_id":"a"},"ts":1}',
    '{"common":{"mid":"m"},"displays":5,"ts":1}',
    '{"common":{"mid":"m"},"page":{"page_id":"a"},"displays":"[{\\"item\\":1}]","ts":1}',
    '{"err":{"error_code":1,"msg":"x"},"ts":1}',
    '{"err":"{\\"error_code\\":2}","ts":1}',
    '{"err":"oops","ts":1}',
    '{"err":5,"ts":1}',
    '{"err":"","common":{"mid":"m"},"ts":1}',
    '{"common":{},"page":{},"ts":""}',
    '{"common":{"mid":"m"},"ts":1} trailing',
    "[1,2]",
    '"str"',
    "null",
    "",
    None,
    "{}",
    '{"common":null}',
    '{"common":{"mid":"m"},"start":{"loading_time":true},"ts":1}',
    '{"common":{"mid":"m"},"start":[],"ts":1}',
    '{"common":{"mid":"m"},"page":{"page_id":"a"},"actions":[{"ts":1.7},{"ts":-2.5}],"ts":-0.0}',
    '{"common":{"mid":"m","_corrupt_record":"x"},"ts":1}',
    '{"common":{"mid":"m"},"ts":1,"_corrupt_record":"y"}',
]


def _same_records(one, other):
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_single_parse_matches_section_by_section(spark):
    messages = envelope_of(spark, LENIENT_SHAPES)
    assert _same_records(
        decode.decode_records(messages), decode.decode_records(messages, single_parse=False)
    )


def test_single_parse_matches_on_odd_tables(spark, odd_dir):
    from logsplit.sources import tables

    messages = tables.raw_log(spark, odd_dir)
    assert _same_records(
        decode.decode_records(messages), decode.decode_records(messages, single_parse=False)
    )
