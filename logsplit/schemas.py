"""Schemas of the input tables and column orders of the five outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The message envelope: one row per message read from a topic.
ENVELOPE_COLUMNS = ["topic", "partition", "offset", "key", "value"]

ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# One row per partition named in one save of read positions.
LEDGER = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("commit_seq", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

CHANNELS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("partition_count", T.IntegerType()),
    ]
)

# Output routes, in the order the splitter emits them for one record.
ROUTES = ["page", "display", "action", "start", "error"]

# Device and user context shared by the four typed outputs, in their order.
CONTEXT_COLUMNS = [
    "mid",
    "user_id",
    "province_id",
    "channel",
    "is_new",
    "model",
    "operate_system",
    "version_code",
]

# Column order of each typed output. The page output places brand and
# during_time differently from display and action, and keeps the camel-case
# column name sourceType.
PAGE_COLUMNS = CONTEXT_COLUMNS + [
    "page_id",
    "last_page_id",
    "brand",
    "page_item",
    "page_item_type",
    "sourceType",
    "during_time",
    "ts",
]

_PAGE_CONTEXT = [
    "brand",
    "page_id",
    "last_page_id",
    "page_item",
    "page_item_type",
    "during_time",
    "sourceType",
]

DISPLAY_COLUMNS = CONTEXT_COLUMNS + _PAGE_CONTEXT + [
    "display_type",
    "display_item",
    "display_item_type",
    "display_order",
    "display_pos_id",
    "ts",
]

ACTION_COLUMNS = CONTEXT_COLUMNS + _PAGE_CONTEXT + [
    "action_id",
    "action_item",
    "action_item_type",
    "action_ts",
    "ts",
]

START_COLUMNS = CONTEXT_COLUMNS + [
    "brand",
    "entry",
    "open_ad_id",
    "loading_time_ms",
    "open_ad_ms",
    "open_ad_skip_ms",
    "ts",
]

COMMON_CONTEXT_COLUMNS = CONTEXT_COLUMNS + ["brand", "ts"]

ERROR_COLUMNS = ["err"]

OUTPUT_COLUMNS = {
    "page": PAGE_COLUMNS,
    "display": DISPLAY_COLUMNS,
    "action": ACTION_COLUMNS,
    "start": START_COLUMNS,
    "error": ERROR_COLUMNS,
}

# Columns holding longs in the typed outputs; every other one is a string.
LONG_COLUMNS = {
    "during_time",
    "ts",
    "action_ts",
    "loading_time_ms",
    "open_ad_ms",
    "open_ad_skip_ms",
}

# Reasons a message cannot be processed, in the order they are tested.
REJECT_REASONS = ["malformed_json", "missing_common", "bad_section", "bad_number"]
