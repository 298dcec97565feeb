"""Monitoring and analysis reports over decoded records and typed outputs.

All of them are grouped aggregations. Counts, sums, minima, maxima and
``max_by`` aggregate partially on the map side, so a hot device, page or item
reaches the shuffle as one row per task rather than one row per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsplit.functions.json_leaves import long_leaf
from logsplit.functions.text import normalize_keyword
from logsplit.functions.time import epoch_millis, utc_date, utc_date_of_millis
from logsplit.operators.decode import (
    COMMON_KEYS,
    PAGE_KEYS,
    START_KEYS,
    TOP_KEYS,
    json_objects,
    product_records,
    valid_records,
)
from logsplit.operators.visits import SESSION_GAP_MS, chained, fragments

# Lateness bands by delay in milliseconds, upper bounds exclusive.
LATENESS_BANDS = [("on_time", 60_000), ("minutes", 3_600_000), ("hours", 86_400_000)]
# The first line of a stack trace that names a place in the code, up to its file name.
_FRAME = r"(?:^|\n)[ \t]*at ([^(\n]*)"


def reject_summary(records: DataFrame) -> DataFrame:
    """Rejected messages per partition and reason, with first and last offsets."""
    return (
        records.where(F.col("reason").isNotNull())
        .groupBy("partition", "reason")
        .agg(
            F.count("*").alias("rejected"),
            F.count_distinct("offset").alias("distinct_offsets"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )


def section_mix(records: DataFrame) -> DataFrame:
    """Messages per combination of sections present, for JSON-object messages."""
    return (
        records.where(F.col("has_common").isNotNull())
        .groupBy(
            "has_err",
            "has_common",
            "has_page",
            "has_start",
            F.col("n_displays").isNotNull().alias("has_displays"),
            F.col("n_actions").isNotNull().alias("has_actions"),
        )
        .agg(F.count("*").alias("messages"))
    )


def unknown_keys(messages: DataFrame) -> DataFrame:
    """Keys the job does not read, per place in the record, with message counts.

    Only ``common``, ``page`` and ``start`` given as JSON objects are
    inspected (a string holding an object is not); ``err`` never is. The
    sections are read as maps of raw text.
    """
    schema = "common MAP<STRING, STRING>, page MAP<STRING, STRING>, start MAP<STRING, STRING>"
    known = {"top": TOP_KEYS, "common": COMMON_KEYS, "page": PAGE_KEYS, "start": START_KEYS}
    objects = json_objects(messages).select(
        F.json_object_keys("value").alias("_top_keys"),
        F.from_json("value", schema, {"mode": "PERMISSIVE"}).alias("_m"),
    ).where(F.col("_top_keys").isNotNull())

    def unknown(keys, place: str):
        names = F.array(*[F.lit(k) for k in known[place]])
        found = F.array_distinct(F.array_except(keys, names))
        return F.transform(found, lambda k: F.struct(F.lit(place).alias("place"), k.alias("key_name")))

    per_message = F.concat(
        unknown(F.col("_top_keys"), "top"),
        *[
            F.coalesce(unknown(F.map_keys(F.col(f"_m.{place}")), place), F.array().cast(
                "array<struct<place:string,key_name:string>>"
            ))
            for place in ["common", "page", "start"]
        ],
    )
    return (
        objects.select(F.inline(per_message))
        .groupBy("place", "key_name")
        .agg(F.count("*").alias("messages"))
    )


def reconcile_counts(records: DataFrame) -> DataFrame:
    """Messages read per partition against messages produced, rejected and silent."""
    is_err = F.col("has_err")
    productive = ~is_err & (F.col("has_page") | F.col("has_start"))
    per_row = records.select(
        "partition",
        F.col("reason").isNotNull().cast("int").alias("rejected"),
        F.when(F.col("reason").isNull() & is_err, 1).otherwise(0).alias("errors"),
        F.when(F.col("reason").isNull() & ~is_err & ~F.col("has_page") & ~F.col("has_start"), 1)
        .otherwise(0)
        .alias("silent"),
        F.when(F.col("reason").isNull() & productive, 1).otherwise(0).alias("productive"),
        F.when(F.col("reason").isNull() & ~is_err & F.col("has_page"), 1).otherwise(0).alias("pages"),
        F.when(F.col("reason").isNull() & ~is_err & F.col("has_page"), F.coalesce("n_displays", F.lit(0)))
        .otherwise(0)
        .alias("displays"),
        F.when(F.col("reason").isNull() & ~is_err & F.col("has_page"), F.coalesce("n_actions", F.lit(0)))
        .otherwise(0)
        .alias("actions"),
        F.when(F.col("reason").isNull() & ~is_err & F.col("has_start"), 1).otherwise(0).alias("starts"),
    )
    sums = [F.sum(c).cast("bigint").alias(c) for c in
            ["rejected", "errors", "silent", "productive", "pages", "displays", "actions", "starts"]]
    return per_row.groupBy("partition").agg(F.count("*").alias("messages"), *sums)


def late_arrivals(records: DataFrame) -> DataFrame:
    """Valid non-error records per arrival day and lateness band."""
    delay = epoch_millis(F.col("timestamp")) - long_leaf(F.col("ts_text"))
    band = F.when(F.col("delay") < 0, F.lit("ahead"))
    for name, bound in LATENESS_BANDS:
        band = band.when(F.col("delay") < bound, F.lit(name))
    band = band.otherwise(F.lit("days"))
    return (
        product_records(records)
        .select(utc_date(F.col("timestamp")).alias("arrival_date"), delay.alias("delay"))
        .groupBy("arrival_date", band.alias("band"))
        .agg(F.count("*").alias("records"), F.max("delay").alias("max_delay_ms"))
    )


def error_code_counts(records: DataFrame) -> DataFrame:
    """Error messages per arrival day and error code."""
    err = F.from_json(F.col("err"), "error_code STRING, msg STRING")
    return (
        valid_records(records)
        .where(F.col("has_err"))
        .select(utc_date(F.col("timestamp")).alias("arrival_date"), err.alias("_e"))
        .groupBy("arrival_date", F.col("_e.error_code").alias("error_code"))
        .agg(
            F.count("*").alias("errors"),
            F.count(F.col("_e.msg")).alias("with_message"),
        )
    )


def crash_groups(records: DataFrame) -> DataFrame:
    """Crashes by exception and topmost place in the code, with the devices and versions they hit.

    The exception is the message's first line up to a colon, and the place is its first
    stack frame without file and line number. A message that isn't a text has neither.
    """
    held = F.from_json("err", "msg VARIANT").getField("msg")
    msg = F.when(F.schema_of_variant(held) == "STRING", held.cast("string"))
    crashes = valid_records(records).where("has_err").select("timestamp", "common.mid", "common.vc", msg.alias("msg"))
    exception = F.substring_index(F.substring_index("msg", "\n", 1), ":", 1)
    frame = F.when(F.col("msg").rlike(_FRAME), F.regexp_extract("msg", _FRAME, 1))
    return crashes.groupBy(exception.alias("exception"), frame.alias("frame")).agg(
        F.count("*").alias("crashes"),
        F.count_distinct("mid").alias("devices"),
        F.count_distinct("vc").alias("versions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def impressions_per_item(displays: DataFrame) -> DataFrame:
    """Impressions per displayed item, with distinct devices and pages."""
    return displays.groupBy("display_item_type", "display_item").agg(
        F.count("*").alias("impressions"),
        F.count_distinct("mid").alias("devices"),
        F.count_distinct("page_id").alias("pages"),
    )


def actions_per_item(actions: DataFrame) -> DataFrame:
    """Actions per kind and target item, with distinct devices and time span."""
    return actions.groupBy("action_id", "action_item_type", "action_item").agg(
        F.count("*").alias("actions"),
        F.count_distinct("mid").alias("devices"),
        F.min("action_ts").alias("first_action_ts"),
        F.max("action_ts").alias("last_action_ts"),
    )


def page_transitions(pages: DataFrame) -> DataFrame:
    """Navigation steps from previous page to current page."""
    return pages.groupBy("last_page_id", "page_id").agg(
        F.count("*").alias("views"),
        F.count_distinct("mid").alias("devices"),
        F.sum("during_time").alias("total_during_time"),
    )


def dwell_time_by_page(pages: DataFrame) -> DataFrame:
    """Views, total, mean and longest dwell time per page."""
    return pages.groupBy("page_id").agg(
        F.count("*").alias("views"),
        F.sum("during_time").alias("total_during_time"),
        (F.sum("during_time") / F.count("*")).cast("double").alias("avg_during_time"),
        F.max("during_time").alias("max_during_time"),
    )


def approx_dwell_quantiles(pages: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of dwell time per page, rank error at most 1/accuracy.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    memory per group is bounded by ``accuracy`` whatever the group's size.
    """
    q = F.percentile_approx("during_time", [0.5, 0.9], accuracy)
    return pages.groupBy("page_id").agg(F.count("*").alias("views"), q.alias("_q")).select(
        "page_id",
        "views",
        F.col("_q")[0].alias("p50_during_time"),
        F.col("_q")[1].alias("p90_during_time"),
    )


def daily_active_devices(context: DataFrame) -> DataFrame:
    """Distinct devices, users and new devices per event day."""
    new_mid = F.when(F.col("is_new") == F.lit("1"), F.col("mid"))
    return (
        context.select(utc_date_of_millis(F.col("ts")).alias("event_date"), "mid", "user_id", new_mid.alias("_new"))
        .groupBy("event_date")
        .agg(
            F.count_distinct("mid").alias("devices"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("_new").alias("new_devices"),
        )
    )


def device_retention(context: DataFrame) -> DataFrame:
    """For the new devices of each day, how many came back so many days later, and their share.

    A device counts once a day, so the windows see days of a device and not its messages.
    Records without a device or an event time, or dated outside the years 1 to 9999, don't count.
    """
    date = utc_date_of_millis(F.col("ts")).alias("date")
    days = context.where("mid IS NOT NULL AND ts != 0").select("mid", date).distinct()
    days = days.where(F.year("date").between(1, 9999))
    first = F.min("date").over(Window.partitionBy("mid"))
    counts = (
        days.select(first.alias("first_date"), "date")
        .select("first_date", F.date_diff("date", "first_date").alias("days_later"))
        .groupBy("first_date", "days_later")
        .agg(F.count("*").alias("devices"))
    )
    new = F.max(F.when(F.col("days_later") == 0, F.col("devices"))).over(Window.partitionBy("first_date"))
    return counts.withColumn("share", F.col("devices") / new)


def approx_daily_active_devices(context: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per event day with HyperLogLog++ sketches.

    Each task keeps one fixed-size sketch per day, so memory and shuffle do
    not grow with the number of devices.
    """
    return (
        context.select(utc_date_of_millis(F.col("ts")).alias("event_date"), "mid")
        .groupBy("event_date")
        .agg(F.approx_count_distinct("mid", relative_sd).alias("devices_estimate"))
    )


def start_load_time_by_version(starts: DataFrame) -> DataFrame:
    """Starts, mean and longest loading time per app version and OS."""
    return starts.groupBy("version_code", "operate_system").agg(
        F.count("*").alias("starts"),
        F.avg("loading_time_ms").cast("double").alias("avg_loading_time_ms"),
        F.max("loading_time_ms").alias("max_loading_time_ms"),
    )


def error_rate_by_version(records: DataFrame) -> DataFrame:
    """Share of valid records that are error records, per app version."""
    return (
        valid_records(records)
        .groupBy(F.col("common.vc").alias("version_code"))
        .agg(
            F.count("*").alias("records"),
            F.count(F.when(F.col("has_err"), 1)).alias("error_records"),
        )
        .select(
            "version_code",
            "records",
            "error_records",
            (F.col("error_records") / F.col("records")).cast("double").alias("error_rate"),
        )
    )


def open_ad_skip_rate(starts: DataFrame) -> DataFrame:
    """How often the opening ad is skipped, per ad id."""
    return (
        starts.groupBy("open_ad_id")
        .agg(
            F.count("*").alias("starts"),
            F.count(F.when(F.col("open_ad_skip_ms") > 0, 1)).alias("skipped"),
            F.avg("open_ad_ms").cast("double").alias("avg_open_ad_ms"),
        )
        .select(
            "open_ad_id",
            "starts",
            "skipped",
            (F.col("skipped") / F.col("starts")).cast("double").alias("skip_rate"),
            "avg_open_ad_ms",
        )
    )


def search_keyword_counts(pages: DataFrame) -> DataFrame:
    """Searches per normalized keyword, with raw spellings and distinct devices.

    Rows are first reduced to one per (raw text, device) pair. The distinct
    texts, with their search counts, are an aggregate of those pairs, and the
    Unicode normalization runs once per distinct text, not once per search.
    Searches and spellings per keyword come from the texts; devices come from
    the pairs joined to their keyword. Both branches read the same shuffle of
    the pairs, so the logs are decoded once.
    """
    searches = pages.where(
        (F.col("page_item_type") == F.lit("keyword")) & F.col("page_item").isNotNull()
    )
    per_form = searches.groupBy("page_item", "mid").agg(F.count("*").alias("_n"))
    forms = (
        per_form.groupBy("page_item")
        .agg(F.sum("_n").alias("_form_searches"))
        .withColumn("keyword", normalize_keyword(F.col("page_item")))
        .where(F.col("keyword") != F.lit(""))
    )
    per_keyword = forms.groupBy("keyword").agg(
        F.sum("_form_searches").alias("searches"),
        F.count("*").alias("raw_forms"),
    )
    devices = (
        per_form.join(forms.select("page_item", "keyword"), "page_item")
        .groupBy("keyword")
        .agg(F.count_distinct("mid").alias("devices"))
    )
    return per_keyword.join(devices, "keyword").select("keyword", "searches", "raw_forms", "devices")


def device_sessions(pages: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Visits of each device: page views no more than ``gap_ms`` apart.

    Views of one device within a block of time no longer than the gap always
    belong to one visit, so they are first summed up by block, before the
    shuffle. Only these fragments are put in order and chained into visits.
    """
    sums = [F.count("*").alias("_views"), F.sum("during_time").alias("_dwell")]
    return (
        chained(fragments(pages, gap_ms + 1, *sums), gap_ms)
        .groupBy("mid", "_visit")
        .agg(
            F.min("_start").alias("session_start"),
            F.max("_end").alias("session_end"),
            F.sum("_views").alias("page_views"),
            F.sum("_dwell").alias("total_during_time"),
        )
        .select(
            "mid",
            F.col("_visit").cast("int").alias("session_seq"),
            "session_start",
            "session_end",
            (F.col("session_end") - F.col("session_start")).alias("duration_ms"),
            "page_views",
            "total_during_time",
        )
    )


PROFILE_ATTRIBUTES = ["user_id", "brand", "model", "operate_system", "version_code", "channel", "province_id"]
PROFILE_COLUMNS = ["mid", "first_ts", "last_ts", "records"] + PROFILE_ATTRIBUTES


def device_profiles(context_rows: DataFrame) -> DataFrame:
    """One row per device: first and last event time, records, latest attributes.

    ``context_rows`` are common-context rows with ``partition`` and
    ``offset``. The latest row is the one with the largest ``ts``, ties broken
    by offset and then partition; its ordering key is kept in ``_latest`` so
    that profiles of later batches can be merged in.
    """
    order = F.struct(F.col("ts"), F.col("offset"), F.col("partition"))
    attrs = F.struct(*[F.col(c) for c in PROFILE_ATTRIBUTES])
    return (
        context_rows.where(F.col("mid").isNotNull())
        .groupBy("mid")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("records"),
            F.max_by(attrs, order).alias("_attrs"),
            F.max(order).alias("_latest"),
        )
        .select("mid", "first_ts", "last_ts", "records", "_attrs.*", "_latest")
    )


def merge_device_profiles(existing: DataFrame, later: DataFrame) -> DataFrame:
    """Upsert profiles of a later batch into existing ones, keyed by ``mid``.

    Equals ``device_profiles`` over both batches' rows together.
    """
    both = existing.unionByName(later)
    attrs = F.struct(*[F.col(c) for c in PROFILE_ATTRIBUTES])
    return (
        both.groupBy("mid")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("records").alias("records"),
            F.max_by(attrs, F.col("_latest")).alias("_attrs"),
            F.max("_latest").alias("_latest"),
        )
        .select("mid", "first_ts", "last_ts", "records", "_attrs.*", "_latest")
    )


def profile_view(profiles: DataFrame) -> DataFrame:
    """Profiles without the internal ordering key."""
    return profiles.select(*PROFILE_COLUMNS)
