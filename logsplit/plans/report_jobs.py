"""Monitoring and analysis jobs over the split outputs."""

from __future__ import annotations

import posixpath
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsplit.operators import customers as C
from logsplit.operators import reports as R
from logsplit.operators import split as S
from logsplit.operators import visits as V
from logsplit.operators.decode import product_records
from logsplit.plans.split_jobs import INPUT_TOPIC, records
from logsplit.plans.workspace import new_workspace
from logsplit.sources import tables
from logsplit.sources.topics import read_topic


def reject_reasons_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reject_summary(records(spark, data_dir))


def section_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.section_mix(records(spark, data_dir))


def unknown_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unknown_keys(read_topic(tables.raw_log(spark, data_dir), INPUT_TOPIC))


def reconcile_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reconcile_counts(records(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_arrivals(records(spark, data_dir))


def error_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.error_code_counts(records(spark, data_dir))


def crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.crash_groups(records(spark, data_dir))


def impressions_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.impressions_per_item(S.display_rows(records(spark, data_dir)))


def actions_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.actions_per_item(S.action_rows(records(spark, data_dir)))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.page_transitions(S.page_rows(records(spark, data_dir)))


def dwell_time_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dwell_time_by_page(S.page_rows(records(spark, data_dir)))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_dwell_quantiles(S.page_rows(records(spark, data_dir)))


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_active_devices(S.common_context(records(spark, data_dir)))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.device_retention(S.common_context(records(spark, data_dir)))


def approx_daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_daily_active_devices(S.common_context(records(spark, data_dir)))


def start_load_time_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.start_load_time_by_version(S.start_rows(records(spark, data_dir)))


def error_rate_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.error_rate_by_version(records(spark, data_dir))


def open_ad_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.open_ad_skip_rate(S.start_rows(records(spark, data_dir)))


def search_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.search_keyword_counts(S.page_rows(records(spark, data_dir)))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.device_sessions(S.page_rows(records(spark, data_dir)))


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.visit_funnel(S.page_rows(records(spark, data_dir)))


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.click_through(V.item_events(product_records(records(spark, data_dir)).where("has_page")))


def link_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.link_devices(S.common_context(records(spark, data_dir)), new_workspace(spark, "link_devices"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.bought_together(S.page_rows(records(spark, data_dir)))


def context_with_positions(spark: SparkSession, data_dir: str, arrived: Column | None = None) -> DataFrame:
    """Common-context rows with their message partition and offset; ``arrived`` may choose messages."""
    recs = product_records(records(spark, data_dir))
    if arrived is not None:
        recs = recs.where(arrived)
    context = S.common_context_columns()
    return recs.select("partition", "offset", *context)


def device_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device with its latest attributes and first and last event times.

    The profiles are merged into a stored device table, which starts empty here.
    """
    table = posixpath.join(new_workspace(spark, "device_latest_profile"), "devices")
    profiles = R.device_profiles(context_with_positions(spark, data_dir))
    profiles.limit(0).write.parquet(posixpath.join(table, "0"))
    return R.profile_view(upsert_devices(spark, table, 0, profiles))


def upsert_device_profile(
    spark: SparkSession, data_dir: str, until: datetime = datetime(2026, 3, 6, tzinfo=timezone.utc)
) -> DataFrame:
    """Merge the profiles of messages that arrived at ``until`` or later into a table of those before."""
    table = posixpath.join(new_workspace(spark, "upsert_device_profile"), "devices")
    earlier = F.col("timestamp") < F.lit(until)
    stored = R.device_profiles(context_with_positions(spark, data_dir, earlier))
    stored.write.parquet(posixpath.join(table, "0"))
    later = R.device_profiles(context_with_positions(spark, data_dir, ~earlier))
    return R.profile_view(upsert_devices(spark, table, 0, later))


def upsert_devices(spark: SparkSession, table: str, version: int, later: DataFrame) -> DataFrame:
    """Merge a batch's profiles into a version of the stored device table by ``mid``, as the next version.

    The version merged into stays as it is, so readers of it are not disturbed.
    """
    stored = spark.read.schema(later.schema).parquet(posixpath.join(table, str(version)))
    merged = posixpath.join(table, str(version + 1))
    R.merge_device_profiles(stored, later).write.parquet(merged)
    return spark.read.schema(later.schema).parquet(merged)

