"""Typed outputs of the splitter: error, common context, page, display, action, start.

Each function takes the records of ``decode_records`` and returns one typed
output. Rules carried by every output:

* an error wins: a record with ``err`` gives its ``err`` object and nothing else;
* ``page`` and ``start`` are tested independently, so one record can feed both;
* ``displays`` and ``actions`` are read only when the record has a page; each
  element gives one row and nothing is de-duplicated;
* a missing string is null and a missing long is 0.

All of them are narrow transformations (filter, projection, explode): the
split never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsplit.functions.json_leaves import long_leaf
from logsplit.operators.decode import product_records, valid_records
from logsplit.schemas import (
    ACTION_COLUMNS,
    COMMON_CONTEXT_COLUMNS,
    DISPLAY_COLUMNS,
    PAGE_COLUMNS,
    START_COLUMNS,
)


def _common() -> dict[str, Column]:
    c = F.col("common")
    return {
        "mid": c.getField("mid"),
        "user_id": c.getField("uid"),
        "province_id": c.getField("ar"),
        "channel": c.getField("ch"),
        "is_new": c.getField("is_new"),
        "model": c.getField("md"),
        "operate_system": c.getField("os"),
        "version_code": c.getField("vc"),
        "brand": c.getField("ba"),
        "ts": long_leaf(F.col("ts_text")),
    }


def _page() -> dict[str, Column]:
    p = F.col("page")
    return {
        "page_id": p.getField("page_id"),
        "last_page_id": p.getField("last_page_id"),
        "page_item": p.getField("item"),
        "page_item_type": p.getField("item_type"),
        "sourceType": p.getField("source_type"),
        "during_time": long_leaf(p.getField("during_time")),
    }


def _display(d: Column) -> dict[str, Column]:
    return {
        "display_type": d.getField("display_type"),
        "display_item": d.getField("item"),
        "display_item_type": d.getField("item_type"),
        "display_order": d.getField("order"),
        "display_pos_id": d.getField("pos_id"),
    }


def _action(a: Column) -> dict[str, Column]:
    return {
        "action_id": a.getField("action_id"),
        "action_item": a.getField("item"),
        "action_item_type": a.getField("item_type"),
        "action_ts": long_leaf(a.getField("ts")),
    }


def _start() -> dict[str, Column]:
    s = F.col("start")
    return {
        "entry": s.getField("entry"),
        "open_ad_id": s.getField("open_ad_id"),
        "loading_time_ms": long_leaf(s.getField("loading_time")),
        "open_ad_ms": long_leaf(s.getField("open_ad_ms")),
        "open_ad_skip_ms": long_leaf(s.getField("open_ad_skip_ms")),
    }


def _ordered(columns: list[str], exprs: dict[str, Column]) -> list[Column]:
    return [exprs[name].alias(name) for name in columns]


def page_row() -> Column:
    """Struct of one page-output row of the current record."""
    return F.struct(*_ordered(PAGE_COLUMNS, {**_common(), **_page()}))


def display_row(element: Column) -> Column:
    """Struct of one display-output row for a displays element."""
    return F.struct(*_ordered(DISPLAY_COLUMNS, {**_common(), **_page(), **_display(element)}))


def action_row(element: Column) -> Column:
    """Struct of one action-output row for an actions element."""
    return F.struct(*_ordered(ACTION_COLUMNS, {**_common(), **_page(), **_action(element)}))


def start_row() -> Column:
    """Struct of one start-output row of the current record."""
    return F.struct(*_ordered(START_COLUMNS, {**_common(), **_start()}))


def error_rows(records: DataFrame) -> DataFrame:
    """The ``err`` object alone, as JSON text, of each valid error record."""
    return valid_records(records).where(F.col("has_err")).select("err")


def common_context_columns() -> list[Column]:
    """The ten common-context columns of a record, for use in a projection."""
    return _ordered(COMMON_CONTEXT_COLUMNS, _common())


def common_context(records: DataFrame) -> DataFrame:
    """Device and user fields plus event time of each valid non-error record."""
    return product_records(records).select(*_ordered(COMMON_CONTEXT_COLUMNS, _common()))


def page_rows(records: DataFrame) -> DataFrame:
    """One page-view row per valid non-error record that has a page."""
    return (
        product_records(records)
        .where(F.col("has_page"))
        .select(*_ordered(PAGE_COLUMNS, {**_common(), **_page()}))
    )


def display_rows(records: DataFrame) -> DataFrame:
    """One impression row per displays element of each page record."""
    return (
        product_records(records)
        .where(F.col("has_page"))
        .select("*", F.explode("displays").alias("_d"))
        .select(*_ordered(DISPLAY_COLUMNS, {**_common(), **_page(), **_display(F.col("_d"))}))
    )


def action_rows(records: DataFrame) -> DataFrame:
    """One action row per actions element of each page record."""
    return (
        product_records(records)
        .where(F.col("has_page"))
        .select("*", F.explode("actions").alias("_a"))
        .select(*_ordered(ACTION_COLUMNS, {**_common(), **_page(), **_action(F.col("_a"))}))
    )


def start_rows(records: DataFrame) -> DataFrame:
    """One app-start row per valid non-error record that has a start section."""
    return (
        product_records(records)
        .where(F.col("has_start"))
        .select(*_ordered(START_COLUMNS, {**_common(), **_start()}))
    )


def fanout_counts(records: DataFrame) -> DataFrame:
    """Rows each valid message adds to each of the five outputs."""
    is_err = F.col("has_err")
    page = F.when(~is_err & F.col("has_page"), 1).otherwise(0)
    return valid_records(records).select(
        "partition",
        "offset",
        page.alias("page"),
        (page * F.coalesce(F.col("n_displays"), F.lit(0))).cast("int").alias("display"),
        (page * F.coalesce(F.col("n_actions"), F.lit(0))).cast("int").alias("action"),
        F.when(~is_err & F.col("has_start"), 1).otherwise(0).alias("start"),
        F.when(is_err, 1).otherwise(0).alias("error"),
    )


def silent_rows(records: DataFrame) -> DataFrame:
    """Valid messages with no error, page or start: they produce nothing."""
    return (
        product_records(records)
        .where(~F.col("has_page") & ~F.col("has_start"))
        .select(
            "partition",
            "offset",
            F.col("common.mid").alias("mid"),
            long_leaf(F.col("ts_text")).alias("ts"),
        )
    )
