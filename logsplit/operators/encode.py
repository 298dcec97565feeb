"""Encode typed rows as JSON messages and fan records out to output topics.

``routed_messages`` is the one-pass router: for every valid record it builds an
array of ``(route, value)`` messages with conditional expressions and unnests
it with ``inline``. The plan is a single scan with narrow operators, so it
scales with the input and never shuffles; a record with a page gives
``1 + displays + actions`` page-side messages, never their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsplit.operators.decode import valid_records
from logsplit.operators.split import action_row, display_row, page_row, start_row

_MESSAGES = "ARRAY<STRUCT<route: STRING, value: STRING>>"


def _empty() -> Column:
    return F.expr(f"CAST(array() AS {_MESSAGES})")


def _message(route: str, value: Column) -> Column:
    return F.struct(F.lit(route).alias("route"), value.alias("value"))


def _messages_of_record(include_error: bool) -> Column:
    is_err = F.col("has_err")
    page_side = ~is_err & F.col("has_page")
    parts = []
    if include_error:
        parts.append(F.when(is_err, F.array(_message("error", F.col("err")))))
    parts += [
        F.when(page_side, F.array(_message("page", F.to_json(page_row())))),
        F.when(
            page_side,
            F.transform("displays", lambda d: _message("display", F.to_json(display_row(d)))),
        ),
        F.when(
            page_side,
            F.transform("actions", lambda a: _message("action", F.to_json(action_row(a)))),
        ),
        F.when(~is_err & F.col("has_start"), F.array(_message("start", F.to_json(start_row())))),
    ]
    # concat is null when any part is null, so absent parts become empty arrays.
    return F.concat(*[F.coalesce(p, _empty()) for p in parts])


def routed_messages(records: DataFrame, include_error: bool = True, keep: list[str] | None = None) -> DataFrame:
    """One ``(route, value)`` row per message published for a valid record.

    ``keep`` names record columns to carry along (for example ``timestamp`` or
    ``partition``), ahead of ``route`` and ``value``.
    """
    keep_cols = [F.col(c) for c in (keep or [])]
    return valid_records(records).select(
        *keep_cols, F.inline(_messages_of_record(include_error))
    )


def encoded_messages(records: DataFrame) -> DataFrame:
    """Typed page, display, action and start rows rendered as JSON objects.

    Keys are the column names; null columns are left out and a long 0 is
    written.
    """
    return routed_messages(records, include_error=False)


def topic_for_route(routes_to_topics: dict[str, str]) -> Column:
    """Column mapping the ``route`` column to its output topic name."""
    pairs = []
    for route, topic in sorted(routes_to_topics.items()):
        pairs += [F.lit(route), F.lit(topic)]
    return F.element_at(F.create_map(*pairs), F.col("route"))


def route_logs(records: DataFrame, routes_to_topics: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Fan each valid record out to the output topics: one ``(topic, value)`` per message."""
    keep = keep or []
    return routed_messages(records, keep=keep).select(
        *keep, topic_for_route(routes_to_topics).alias("topic"), "value"
    )


def keyed_messages(records: DataFrame, routes_to_topics: dict[str, str]) -> DataFrame:
    """Routed messages keyed by device id; error messages carry no key."""
    routed = routed_messages(records, keep=["common"])
    key = F.when(F.col("route") != F.lit("error"), F.col("common.mid"))
    return routed.select(
        topic_for_route(routes_to_topics).alias("topic"), key.alias("key"), "value"
    )
