"""Repair rejected messages whose record is only wrong in places that can be left out.

* A long leaf that is no number is removed, so that it reads as 0.
* An object in place of the ``displays`` or ``actions`` array becomes its only element.
* Elements of these arrays that are null or no objects are removed.

Everything else stays as it is read. The repaired text holds only the keys that the
splitter reads, with sections as strings, which it reads like the sections themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsplit.functions.json_leaves import is_object, is_whole, not_a_number, parse_array, parse_object, parse_whole
from logsplit.operators.decode import ACTION_KEYS, PAGE_KEYS, START_KEYS, START_LONG_KEYS, TOP_KEYS


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), use).getItem(0)


def _number(leaf: Column) -> Column:
    """The leaf, unless it is there and no number."""
    return F.when(~F.coalesce(not_a_number(leaf), F.lit(False)), leaf)


def _object(text: Column, keys: list[str], longs: list[str]) -> Column:
    """The text of an object without long leaves that are no numbers; null for anything else."""

    def repaired(parsed: Column) -> Column:
        leaves = [parsed.getField(key) for key in keys]
        leaves = [_number(leaf) if key in longs else leaf for key, leaf in zip(keys, leaves, strict=True)]
        fields = [leaf.alias(key) for key, leaf in zip(keys, leaves, strict=True)]
        return F.when(is_object(parsed), F.to_json(F.struct(*fields)))

    return _once(parse_object(text, keys), repaired)


def _elements(text: Column, repaired: Callable[[Column], Column]) -> Column:
    """The text of an array with its elements repaired, and without those that are no objects."""
    elements = F.coalesce(parse_array(text), F.when(is_object(parse_object(text, [])), F.array(text)))
    found = F.filter(F.transform(elements, repaired), lambda element: element.isNotNull())
    return F.concat(F.lit("["), F.array_join(found, ","), F.lit("]"))


def repaired_text(top: Column) -> Column:
    """The message of a record whose keys were read as texts."""
    whole = F.struct(*[top.getField(key).alias(key) for key in TOP_KEYS])
    mended = {
        "page": _object(top["page"], PAGE_KEYS, ["during_time"]),
        "start": _object(top["start"], START_KEYS, START_LONG_KEYS),
        "displays": _elements(top["displays"], lambda text: F.when(is_object(parse_object(text, [])), text)),
        "actions": _elements(top["actions"], lambda text: _object(text, ACTION_KEYS, ["ts"])),
    }
    for key, text in mended.items():
        whole = whole.withField(key, F.coalesce(text, top.getField(key)))
    return F.to_json(whole.withField("ts", _number(top["ts"])))


def repaired_messages(rejects: DataFrame) -> DataFrame:
    """The rejects with ``value`` repaired as far as it goes; text that is no JSON object stays as it is."""
    fields = ", ".join(f"`{key}` STRING" for key in TOP_KEYS)
    parsed = F.explode(F.array(parse_whole(F.col("value"), f"STRUCT<{fields}>"))).alias("_parsed")
    top = F.when(is_whole(F.col("_parsed")), F.col("_parsed.values")[0])
    rows = rejects.select("*", parsed).withColumn("_top", top).drop("_parsed")
    value = F.when(F.col("_top").isNotNull(), repaired_text(F.col("_top"))).otherwise(F.col("value"))
    return rows.withColumn("value", value).drop("_top")
