"""Decode, validate and coerce raw log messages.

``decode_records`` is the single place where message text is parsed. It turns
an envelope DataFrame (``topic, partition, offset, key, value`` and optionally
``timestamp``) into one *record* row per message, carrying:

* ``reason``: why the message cannot be processed, or null when it is valid;
* presence flags and array sizes of the record's sections;
* the decoded sections, every leaf still as text (``common``, ``page``,
  ``start``, ``displays``, ``actions``), the ``err`` object as JSON text and the
  top-level ``ts`` text.

Every later output is a projection of these records, so the JSON text is
decoded once per message no matter how many outputs read it. A message of the
usual shape takes one parse of its whole text; only a message in a lenient
shape (a section given as a string holding JSON, a section or element of
another type, broken text) is decoded again section by section. The parses sit
behind generators, which keep Catalyst from copying them into pushed-down
filters.

The two ways give the same record for every message both can read, with one
exception. A number beyond the range of a double, read as a string leaf, is
``"Infinity"`` (quoted) in the single parse and ``Infinity`` section by
section.

Validation rules, first that applies:

1. ``malformed_json``: value null, not JSON, or not an object at the root.
2. An error record (``err`` present) is checked for the shape of ``err`` only:
   ``bad_section`` unless it is an object.
3. ``missing_common`` when ``common`` is absent.
4. ``bad_section`` when ``common``, ``page`` or ``start`` is present but not an
   object, or, with a page, ``displays`` or ``actions`` is present but not an
   array of objects.
5. ``bad_number`` when ``ts`` or a long leaf on the record's route is present,
   not empty, and not a number or a string holding one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsplit.functions.json_leaves import (
    has_fraction,
    is_object,
    is_present,
    is_whole,
    long_leaf,
    not_a_number,
    parse_array,
    parse_object,
    parse_whole,
)

# Keys the job reads at each place of a record.
TOP_KEYS = ["err", "common", "page", "displays", "actions", "start", "ts"]
COMMON_KEYS = ["ar", "uid", "ch", "os", "is_new", "md", "mid", "vc", "ba"]
PAGE_KEYS = ["page_id", "item", "item_type", "during_time", "last_page_id", "source_type"]
DISPLAY_KEYS = ["display_type", "item", "item_type", "pos_id", "order"]
ACTION_KEYS = ["action_id", "item", "item_type", "ts"]
START_KEYS = ["entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms"]

# Long leaves of the start section.
START_LONG_KEYS = ["loading_time", "open_ad_ms", "open_ad_skip_ms"]

_TOP_FIELDS = ", ".join(f"`{k}` STRING" for k in TOP_KEYS)

# Columns that decode_records adds to the envelope.
RECORD_COLUMNS = [
    "reason",
    "has_err",
    "has_common",
    "has_page",
    "has_start",
    "n_displays",
    "n_actions",
    "err",
    "ts_text",
    "common",
    "page",
    "start",
    "displays",
    "actions",
]


def _section(top: Column, name: str) -> Column:
    text = top.getField(name)
    return F.when(is_present(text), text)


def _elements(text: Column, keys: list[str]) -> tuple[Column, Column]:
    """Element texts of a JSON array section, and the elements parsed."""
    texts = parse_array(text)
    parsed = F.transform(texts, lambda e: parse_object(e, keys))
    return texts, parsed


def _strip(parsed: Column, keys: list[str]) -> Column:
    """Drop the parser's corrupt-record field from a parsed object."""
    return F.when(
        parsed.isNotNull(), F.struct(*[parsed.getField(k).alias(k) for k in keys])
    )


def _leaves(keys: list[str]) -> str:
    return ", ".join(f"`{k}` STRING" for k in keys)


# The whole record in one parse: objects as structs, arrays of objects as
# arrays of structs, every leaf as text. A record of any other shape (a section
# given as a string, an element that is not an object, broken text) sets the
# corrupt-record field and is decoded section by section instead.
_WHOLE_FIELDS = ", ".join(
    [
        "`err` STRING",
        f"`common` STRUCT<{_leaves(COMMON_KEYS)}>",
        f"`page` STRUCT<{_leaves(PAGE_KEYS)}>",
        f"`displays` ARRAY<STRUCT<{_leaves(DISPLAY_KEYS)}>>",
        f"`actions` ARRAY<STRUCT<{_leaves(ACTION_KEYS)}>>",
        f"`start` STRUCT<{_leaves(START_KEYS)}>",
        "`ts` STRING",
    ]
)


def _one_record(parsed: Column, text: Column) -> Column:
    """The record of a parse, with the error object as it stands in ``text``."""
    record = parsed.getField("values").getItem(0)
    err = record.getField("err")
    quoted = has_fraction(text) & err.isNotNull()
    err = F.when(quoted, F.from_json(text, "err STRING").getField("err")).otherwise(err)
    return F.when(is_whole(parsed), record.withField("err", err))


def _count(items: Column) -> Column:
    return F.when(items.isNotNull(), F.size(items))


def _reason(
    malformed: Column,
    err_is_object: Column,
    has_err: Column,
    has_common: Column,
    bad_section: Column,
    ts_text: Column,
    has_page: Column,
    page: Column,
    actions: Column,
    has_start: Column,
    start: Column,
) -> Column:
    """The first validation rule a record breaks, or null."""
    bad_number = (
        not_a_number(ts_text)
        | (has_page & not_a_number(page.getField("during_time")))
        | (
            has_page
            & F.coalesce(F.exists(actions, lambda a: not_a_number(a.getField("ts"))), F.lit(False))
        )
    )
    for key in START_LONG_KEYS:
        bad_number = bad_number | (has_start & not_a_number(start.getField(key)))
    return (
        F.when(malformed, F.lit("malformed_json"))
        .when(has_err, F.when(~err_is_object, F.lit("bad_section")))
        .when(~has_common, F.lit("missing_common"))
        .when(bad_section, F.lit("bad_section"))
        .when(bad_number, F.lit("bad_number"))
    )


def _whole_record(whole: Column) -> Column:
    """The record of a message whose single parse succeeded."""
    err_text = _section(whole, "err")
    has_err = err_text.isNotNull()
    common, page, start = whole.getField("common"), whole.getField("page"), whole.getField("start")
    displays, actions = whole.getField("displays"), whole.getField("actions")
    has_common, has_page, has_start = common.isNotNull(), page.isNotNull(), start.isNotNull()
    # Every element parsed as an object; only a null element is out of shape.
    null_element = F.coalesce(F.exists(displays, lambda d: d.isNull()), F.lit(False)) | F.coalesce(
        F.exists(actions, lambda a: a.isNull()), F.lit(False)
    )
    reason = _reason(
        malformed=F.lit(False),
        err_is_object=is_object(parse_object(err_text, [])),
        has_err=has_err,
        has_common=has_common,
        bad_section=has_page & null_element,
        ts_text=whole.getField("ts"),
        has_page=has_page,
        page=page,
        actions=actions,
        has_start=has_start,
        start=start,
    )
    return F.struct(
        reason.alias("reason"),
        has_err.alias("has_err"),
        has_common.alias("has_common"),
        has_page.alias("has_page"),
        has_start.alias("has_start"),
        _count(displays).alias("n_displays"),
        _count(actions).alias("n_actions"),
        err_text.alias("err"),
        whole.getField("ts").alias("ts_text"),
        common.alias("common"),
        page.alias("page"),
        start.alias("start"),
        displays.alias("displays"),
        actions.alias("actions"),
    )


def _text_record() -> Column:
    """The record of a message decoded section by section (see ``_text_sections``)."""
    malformed = F.col("_malformed")
    err_text = F.col("_err_text")
    has_err = err_text.isNotNull()
    has_common = F.col("_has_common")
    has_page = F.col("_has_page")
    has_start = F.col("_has_start")
    ts_text = F.col("_ts_text")
    common, page, start = F.col("_common"), F.col("_page"), F.col("_start")
    display_texts, displays = F.col("_display_texts"), F.col("_displays")
    action_texts, actions = F.col("_action_texts"), F.col("_actions")

    def bad_array(texts: Column, parsed: Column, present: Column) -> Column:
        return present & (texts.isNull() | F.exists(parsed, lambda p: ~is_object(p)))

    bad_section = (
        (has_common & ~is_object(common))
        | (has_page & ~is_object(page))
        | (has_start & ~is_object(start))
        | (has_page & bad_array(display_texts, displays, F.col("_has_displays")))
        | (has_page & bad_array(action_texts, actions, F.col("_has_actions")))
    )
    reason = _reason(
        malformed=malformed,
        err_is_object=is_object(F.col("_err_parsed")),
        has_err=has_err,
        has_common=has_common,
        bad_section=bad_section,
        ts_text=ts_text,
        has_page=has_page,
        page=page,
        actions=actions,
        has_start=has_start,
        start=start,
    )
    return F.struct(
        reason.alias("reason"),
        F.when(~malformed, has_err).alias("has_err"),
        F.when(~malformed, has_common).alias("has_common"),
        F.when(~malformed, has_page).alias("has_page"),
        F.when(~malformed, has_start).alias("has_start"),
        _count(display_texts).alias("n_displays"),
        _count(action_texts).alias("n_actions"),
        err_text.alias("err"),
        ts_text.alias("ts_text"),
        _strip(common, COMMON_KEYS).alias("common"),
        _strip(page, PAGE_KEYS).alias("page"),
        _strip(start, START_KEYS).alias("start"),
        F.transform(displays, lambda p: _strip(p, DISPLAY_KEYS)).alias("displays"),
        F.transform(actions, lambda p: _strip(p, ACTION_KEYS)).alias("actions"),
    )


def _text_sections(top: Column) -> list[Column]:
    """Sections parsed one by one from the top-level texts in ``top``."""
    err_text = _section(top, "err")
    common_text = _section(top, "common")
    page_text = _section(top, "page")
    start_text = _section(top, "start")
    displays_text = _section(top, "displays")
    actions_text = _section(top, "actions")
    display_texts, displays = _elements(displays_text, DISPLAY_KEYS)
    action_texts, actions = _elements(actions_text, ACTION_KEYS)
    return [
        top.isNull().alias("_malformed"),
        err_text.alias("_err_text"),
        common_text.isNotNull().alias("_has_common"),
        page_text.isNotNull().alias("_has_page"),
        start_text.isNotNull().alias("_has_start"),
        displays_text.isNotNull().alias("_has_displays"),
        actions_text.isNotNull().alias("_has_actions"),
        top.getField("ts").alias("_ts_text"),
        parse_object(err_text, []).alias("_err_parsed"),
        parse_object(common_text, COMMON_KEYS).alias("_common"),
        parse_object(page_text, PAGE_KEYS).alias("_page"),
        parse_object(start_text, START_KEYS).alias("_start"),
        display_texts.alias("_display_texts"),
        displays.alias("_displays"),
        action_texts.alias("_action_texts"),
        actions.alias("_actions"),
    ]


def decode_records(messages: DataFrame, single_parse: bool = True) -> DataFrame:
    """Parse each message into a record with its validation reason.

    The input's columns are kept; the columns of ``RECORD_COLUMNS`` are added.

    Most messages are decoded by one parse of the whole text into structs of
    text leaves. A message that parse cannot take whole (a section given as a
    string, a section or element of another shape, broken text) is decoded
    section by section: the top-level keys as texts, then each section from
    its text, which applies the lenient rules. Both give the same record for a
    message that both can read; ``single_parse=False`` sends every message
    the section-by-section way.

    Each step sits in its own projection behind a generator, so that Spark
    evaluates each parse once per message and does not copy a parse into a
    pushed-down filter. The section-by-section parses are null, and cost
    nothing, for messages the single parse took whole.
    """
    keep = [F.col(f"`{c}`") for c in messages.columns]
    text = F.col("value") if single_parse else F.lit(None).cast("string")
    single = parse_whole(text, f"STRUCT<{_WHOLE_FIELDS}>")
    parsed = messages.select(*keep, F.explode(F.array(single)).alias("_parsed"))
    parsed_whole = parsed.select(*keep, _one_record(F.col("_parsed"), F.col("value")).alias("_whole"))

    whole = F.col("_whole")
    top = F.when(whole.isNull(), parse_whole(F.col("value"), f"STRUCT<{_TOP_FIELDS}>"))
    parsed_top = parsed_whole.select(
        *keep, whole, whole.isNotNull().alias("_is_whole"), F.explode(F.array(top)).alias("_parsed")
    )
    parsed_top = parsed_top.select(*keep, whole, "_is_whole", _one_record(F.col("_parsed"), F.col("value")).alias("_top"))
    sections = parsed_top.select(*keep, "_whole", "_is_whole", *_text_sections(F.col("_top")))
    record = F.when(F.col("_is_whole"), _whole_record(whole)).otherwise(_text_record())
    return sections.select(*keep, F.explode(F.array(record)).alias("_rec")).select(
        *keep, *[F.col(f"_rec.{c}").alias(c) for c in RECORD_COLUMNS]
    )


def json_objects(messages: DataFrame) -> DataFrame:
    """Messages whose value is exactly one JSON object, with their columns."""
    parsed = parse_whole(F.col("value"), "STRUCT<`ts` STRING>")
    found = messages.select("*", F.explode(F.array(parsed)).alias("_parsed"))
    return found.where(is_whole(F.col("_parsed")) & F.col("_parsed.values")[0].isNotNull()).drop("_parsed")


def valid_records(records: DataFrame) -> DataFrame:
    """Records that pass validation, error records included."""
    return records.where(F.col("reason").isNull())


def product_records(records: DataFrame) -> DataFrame:
    """Valid records without an error: the ones that feed the typed outputs."""
    return records.where(F.col("reason").isNull() & ~F.col("has_err"))


def section_flags(records: DataFrame) -> DataFrame:
    """Presence of each section and array sizes, for messages that are JSON objects."""
    return records.where(F.col("has_common").isNotNull()).select(
        "partition",
        "offset",
        "has_err",
        "has_common",
        "has_page",
        "has_start",
        "n_displays",
        "n_actions",
    )


def with_rejected_text(records: DataFrame) -> DataFrame:
    """The records without the text of valid messages, which no output needs, so that storing them takes less."""
    return records.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def rejects(records: DataFrame) -> DataFrame:
    """Messages that cannot be processed, whole, with the first failing reason."""
    return records.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", "reason"
    )


def reasons(records: DataFrame) -> DataFrame:
    """Partition, offset and validation reason (null when valid) of every message."""
    return records.select("partition", "offset", "reason")


def coerced_fields(records: DataFrame) -> DataFrame:
    """Loosely typed leaves of valid non-error records read as strings and longs."""
    return product_records(records).select(
        "partition",
        "offset",
        F.col("common.uid").alias("user_id"),
        F.col("common.is_new").alias("is_new"),
        long_leaf(F.col("ts_text")).alias("ts"),
        F.when(F.col("has_page"), long_leaf(F.col("page.during_time"))).alias("during_time"),
    )
