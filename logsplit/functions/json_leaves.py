"""Lenient reading of JSON leaves, as the log splitter reads them.

Every section and leaf is first decoded as text: Spark's JSON reader turns a
JSON string into its unquoted text, and a number, boolean, object or array into
its JSON text. On top of that text:

* a *string leaf* is the text itself, so ``42`` reads as ``"42"`` and ``true``
  as ``"true"``; absent or null stays null;
* a *long leaf* is an integer, or a string holding one, as its value, with
  fractions truncated toward zero; absent, null or ``""`` reads as 0;
* a *section* is present unless it is absent, null or ``""``; a string that
  holds a JSON object counts as that object.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of the field that Spark's JSON reader fills with text it cannot parse.
CORRUPT = "_corrupt_record"


def is_present(text: Column) -> Column:
    """True when a decoded section or leaf is there: not absent, null or ``""``."""
    return text.isNotNull() & (text != F.lit(""))


# A number outside strings, after everything since the last one; strings are skipped whole.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)


def has_fraction(text: Column) -> Column:
    """True for texts that may hold a bare number with a fraction or an exponent."""
    return text.rlike(r"[:,\[]\s*-?[0-9]++[.eE]")


def parse_whole(text: Column, kind: str) -> Column:
    """Parse text that must hold exactly one JSON value of the SQL type ``kind``.

    The value is the only entry of ``values``; ``is_whole`` tells whether the
    text held it and nothing else. Spark's reader stops at the end of the first
    value it finds. Inside an array, with a field after it, anything that follows
    the value is an error or shows. The reader also rewrites fractions (1.50 as
    1.5), so those are quoted before the parse.
    """
    as_written = F.when(has_fraction(text), F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')).otherwise(text)
    wrapped = F.concat(F.lit('{"values":['), as_written, F.lit('],"closed":1}'))
    schema = f"`values` ARRAY<{kind}>, closed INT, `{CORRUPT}` STRING"
    return F.from_json(wrapped, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_whole(parsed: Column) -> Column:
    """True when ``parse_whole`` found one value (which may be null) and nothing else."""
    alone = parsed.getField(CORRUPT).isNull() & (parsed.getField("closed") == 1)
    return F.coalesce(alone & (F.size(parsed.getField("values")) == 1), F.lit(False))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.transform(F.array(value), use).getItem(0)


def parse_object(text: Column, fields: list[str]) -> Column:
    """Parse JSON object text into a struct of string leaves.

    The struct carries ``_corrupt_record``, set when the text is not exactly one
    JSON object (a number, a string, an array, broken text, or more text after
    the object). Null text gives a null struct.
    """
    kind = f"STRUCT<{', '.join(f'`{name}` STRING' for name in fields)}>"

    def leaves(parsed: Column) -> Column:
        record = parsed.getField("values").getItem(0)
        found = is_whole(parsed) & record.isNotNull()
        return F.struct(*[record.getField(name).alias(name) for name in fields], F.when(~found, text).alias(CORRUPT))

    return F.when(text.isNotNull(), _once(parse_whole(text, kind), leaves))


def is_object(parsed: Column) -> Column:
    """True when ``parse_object`` found a JSON object."""
    return parsed.isNotNull() & parsed.getField(CORRUPT).isNull()


def parse_array(text: Column) -> Column:
    """Parse JSON array text into an array of element texts.

    Null when the text is not exactly one JSON array, so a lone object does not
    pass for a one-element array. Elements keep their JSON text, null stays null.
    """
    parsed = parse_whole(text, "ARRAY<STRING>")
    return _once(parsed, lambda found: F.when(is_whole(found), found.getField("values").getItem(0)))


def _integer_value(text: Column) -> Column:
    # Most values are plain integers: take the cheap cast first and fall back
    # to a decimal read, which also accepts fractions and exponents.
    return F.coalesce(
        text.try_cast("bigint"),
        text.try_cast("decimal(38,18)").try_cast("bigint"),
    )


def long_leaf(text: Column) -> Column:
    """Read a decoded leaf as a long: missing or ``""`` is 0, fractions truncate.

    Text that is not a number gives null; ``not_a_number`` flags those, and
    validation rejects their records before any output is built.
    """
    return F.when(~is_present(text), F.lit(0).cast("bigint")).otherwise(_integer_value(text))


def not_a_number(text: Column) -> Column:
    """True when a leaf is present and not empty, yet reads as no integer."""
    return is_present(text) & _integer_value(text).isNull()
