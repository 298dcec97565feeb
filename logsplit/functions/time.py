"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
_MS_PER_MINUTE = 60_000


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP column."""
    return F.unix_millis(ts)


def utc_date_of_millis(millis: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds long; null beyond the range of dates."""
    return F.date_from_unix_date(F.floor(millis / F.lit(_MS_PER_DAY)).try_cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    return utc_date_of_millis(epoch_millis(ts))


def minute_start(ts: Column) -> Column:
    """A TIMESTAMP truncated to its minute, in UTC."""
    millis = F.floor(epoch_millis(ts) / F.lit(_MS_PER_MINUTE)) * F.lit(_MS_PER_MINUTE)
    return F.timestamp_millis(millis)
