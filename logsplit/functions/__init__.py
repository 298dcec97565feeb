"""Column expressions used by the operators."""

from logsplit.functions.json_leaves import (
    is_present,
    long_leaf,
    not_a_number,
    parse_object,
    parse_array,
    is_object,
)
from logsplit.functions.time import epoch_millis, utc_date_of_millis, utc_date, minute_start
from logsplit.functions.text import normalize_keyword

__all__ = [
    "is_present",
    "long_leaf",
    "not_a_number",
    "parse_object",
    "parse_array",
    "is_object",
    "epoch_millis",
    "utc_date_of_millis",
    "utc_date",
    "minute_start",
    "normalize_keyword",
]
