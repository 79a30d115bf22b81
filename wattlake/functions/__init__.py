"""Column-level functions: text, numbers and dates, all built on Spark expressions."""

from wattlake.functions.dates import in_month, month_label, parse_month_first_date, parse_timestamp_text
from wattlake.functions.numbers import to_boolean, to_double, to_long
from wattlake.functions.text import MISSING_TOKENS, is_missing, last_segment, null_if_missing, split_first

__all__ = [
    "MISSING_TOKENS",
    "in_month",
    "is_missing",
    "last_segment",
    "month_label",
    "null_if_missing",
    "parse_month_first_date",
    "parse_timestamp_text",
    "split_first",
    "to_boolean",
    "to_double",
    "to_long",
]
