"""Column expressions for the hand-typed text columns and for calendar values.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage code
generation, with ``try_cast`` wherever dirty text could otherwise fail a query under
ANSI mode.
"""

from orderlens.functions.text import (
    MISSING_TOKENS,
    decimal_text,
    id_array,
    is_missing,
    is_present,
    km_value,
    leading_number,
    present_or_null,
    two_digit_number,
)
from orderlens.functions.time import (
    iso_week,
    minute_index,
    minutes_crossed,
    parse_local_timestamp,
    weekday_abbrev,
)

__all__ = [
    "MISSING_TOKENS",
    "decimal_text",
    "id_array",
    "is_missing",
    "is_present",
    "km_value",
    "leading_number",
    "present_or_null",
    "two_digit_number",
    "iso_week",
    "minute_index",
    "minutes_crossed",
    "parse_local_timestamp",
    "weekday_abbrev",
]
