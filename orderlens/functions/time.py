"""Calendar helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_timestamp(c: Column | str) -> Column:
    """Text in the form ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; NULL otherwise.

    Placeholders, other layouts and impossible dates give NULL instead of an error.
    """
    c = _col(c)
    return F.when(c.rlike(_LOCAL_TIMESTAMP), c.try_cast("timestamp_ntz"))


def minute_index(c: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a ``timestamp_ntz`` (floor)."""
    c = _col(c)
    return F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c) / 60)


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both truncated to the minute,
    then subtracted, so 10:00:59 to 10:01:01 is 1. Negative when ``end`` is earlier."""
    return (minute_index(end) - minute_index(start)).cast("bigint")


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53 (weeks start on Monday; 2021-01-01 is week 53)."""
    return F.weekofyear(_col(c))


def weekday_abbrev(c: Column | str) -> Column:
    """English three-letter weekday name, ``'Mon'`` to ``'Sun'``."""
    return F.dayname(_col(c))
