"""Parsing of the free-text columns: placeholders, id lists, distances and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "no value" in the hand-typed columns, besides SQL NULL: empty text and
# the literal word null (case sensitive).
MISSING_TOKENS: tuple[str, ...] = ("", "null")

# A comma-separated entry that is a whole number once spaces around it are trimmed.
_WHOLE_NUMBER_ENTRY = r"(?:^|,) *([0-9]+) *(?=,|\z)"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the value is NULL or one of the placeholder tokens; never NULL itself."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def is_present(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Negation of :func:`is_missing`; never NULL."""
    return ~is_missing(c, tokens)


def present_or_null(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The value itself, or NULL when it is one of the placeholder tokens."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def id_array(c: Column | str) -> Column:
    """Ids written in a comma-separated text, as ``array<bigint>`` in written order.

    Entries are trimmed of spaces; entries that are not whole numbers are dropped and
    repeats are kept. NULL, empty and placeholder text give an empty array, never NULL.
    """
    entries = F.regexp_extract_all(_col(c), F.lit(_WHOLE_NUMBER_ENTRY), 1)
    ids = F.filter(F.transform(entries, lambda s: s.try_cast("bigint")), lambda x: x.isNotNull())
    return F.coalesce(ids, F.array().cast("array<bigint>"))


def decimal_text(c: Column | str) -> Column:
    """Distance text with every ``km`` removed and surrounding spaces trimmed."""
    return F.trim(F.replace(_col(c), F.lit("km"), F.lit("")))


def km_value(c: Column | str) -> Column:
    """Kilometres as ``double``: the text without ``km``, when it is a plain decimal number."""
    t = decimal_text(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def leading_number(c: Column | str) -> Column:
    """All leading digits as a ``bigint`` (``'105 minutes'`` gives 105); NULL when none."""
    return F.regexp_substr(_col(c), F.lit("^[0-9]+")).try_cast("bigint")


def two_digit_number(c: Column | str) -> Column:
    """The first two characters as a ``bigint`` when both are digits, else NULL.

    This reproduces a reading of durations that assumes two-digit minutes, so
    ``'105'`` gives 10 and ``'9 mins'`` gives NULL.
    """
    return F.regexp_substr(_col(c), F.lit("^[0-9]{2}")).try_cast("bigint")
