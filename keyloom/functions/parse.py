"""Strict parsing of numbers and timestamps held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
# 'NaN', 'Infinity', 'n/a', '12..5' and the empty string are not numbers.
DECIMAL_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# A signed decimal integer with any number of leading zeros.
SIGNED_INTEGER = r"[+-]?[0-9]+"

# Local timestamp without zone, exactly YYYY-MM-DDTHH:MM:SS.
LOCAL_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _anchored(pattern: str) -> str:
    return r"\A(?:" + pattern + r")\z"


def to_double(c: Column) -> Column:
    """The text as a double when it is a decimal number, else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(_anchored(DECIMAL_NUMBER)), t.try_cast("double"))


def to_int32(c: Column) -> Column:
    """A signed decimal integer that fits 32 bits, else NULL ('+7', '007' and '-0' parse)."""
    return F.when(c.rlike(_anchored(SIGNED_INTEGER)), c.try_cast("int"))


def is_local_timestamp(c: Column) -> Column:
    return F.coalesce(c.rlike(_anchored(LOCAL_TIMESTAMP)), F.lit(False))


def to_local_timestamp(c: Column) -> Column:
    """A timestamp without zone when the text is exactly YYYY-MM-DDTHH:MM:SS, else NULL."""
    def part(start: int, length: int) -> Column:
        return c.substr(start, length).cast("int")

    # Neither way involves a session time zone; impossible dates such as February 30th give NULL.
    # The cast is faster, but only fields can make second 60 the start of the next minute.
    return F.when(c.rlike(_anchored(LOCAL_TIMESTAMP[:-len(":[0-9]{2}")] + ":[0-5][0-9]")), c.try_cast("timestamp_ntz")).when(
        c.rlike(_anchored(LOCAL_TIMESTAMP)),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )
