"""Parse raw strings into typed values. Invalid input yields null, regardless of the session's ANSI mode or time zone.

Spark's casts accept more than the source should send (``1d`` as a number, ``2026`` as a timestamp), so each
cast is guarded by a regex. Leading and trailing ASCII whitespace is ignored.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_BOOLEAN = "(?i)true|false|yes|no|[tfyn10]"
_DATE = r"\d{4}-\d\d-\d\d"
_MINUTE = r"[T ]\d\d:\d\d"
_SECOND = r":\d\d(?:\.\d+)?"
_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*(?:{pattern})\s*\z")


def is_finite(number: Column | str) -> Column:
    """Return false for NaN and infinite values, and null for null input."""
    return F.abs(number) < math.inf


def finite_positive(number: Column) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    return F.when((number > 0) & is_finite(number), number)


def as_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(_matches_fully(text, _INTEGER), text.try_cast("bigint"))


def as_number(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return F.when(is_finite(number) & _matches_fully(text, _NUMBER), number)


def as_flag(text: Column) -> Column:
    """Parse a case-insensitive boolean: ``true``/``false``, ``t``/``f``, ``yes``/``no``, ``y``/``n`` or ``1``/``0``."""
    return F.when(_matches_fully(text, _BOOLEAN), text.try_cast("boolean"))


def as_instant(text: Column) -> Column:
    """Parse an ISO-8601 date with optional time, fractional seconds and offset as a UTC ``timestamp_ntz``."""
    is_utc = _matches_fully(text, rf"{_DATE}(?:{_MINUTE}(?:{_SECOND}(?:Z|\+00:00)?)?)?")
    has_offset = _matches_fully(text, rf"{_DATE}{_MINUTE}(?:{_SECOND})?(?:{_OFFSET})")
    # Spark only parses an offset if the seconds are present.
    with_seconds = F.regexp_replace(text, rf"({_DATE}{_MINUTE})(?!:)", "$1:00")
    utc_timestamp = to_utc_ntz(with_seconds.try_cast("timestamp_ltz"))
    return F.when(is_utc, text.try_cast("timestamp_ntz")).when(
        has_offset, utc_timestamp
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a UTC ``timestamp_ntz`` as an ISO-8601 string with an offset."""
    return F.concat(
        F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("+00:00")
    )
