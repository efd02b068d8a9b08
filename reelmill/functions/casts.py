"""Safe casts from strings. Invalid input returns null, regardless of the session's ANSI mode or time zone.

Spark's built-in casts also accept ``1d``, ``NaN`` or ``2020-1``, so each cast validates the format with a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

SECONDS_PER_DAY = 86_400
# Epoch seconds for the start of year 1 and the end of year 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def is_blank(text: Column) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return F.isnull(text) | (F.trim(text) == "")


def is_finite(number: Column) -> Column:
    """Return false for NaN and positive or negative infinity."""
    return F.abs(number) < float("inf")


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign. Surrounding spaces are ignored."""
    return _null_unless_matches(text, INTEGER_PATTERN).try_cast("bigint")


def decimal_number(text: Column) -> Column:
    """Parse a finite double with an optional decimal point and exponent. Surrounding spaces are ignored."""
    number = text.try_cast("double")
    return F.when(_matches_pattern(text, DECIMAL_PATTERN) & is_finite(number), number)


def iso_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format. Surrounding spaces are ignored."""
    return _null_unless_matches(text, ISO_DATE_PATTERN).try_cast("date")


def parse_flag(text: Column) -> Column:
    """Return true only for the exact string ``True``. Never returns null."""
    return text.eqNullSafe("True")


def utc_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC, or null outside the years 1 to 9999."""
    valid_seconds = F.when(seconds.between(*EPOCH_SECONDS_RANGE), seconds)
    return F.timestamp_add(
        "SECOND", valid_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(_matches_pattern(text, pattern), text)
