"""Parse strings into typed values. Invalid input returns null, with or without ANSI mode.

Spark's casts are more lenient than the feed formats allow (``2025`` as a date, ``1e1`` as hours),
so each value is validated against a regex before casting.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlake.schemas import DATE, EXPERIENCE, HOURS, INT, TIMESTAMP_NTZ
from shiftlake.settings import TIME_SEPARATORS

# Accepted boolean strings (case-insensitive).
TRUE_VALUES = ("1", "on", "t", "tr", "tru", "true", "y", "ye", "yes")
FALSE_VALUES = ("0", "of", "off", "f", "fa", "fal", "fals", "false", "n", "no")

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_MICROS_PATTERN = r"(?:\.\d{1,6})"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::\d\d)?)"
_DECIMAL_PATTERN = r"\d+(?:\.\d+)?"
_NO_YEAR_ZERO = "(?!0000)"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^(?:{pattern})\z")


def _build_datetime_pattern(separators: str) -> str:
    return f"{_DATE_PATTERN}[{re.escape(separators)}]{_TIME_PATTERN}"


def looks_like_hours(text: Column) -> Column:
    """Return whether ``text`` is an unsigned plain decimal of any magnitude."""
    return _is_full_match(text, _DECIMAL_PATTERN)


def looks_like_timestamp(text: Column, separators: str = TIME_SEPARATORS) -> Column:
    """Return whether ``text`` starts with the datetime format, even if the value is invalid."""
    return text.rlike("^" + _build_datetime_pattern(separators))


def parse_hours(text: Column) -> Column:
    """Parse an unsigned plain decimal below 1000, rounding half up to two decimal places."""
    return F.when(looks_like_hours(text), text).try_cast(HOURS)


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return F.when(_is_full_match(text, _NO_YEAR_ZERO + _DATE_PATTERN), text).try_cast(
        DATE
    )


def parse_timestamp(text: Column, separators: str = TIME_SEPARATORS) -> Column:
    """Parse a wall-clock timestamp, truncating to microseconds and ignoring any time zone."""
    pattern = (
        _NO_YEAR_ZERO
        + _build_datetime_pattern(separators)
        + rf"(?:\.\d+)?{_TIMEZONE_PATTERN}?"
    )
    normalized = F.regexp_replace(
        text, rf"^({_DATE_PATTERN}).({_TIME_PATTERN}{_MICROS_PATTERN}?).*", "$1 $2"
    )
    # Fast path: nearly all values can be cast directly, skipping the regex replacement.
    is_castable = _is_full_match(
        text, f"{_NO_YEAR_ZERO}{_DATE_PATTERN} {_TIME_PATTERN}{_MICROS_PATTERN}?"
    ) & (" " in separators)
    return (
        F.when(is_castable, text)
        .when(_is_full_match(text, pattern), normalized)
        .try_cast(TIMESTAMP_NTZ)
    )


def parse_experience(text: Column) -> Column:
    """Parse a signed plain decimal with magnitude below 1000, rounding to one decimal place.
    Surrounding spaces are ignored."""
    return F.when(
        _is_full_match(text, f" *[+-]?{_DECIMAL_PATTERN} *"), F.trim(text)
    ).try_cast(EXPERIENCE)


def parse_integer(text: Column) -> Column:
    """Parse a signed 32-bit integer, ignoring surrounding spaces."""
    return F.when(_is_full_match(text, r" *[+-]?\d+ *"), F.trim(text)).try_cast(INT)


def parse_flag(text: Column) -> Column:
    """Parse one of the accepted boolean strings, ignoring surrounding spaces."""

    def matches_any(values: tuple[str, ...]) -> Column:
        return _is_full_match(text, f" *(?i:{'|'.join(values)}) *")

    return F.when(matches_any(TRUE_VALUES), True).when(matches_any(FALSE_VALUES), False)
