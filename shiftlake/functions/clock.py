"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_*`` functions convert through the session time
zone, which distorts results around DST transitions. These helpers use interval arithmetic instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlake.schemas import BIGINT, DATE, TIMESTAMP_NTZ

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def wall_clock_literal(timestamp: datetime | None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(timestamp and timestamp.isoformat(" ")).cast(TIMESTAMP_NTZ)


def interval(duration: timedelta) -> Column:
    """Return an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast(BIGINT)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def start_of_day(timestamp: Column) -> Column:
    return timestamp.cast(DATE).cast(TIMESTAMP_NTZ)


def start_of_hour(timestamp: Column) -> Column:
    return start_of_day(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))
