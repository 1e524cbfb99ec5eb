"""Schedule adherence checks and hour totals for parsed punches.

Comparisons against a missing schedule time return null, which ``count_if`` does not count.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlake.functions.clock import interval
from shiftlake.schemas import TOTAL_HOURS
from shiftlake.settings import GRACE

MAX_PUNCH_DURATION = timedelta(hours=24)


def punch_duration() -> Column:
    return F.col("punch_out_datetime") - F.col("punch_in_datetime")


def arrival_delay() -> Column:
    return F.col("punch_in_datetime") - F.col("scheduled_start_datetime")


def departure_delay() -> Column:
    return F.col("punch_out_datetime") - F.col("scheduled_end_datetime")


def is_late_arrival(grace: timedelta = GRACE) -> Column:
    return arrival_delay() > interval(grace)


def is_early_departure(grace: timedelta = GRACE) -> Column:
    return departure_delay() < interval(-grace)


def is_overtime(grace: timedelta = GRACE) -> Column:
    """Return whether clocked time (not reported hours) exceeds scheduled time plus ``grace``.

    Timestamp subtraction is expensive, so this reuses the two delays that the other checks need.
    """
    return departure_delay() - arrival_delay() > interval(grace)


def has_plausible_length(max_duration: timedelta = MAX_PUNCH_DURATION) -> Column:
    """Return whether the punch duration is positive and at most ``max_duration``."""
    has_positive_duration = F.col("punch_out_datetime") > F.col("punch_in_datetime")
    return has_positive_duration & (punch_duration() <= interval(max_duration))


def total_hours(hours: Column | str) -> Column:
    """Sum hours, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(hours), F.lit(0)).cast(TOTAL_HOURS)
