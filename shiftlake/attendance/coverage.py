"""Staffing coverage reports: hourly coverage, peak staffing and shifts.

These use only the punch timestamps, as the half-open interval [punch-in, punch-out). Punches that
end before they start or last more than a day are excluded.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.clock import (
    MICROS_PER_HOUR,
    hours_between,
    interval,
    micros_between,
    start_of_day,
)
from shiftlake.functions.punches import has_plausible_length, total_hours
from shiftlake.operators.running import (
    split_into_counted_chunks,
    running_max,
    running_sum,
)
from shiftlake.schemas import DATE, EMPLOYEE_ID, INT, PUNCH_KEY

MAX_BREAK_DURATION = timedelta(minutes=60)
MIN_REST_DURATION = timedelta(hours=11)


def staffing_by_hour(punches: DataFrame) -> DataFrame:
    """Sum clocked time by department and hour of week. A punch spans at most 25 hourly buckets."""
    week_start = start_of_day(F.trunc(F.col("punch_in_datetime").cast(DATE), "week"))
    intervals = punches.filter(has_plausible_length()).select(
        "department_name",
        micros_between(week_start, F.col("punch_in_datetime")).alias("start"),
        micros_between(week_start, F.col("punch_out_datetime")).alias("end"),
    )
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")
    hours = F.sequence(
        F.floor(start / MICROS_PER_HOUR), F.floor((end - 1) / MICROS_PER_HOUR)
    )
    overlap = F.least(end, (hour + 1) * MICROS_PER_HOUR) - F.greatest(
        start, hour * MICROS_PER_HOUR
    )
    return (
        intervals.withColumn("hour", F.explode(hours))
        .groupBy(
            "department_name",
            ((hour / 24).cast(INT) % 7 + 1).alias("day_of_week"),
            (hour % 24).cast(INT).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("pieces"),
            (F.sum(overlap.cast("double")) / MICROS_PER_HOUR).alias("staffed_hours"),
        )
    )


def peak_staffing(punches: DataFrame) -> DataFrame:
    """Return peak concurrent punches per department and month, and when the peak first occurred.

    Uses a sweep line: a running sum per department of +1 for punch-ins and -1 for punch-outs.
    """
    deltas = F.inline(
        F.array(
            F.struct(
                F.col("punch_in_datetime").alias("moment"), F.lit(1).alias("step")
            ),
            F.struct(
                F.col("punch_out_datetime").alias("moment"), F.lit(-1).alias("step")
            ),
        )
    )
    events = punches.filter(has_plausible_length()).select("department_name", deltas)
    # Punch-outs sort first on timestamp ties, so the last punch-in has the correct count.
    running_counts = split_into_counted_chunks(
        events, ["department_name"], ["moment", "step"]
    ).scan(on_clock=running_sum(F.col("step")))
    peak = F.min(F.struct((-F.col("on_clock")).alias("negated"), "moment"))
    return (
        running_counts.result()
        .filter(F.col("step") == 1)
        .withColumn("clock_month", F.trunc(F.col("moment").cast(DATE), "month"))
        .groupBy("department_name", "clock_month")
        .agg((-peak["negated"]).alias("peak_punches"), peak["moment"].alias("peak_at"))
    )


def work_shifts(
    punches: DataFrame,
    max_break: timedelta = MAX_BREAK_DURATION,
    min_rest: timedelta = MIN_REST_DURATION,
) -> DataFrame:
    """Sessionize each employee's punches into shifts, merging gaps of at most ``max_break``, and
    flag shifts preceded by less than ``min_rest``."""
    start, end, busy_until = map(
        F.col, ("punch_in_datetime", "punch_out_datetime", "busy_until")
    )
    intervals = punches.filter(has_plausible_length()).select(
        *PUNCH_KEY, end, "hours_worked"
    )
    is_new_shift = busy_until.isNull() | (start - busy_until > interval(max_break))
    sessionized = (
        split_into_counted_chunks(
            intervals, [EMPLOYEE_ID], ["punch_in_datetime", "punch_apply_date"]
        )
        .scan(busy_until=running_max(end, inclusive=False))
        .stored()
        .scan(shift_start=running_max(F.when(is_new_shift, start)))
        .result()
    )
    rest_hours = hours_between(
        F.max(F.when(is_new_shift, busy_until)), F.col("shift_start")
    )
    is_short_rest = F.coalesce(rest_hours < min_rest / timedelta(hours=1), F.lit(False))
    return sessionized.groupBy(EMPLOYEE_ID, "shift_start").agg(
        F.max(end).alias("shift_end"),
        F.count("*").alias("punches"),
        total_hours("hours_worked").alias("hours"),
        rest_hours.alias("rest_hours"),
        is_short_rest.alias("is_short_rest"),
    )
