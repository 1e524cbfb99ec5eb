"""Attendance reports by employee.

The fact table is first aggregated by employee and day, week or month. Window partition sizes are
therefore bounded by the date range, even for a badge that is used in all departments at once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.attendance.measures import (
    sum_fact_measures,
    safe_divide,
    work_date,
    work_month,
)
from shiftlake.functions.dates import is_weekend
from shiftlake.functions.punches import total_hours
from shiftlake.operators.joins import join_on, large
from shiftlake.schemas import BIGINT, EMPLOYEE_ID, INT, TOTAL_HOURS


def employee_monthly_scorecard(fact: DataFrame) -> DataFrame:
    """Return each employee's monthly days worked, hours and punctuality, with the month-over-month
    change in hours."""
    monthly = fact.groupBy(EMPLOYEE_ID, work_month()).agg(
        _count_distinct_days().alias("days_worked"),
        _count_distinct_days(is_weekend(work_date())).alias("weekend_days"),
        *sum_fact_measures(
            "hours", "late_arrivals", "early_departures", "overtime_punches"
        ),
    )
    window = Window.partitionBy(EMPLOYEE_ID).orderBy("work_month")
    is_consecutive = F.lag("work_month").over(window) == F.add_months("work_month", -1)
    change = F.when(is_consecutive, F.col("hours") - F.lag("hours").over(window))
    return monthly.withColumns(
        {
            "hours_per_day": safe_divide("hours", "days_worked"),
            "hours_change": change.cast(TOTAL_HOURS),
        }
    )


def weekly_hours_vs_schedule(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Compare each employee's Monday-to-Sunday hours with their current scheduled weekly hours."""
    weekly = fact.groupBy(
        EMPLOYEE_ID, F.trunc(work_date(), "week").alias("week_start")
    ).agg(_count_distinct_days().alias("days_worked"), *sum_fact_measures("hours"))
    excess = (F.col("hours") - F.col("scheduled_weekly_hour")).cast(TOTAL_HOURS)
    schedules = employees.select(EMPLOYEE_ID, "scheduled_weekly_hour")
    return join_on(large(weekly), schedules, [EMPLOYEE_ID]).withColumn(
        "excess_hours", excess
    )


def rolling_hours(fact: DataFrame) -> DataFrame:
    """Sum hours over the trailing 7 and 28 calendar days for each employee and work date."""
    window = Window.partitionBy(EMPLOYEE_ID).orderBy("day_number")
    window_7d = window.rangeBetween(-6, 0)
    window_28d = window.rangeBetween(-27, 0)
    return (
        _daily_hours(fact)
        .select(
            EMPLOYEE_ID,
            "work_date",
            F.col("hours").alias("day_hours"),
            F.sum("hours").over(window_7d).cast(TOTAL_HOURS).alias("hours_7d"),
            F.sum("hours").over(window_28d).cast(TOTAL_HOURS).alias("hours_28d"),
            F.count("*").over(window_28d).alias("days_28d"),
        )
        .withColumn("average_28d", safe_divide("hours_28d", "days_28d"))
    )


def work_streaks(fact: DataFrame, min_days: int = 7) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive days worked."""
    # Gaps and islands: the date minus its row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy(EMPLOYEE_ID).orderBy("day_number")
    )
    return (
        _daily_hours(fact)
        .withColumn("streak", F.col("day_number") - row_number)
        .groupBy(EMPLOYEE_ID, "streak")
        .agg(
            F.min("work_date").alias("first_work_date"),
            F.max("work_date").alias("last_work_date"),
            F.count("*").cast(INT).alias("streak_days"),
            total_hours("hours").alias("hours"),
        )
        .filter(F.col("streak_days") >= min_days)
        .drop("streak")
    )


def idle_active_employees(
    punches: DataFrame, employees: DataFrame, as_of: date, idle_after_days: int = 45
) -> DataFrame:
    """Find active employees with no punches up to ``as_of`` ('never_clocked'), or whose last punch
    is more than ``idle_after_days`` old ('idle')."""
    last_punches = (
        punches.filter(F.col("punch_apply_date") <= as_of)
        .groupBy(EMPLOYEE_ID)
        .agg(F.max("punch_apply_date").alias("last_punch_date"))
    )
    idle_days = F.datediff(F.lit(as_of), "last_punch_date")
    status = F.when(idle_days.isNull(), "never_clocked").when(
        idle_days > idle_after_days, "idle"
    )
    active = employees.filter(F.col("is_active") & F.col(EMPLOYEE_ID).isNotNull())
    return (
        join_on(active, last_punches, [EMPLOYEE_ID], "left")
        .filter(status.isNotNull())
        .select(
            EMPLOYEE_ID,
            "department_name",
            status.alias("status"),
            "last_punch_date",
            idle_days.alias("idle_days"),
        )
    )


def _daily_hours(fact: DataFrame) -> DataFrame:
    daily = fact.groupBy(EMPLOYEE_ID, work_date()).agg(*sum_fact_measures("hours"))
    return daily.withColumn("day_number", F.unix_date("work_date"))


def _count_distinct_days(condition: Column | None = None) -> Column:
    """Count the distinct days in a group that spans at most a month.

    A bitmask with one bit per day of the month avoids the extra shuffle of a distinct aggregate.
    """
    day_bit = F.expr("shiftleft(1L, date_key % 100)")
    if condition is not None:
        day_bit = F.when(condition, day_bit).otherwise(0)
    return F.bit_count(F.bit_or(day_bit)).cast(BIGINT)
