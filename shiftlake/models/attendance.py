"""The attendance fact table: one row per employee, work date and department."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.dates import date_key
from shiftlake.functions.punches import is_early_departure, is_late_arrival, is_overtime
from shiftlake.operators.joins import join_on, with_resolved_id
from shiftlake.operators.ranges import PERIOD, range_partition
from shiftlake.schemas import EMPLOYEE_ID, FACT_KEY, TOTAL_HOURS
from shiftlake.settings import GRACE

NO_EMPLOYEE = "no_employee"
OUTSIDE_CALENDAR = "outside_calendar"


def with_exclusion_reason(
    punches: DataFrame, employees: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add the ``reason`` a punch is excluded from the fact table, or null if it is included."""
    employee_ids = employees.select(EMPLOYEE_ID, F.col(EMPLOYEE_ID).alias("_employee"))
    calendar_dates = calendar.select(
        F.col("date_actual").alias("punch_apply_date"), F.lit(True).alias("_has_day")
    )
    # The calendar is safe to broadcast: it has one row per day regardless of punch volume.
    joined = join_on(
        with_resolved_id(punches, employee_ids),
        F.broadcast(calendar_dates),
        ["punch_apply_date"],
        "left",
    )
    reason = F.when(F.col("_employee").isNull(), NO_EMPLOYEE).when(
        F.col("_has_day").isNull(), OUTSIDE_CALENDAR
    )
    return joined.select(*punches.columns, reason.alias("reason"))


def daily_attendance(punches: DataFrame, grace_period: timedelta = GRACE) -> DataFrame:
    """Aggregate silver punches by employee, work date and department.

    An overnight shift is attributed entirely to its work date. A null department forms its own
    group, and total hours are null only if every punch in the group has null hours.
    """
    flagged = punches.withColumns(
        {
            "date_key": date_key(F.col("punch_apply_date")),
            "is_late": is_late_arrival(grace_period),
            "is_early": is_early_departure(grace_period),
            "is_overtime": is_overtime(grace_period),
        }
    )
    # Also group by date and period to avoid a shuffle when the input is partitioned by them.
    partition_columns = [
        name for name in ("punch_apply_date", PERIOD) if name in punches.columns
    ]
    totals = flagged.groupBy(*FACT_KEY, *partition_columns).agg(
        F.max("home_department_name").alias("home_department_name"),
        F.count("*").alias("total_punches"),
        F.sum("hours_worked").cast(TOTAL_HOURS).alias("total_hours_worked"),
        F.min("punch_in_datetime").alias("first_punch_in"),
        F.max("punch_out_datetime").alias("last_punch_out"),
        F.count_if("is_late").alias("late_arrival_count"),
        F.count_if("is_early").alias("early_departure_count"),
        F.count_if("is_overtime").alias("overtime_count"),
        F.max("loaded_at").alias("loaded_at"),
        F.max("source_file").alias("source_file"),
    )
    return totals.drop(*partition_columns)


def fact_attendance(
    punches: DataFrame,
    employees: DataFrame,
    calendar: DataFrame,
    grace_period: timedelta = GRACE,
    period: Column | None = None,
) -> DataFrame:
    """Build daily attendance from punches whose employee and work date exist in the dimensions.

    If ``period`` (derived from the work date) is given, the result is range-partitioned by period
    and employee, which reads the punches more than once.
    """
    included = with_exclusion_reason(punches, employees, calendar).filter(
        F.col("reason").isNull()
    )
    if period is not None:
        partition_keys = [PERIOD, EMPLOYEE_ID, "punch_apply_date", "department_name"]
        included = range_partition(
            included.withColumn(PERIOD, period), partition_keys, punches.count()
        )
    return daily_attendance(included, grace_period)
