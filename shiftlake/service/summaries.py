"""Per-employee punch summaries: record count, total hours, date range and distinct departments."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.functions.punches import total_hours
from shiftlake.operators.joins import find_skewed_keys, join_on, salted_join
from shiftlake.operators.merge import union_all
from shiftlake.schemas import EMPLOYEE_ID, TOTAL_HOURS
from shiftlake.service.listings import timesheet_filter

_SUMMARY_KEY = [EMPLOYEE_ID, "start_date", "end_date"]
# Each start date joins to all of an employee's days, so a few are enough to fill a task.
STARTS_PER_SALT = 8


def timesheet_summary(
    punches: DataFrame,
    employee_id: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate the punches in the date range by employee. Defaults to all employees and dates."""
    return (
        punches.filter(timesheet_filter(employee_id, start, end))
        .groupBy(EMPLOYEE_ID)
        .agg(
            F.count("*").alias("total_records"),
            total_hours("hours_worked").alias("total_hours_worked"),
            F.min("punch_apply_date").alias("first_punch_date"),
            F.max("punch_apply_date").alias("last_punch_date"),
            F.count_distinct("department_name").alias("unique_departments"),
        )
    )


def get_requested_summaries(punches: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize each request's employee and date range. ``is_found`` is true if punches match.

    The distinct department count is made additive by counting each department only on its first
    occurrence on or after the start date, i.e. when its previous day is null or before that date.
    Running totals are then computed per distinct start date and looked up at each request's end
    date. The work is bounded by the calendar, and frequently requested employee ids are salted to
    avoid skew.
    """
    work_date = F.col("punch_apply_date")
    request_keys = requests.select(*_SUMMARY_KEY).distinct()
    end_markers = request_keys.withColumn("punch_apply_date", F.col("end_date"))
    is_marker = F.col("punches").isNull()
    window = Window.partitionBy(*_SUMMARY_KEY[:2]).orderBy(
        work_date.asc_nulls_last(), is_marker
    )
    summary = F.struct(
        F.sum("punches").over(window).alias("total_records"),
        F.sum("hours").over(window).cast(TOTAL_HOURS).alias("total_hours_worked"),
        F.min(F.when(~is_marker, work_date)).over(window).alias("first_punch_date"),
        F.max(F.when(~is_marker, work_date)).over(window).alias("last_punch_date"),
        F.sum("departments").over(window).alias("unique_departments"),
    )
    summaries = (
        union_all([_days_from_starts(punches, requests), end_markers])
        .withColumn("summary", summary)
        .filter(is_marker & (F.col("summary.total_records") > 0))
        .select(*_SUMMARY_KEY, "summary")
    )
    return join_on(requests, summaries, _SUMMARY_KEY, "left", nulls_match=True).select(
        "request_id",
        EMPLOYEE_ID,
        F.col("summary").isNotNull().alias("is_found"),
        "summary.*",
    )


def _days_from_starts(punches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return daily totals and first-seen department counts from each requested start date on."""
    starts = requests.select(*_SUMMARY_KEY[:2]).distinct()
    start = F.col("start_date")
    skewed_keys = find_skewed_keys(starts, [EMPLOYEE_ID], STARTS_PER_SALT)
    joined = salted_join(
        _day_totals(punches), starts, [EMPLOYEE_ID], skewed_keys, start, STARTS_PER_SALT
    )

    def add_first_visits(acc: Column, visit: Column) -> Column:
        is_first = visit["previous_day"].isNull() | (visit["previous_day"] < start)
        return acc + F.when(is_first, visit["departments"]).otherwise(0)

    first_visits = F.aggregate("visits", F.lit(0).cast("bigint"), add_first_visits)
    return joined.filter(start.isNull() | (F.col("punch_apply_date") >= start)).select(
        *_SUMMARY_KEY[:2],
        "punch_apply_date",
        "punches",
        "hours",
        first_visits.alias("departments")
    )


def _day_totals(punches: DataFrame) -> DataFrame:
    """Aggregate by employee and date. ``visits`` counts departments by their previous work date."""
    window = Window.partitionBy(EMPLOYEE_ID, "department_name").orderBy(
        "punch_apply_date"
    )
    return (
        punches.groupBy(EMPLOYEE_ID, "department_name", "punch_apply_date")
        .agg(F.count("*").alias("punches"), F.sum("hours_worked").alias("hours"))
        .withColumn("previous_day", F.lag("punch_apply_date").over(window))
        .groupBy(EMPLOYEE_ID, "punch_apply_date", "previous_day")
        .agg(
            F.sum("punches").alias("punches"),
            total_hours("hours").alias("hours"),
            F.count("department_name").alias("departments"),
        )
        .groupBy(EMPLOYEE_ID, "punch_apply_date")
        .agg(
            F.sum("punches").alias("punches"),
            total_hours("hours").alias("hours"),
            F.collect_list(F.struct("previous_day", "departments")).alias("visits"),
        )
    )
