"""Attendance reports by department. Windows run over aggregates, never over raw fact rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.attendance.measures import (
    FACT_MEASURES,
    sum_fact_measures,
    safe_divide,
    sum_subtotals,
    work_date,
    work_month,
)
from shiftlake.functions.dates import day_of_week, is_weekend
from shiftlake.functions.sketches import distinct_sketch
from shiftlake.operators.joins import join_on, large
from shiftlake.operators.series import fill_gaps
from shiftlake.schemas import EMPLOYEE_ID


def attendance_rollup(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Roll up totals by organization, department and month. ``grain`` is the aggregation level."""
    levels = ("organization_name", "department_name", "work_month")
    monthly = fact.groupBy(EMPLOYEE_ID, "department_name", work_month()).agg(
        *sum_fact_measures(*FACT_MEASURES)
    )
    grains = F.array(*map(F.lit, ("month", "department", "organization", "total")))
    return (
        join_on(
            large(monthly),
            employees.select(EMPLOYEE_ID, "organization_name"),
            [EMPLOYEE_ID],
        )
        .rollup(*levels)
        .agg(
            F.get(grains, F.bit_count(F.grouping_id())).alias("grain"),
            F.count_distinct(EMPLOYEE_ID).alias("employees"),
            *sum_subtotals(*FACT_MEASURES),
        )
        .select("grain", *levels, "employees", *FACT_MEASURES)
        .withColumn("late_rate", safe_divide("late_arrivals", "punches"))
    )


def department_daily_attendance(fact: DataFrame) -> DataFrame:
    """Return daily headcount and hours per department, with the hours from a week earlier.

    Missing dates between a department's first and last work date are filled in.
    """
    daily = fact.groupBy("department_name", work_date()).agg(
        F.count("*").alias("employees"), *sum_fact_measures("hours", "late_arrivals")
    )
    day = F.col("work_date")
    window = Window.partitionBy("department_name").orderBy(day)
    return fill_gaps(daily, ["department_name"], "work_date").select(
        "department_name",
        day,
        day_of_week(day).alias("day_of_week"),
        is_weekend(day).alias("is_weekend"),
        "employees",
        "hours",
        "late_arrivals",
        F.lag("hours", 7).over(window).alias("hours_week_before"),
    )


def most_late_employees(
    fact: DataFrame, employees: DataFrame, top_n: int = 10, min_punches: int = 20
) -> DataFrame:
    """Return the employees with the highest late arrival rate in each department.

    Spark limits each task to the ``top_n`` rows per department before the shuffle.
    """
    rank_window = Window.partitionBy("department_name").orderBy(
        F.desc("late_rate"), F.desc("punches"), EMPLOYEE_ID
    )
    top_employees = (
        fact.groupBy("department_name", EMPLOYEE_ID)
        .agg(*sum_fact_measures("punches", "late_arrivals"))
        .filter((F.col("punches") >= min_punches) & (F.col("late_arrivals") > 0))
        .withColumn("late_rate", safe_divide("late_arrivals", "punches"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    details = employees.select(EMPLOYEE_ID, "fullname", "job_title")
    return join_on(top_employees, details, [EMPLOYEE_ID]).select(
        "department_name",
        "place",
        *details.columns,
        "punches",
        "late_arrivals",
        "late_rate",
    )


def cross_department_hours(fact: DataFrame) -> DataFrame:
    """Return monthly hours worked outside the home department for each department pair, and their
    share of the host department's total hours."""
    window = Window.partitionBy("work_month", "department_name")
    return (
        fact.groupBy(work_month(), "home_department_name", "department_name")
        .agg(
            F.count_distinct(EMPLOYEE_ID).alias("employees"),
            *sum_fact_measures("punches", "hours"),
        )
        .withColumn(
            "share_of_department", safe_divide("hours", F.sum("hours").over(window))
        )
        .filter(F.col("home_department_name") != F.col("department_name"))
    )


def approx_rolling_workers(fact: DataFrame, days: int = 28) -> DataFrame:
    """Count daily workers per department and estimate distinct workers over the trailing ``days``.

    Each day is aggregated to a HyperLogLog sketch, so the window merges sketches, not id lists.
    """
    daily = fact.groupBy("department_name", work_date()).agg(
        F.count("*").alias("day_workers"),
        distinct_sketch(F.col(EMPLOYEE_ID)).alias("sketch"),
    )
    trailing_window = (
        Window.partitionBy("department_name")
        .orderBy(F.unix_date("work_date"))
        .rangeBetween(1 - days, 0)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window))
    return daily.withColumn(f"workers_{days}d", estimate).drop("sketch")
