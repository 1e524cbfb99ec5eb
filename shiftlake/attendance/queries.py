"""Entry points for running attendance reports on a warehouse or a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftlake.attendance import clock_entries, coverage, departments, employees
from shiftlake.settings import DEFAULT_AS_OF
from shiftlake.sources.layers import open_layers


def attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hours and punctuality by organization, department and month, with subtotals."""
    layers = open_layers(spark, data_dir)
    return departments.attendance_rollup(
        layers.fact_attendance(), layers.dim_employees()
    )


def department_daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily headcount and hours per department, with the hours from a week earlier."""
    return departments.department_daily_attendance(
        open_layers(spark, data_dir).fact_attendance()
    )


def most_late_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten employees with the highest late arrival rate in each department."""
    layers = open_layers(spark, data_dir)
    return departments.most_late_employees(
        layers.fact_attendance(), layers.dim_employees()
    )


def cross_department_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-department hours and their share of each host department's total."""
    return departments.cross_department_hours(
        open_layers(spark, data_dir).fact_attendance()
    )


def approx_rolling_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct workers per department over the trailing 28 days."""
    return departments.approx_rolling_workers(
        open_layers(spark, data_dir).fact_attendance()
    )


def employee_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's monthly days worked, hours and punctuality, with the month-over-month
    change in hours."""
    return employees.employee_monthly_scorecard(
        open_layers(spark, data_dir).fact_attendance()
    )


def weekly_hours_vs_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's weekly hours with their scheduled hours."""
    layers = open_layers(spark, data_dir)
    return employees.weekly_hours_vs_schedule(
        layers.fact_attendance(), layers.dim_employees()
    )


def rolling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each employee's hours over the trailing 7 and 28 days."""
    return employees.rolling_hours(open_layers(spark, data_dir).fact_attendance())


def work_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of seven or more consecutive days worked."""
    return employees.work_streaks(open_layers(spark, data_dir).fact_attendance())


def idle_active_employees(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find active employees who have never clocked in or have no recent punches."""
    layers = open_layers(spark, data_dir, as_of)
    return employees.idle_active_employees(
        layers.stg_timesheets(), layers.dim_employees(), as_of
    )


def pay_code_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate punches and hours by pay code and month for payroll."""
    return clock_entries.pay_code_hours(open_layers(spark, data_dir).stg_timesheets())


def punch_comment_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and off-schedule punches for each reason given in punch comments."""
    layers = open_layers(spark, data_dir)
    return clock_entries.punch_comment_reasons(
        layers.stg_timesheets(), layers.policy.grace
    )


def approx_arrival_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival offset percentiles per department, to help evaluate the grace period."""
    layers = open_layers(spark, data_dir)
    return clock_entries.approx_arrival_quantiles(
        layers.stg_timesheets(), layers.policy.grace
    )


def staffing_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum clocked time by department and hour of week."""
    return coverage.staffing_by_hour(open_layers(spark, data_dir).stg_timesheets())


def peak_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent punches per department and month."""
    return coverage.peak_staffing(open_layers(spark, data_dir).stg_timesheets())


def work_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge split and overlapping punches into shifts and compute the rest time between shifts."""
    return coverage.work_shifts(open_layers(spark, data_dir).stg_timesheets())
