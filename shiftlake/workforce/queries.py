"""Workforce report queries over a warehouse or a directory of raw tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shiftlake.models.employees import valid_employees
from shiftlake.settings import CALENDAR_START, DEFAULT_AS_OF
from shiftlake.sources import tables
from shiftlake.sources.layers import open_layers
from shiftlake.sources.warehouse import Warehouse
from shiftlake.workforce import headcount, history, identity, reporting_lines, retention


def active_headcount_daily(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the daily active headcount per organization up to ``as_of``."""
    employees = open_layers(spark, data_dir, as_of).dim_employees()
    return headcount.active_headcount_daily(employees, CALENDAR_START, as_of)


def turnover_monthly(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return hires, leavers and turnover per organization for each full month before ``as_of``."""
    employees = open_layers(spark, data_dir, as_of).dim_employees()
    last_full_month = as_of.replace(day=1) - timedelta(days=1)
    return headcount.turnover_monthly(employees, CALENDAR_START, last_full_month)


def tenure_by_department(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return active headcount, rehire count, and mean and median tenure per department."""
    return retention.tenure_by_department(
        open_layers(spark, data_dir, as_of).dim_employees()
    )


def early_attrition_by_cohort(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the early attrition rate (within 180 days by default) by job and hire quarter."""
    layers = open_layers(spark, data_dir, as_of)
    days = layers.policy.early_attrition_days
    return retention.early_attrition_by_cohort(layers.dim_employees(), as_of, days)


def retention_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the share of hires retained beyond each length of service."""
    return retention.retention_curve(
        open_layers(spark, data_dir).stg_employees(), as_of
    )


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the employee history table from the raw snapshots, overwrite it and return it."""
    bronze = open_layers(spark, data_dir).bronze_employees()
    snapshots = history.get_employee_snapshots(valid_employees(bronze))
    warehouse = Warehouse.in_shared_folder(spark)
    warehouse.overwrite(
        tables.EMPLOYEE_HISTORY, history.build_employee_history(snapshots)
    )
    return warehouse.read(tables.EMPLOYEE_HISTORY)


def hours_by_job_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly hours by the job each employee held at the time of the punch."""
    layers = open_layers(spark, data_dir)
    snapshots = history.get_employee_snapshots(
        valid_employees(layers.bronze_employees())
    )
    return history.hours_by_job_at_the_time(layers.stg_timesheets(), snapshots)


def probable_duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of likely duplicate employee IDs, based on birth date and a fuzzy name match."""
    return identity.probable_duplicate_employees(
        open_layers(spark, data_dir).stg_employees()
    )


def linked_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employee IDs by person, linking them through shared emails and phone numbers."""
    return identity.linked_employee_ids(open_layers(spark, data_dir).stg_employees())


def manager_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each employee's reporting line to its root, a missing manager or a cycle."""
    return reporting_lines.manager_chain(open_layers(spark, data_dir).dim_employees())


def manager_team_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount, hours and late arrivals to every manager in the reporting hierarchy."""
    layers = open_layers(spark, data_dir)
    return reporting_lines.manager_team_attendance(
        layers.dim_employees(), layers.fact_attendance()
    )
