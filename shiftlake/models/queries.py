"""Run the models against a directory of raw tables.

Queries that persist their result write it to a new warehouse in the shared scratch directory and
return the table read back from there.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftlake.models import employees, timesheets
from shiftlake.models.attendance import with_exclusion_reason
from shiftlake.plans import gold, silver
from shiftlake.runtime import run_concurrently, saved
from shiftlake.schemas import EMPLOYEE_ID, PUNCH_KEY, PUNCH_LISTS
from shiftlake.settings import DEFAULT_AS_OF
from shiftlake.sources import tables
from shiftlake.sources.layers import (
    open_layers,
    open_scratch_warehouse,
    repartition_if_small,
)


def parse_timesheet_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the hours, dates, timestamps and lists of every raw punch."""
    layers = open_layers(spark, data_dir)
    return timesheets.parse_timesheets(
        repartition_if_small(layers.bronze_timesheets()), layers.policy
    )


def timesheet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw punches that fail validation, each with its rejection reason."""
    layers, warehouse = open_scratch_warehouse(spark, data_dir)
    punches = repartition_if_small(layers.bronze_timesheets())
    rejects = timesheets.timesheet_rejects(
        punches, layers.bronze_employees(), layers.policy
    )
    warehouse.write_batch(tables.TIMESHEET_REJECTS, 1, rejects)
    return warehouse.read(tables.TIMESHEET_REJECTS)


def employee_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw employee rows with an invalid date, number or flag."""
    layers, warehouse = open_scratch_warehouse(spark, data_dir)
    rejects = employees.employee_rejects(layers.bronze_employees())
    warehouse.write_batch(tables.EMPLOYEE_REJECTS, 1, rejects)
    return warehouse.read(tables.EMPLOYEE_REJECTS)


def stg_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest valid row for each employee and quarantine rejected rows."""
    layers, warehouse = open_scratch_warehouse(spark, data_dir)
    silver.refresh_stg_employees(warehouse, layers.bronze_employees())
    return warehouse.read(tables.STG_EMPLOYEES)


def stg_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest valid version of each punch and quarantine rejected rows."""
    layers, warehouse = open_scratch_warehouse(spark, data_dir)
    punches = repartition_if_small(layers.bronze_timesheets())
    silver.refresh_stg_timesheets(warehouse, punches, layers.bronze_employees())
    return warehouse.read(tables.STG_TIMESHEETS)


def dim_employees(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the employee dimension, with tenure calculated up to ``as_of``."""
    layers, warehouse = open_scratch_warehouse(spark, data_dir)
    dimension = employees.dim_employees(
        layers.stg_employees(), as_of, layers.policy.early_attrition_days
    )
    warehouse.overwrite(tables.DIM_EMPLOYEES, dimension)
    return warehouse.read(tables.DIM_EMPLOYEES)


def fact_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily attendance per employee and department, and record the excluded punches."""
    layers, warehouse = open_scratch_warehouse(spark, data_dir)
    punches, employee_ids = run_concurrently(
        spark,
        lambda: saved(layers.stg_timesheets().drop(*PUNCH_LISTS)),
        lambda: saved(layers.dim_employees().select(EMPLOYEE_ID)),
    )
    gold.build_fact_attendance(warehouse, punches, employee_ids, layers.dim_date())
    return warehouse.read(tables.FACT_ATTENDANCE)


def uncounted_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid punches excluded from the fact table by an unmatched employee or work date."""
    layers = open_layers(spark, data_dir)
    punches = layers.stg_timesheets().select(*PUNCH_KEY, "hours_worked", "source_file")
    flagged = with_exclusion_reason(punches, layers.dim_employees(), layers.dim_date())
    return flagged.dropna(subset="reason")
