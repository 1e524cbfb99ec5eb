"""Queries that process the request tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.schemas import EMPLOYEE_ID
from shiftlake.service import changes, listings, lookups, summaries, validation
from shiftlake.sources.layers import open_layers, read_raw


def list_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page and total count for each employee listing request."""
    requests = _requests(spark, data_dir, "list_requests", "employees")
    return listings.get_employee_pages(
        open_layers(spark, data_dir).dim_employees(), requests
    )


def list_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page and total count for each punch listing request."""
    requests = _requests(spark, data_dir, "list_requests", "timesheets")
    layers = open_layers(spark, data_dir)
    return listings.get_timesheet_pages(
        layers.stg_timesheets(), requests, layers.punches_on
    )


def lookup_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching employee for each lookup request."""
    requests = _requests(spark, data_dir, "lookup_requests", "employee")
    return lookups.lookup_employees(
        open_layers(spark, data_dir).dim_employees(), requests
    )


def employee_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of the employee's punches for each request."""
    requests = _requests(spark, data_dir, "lookup_requests", "timesheets")
    punches = open_layers(spark, data_dir).punches_of(requests)
    return lookups.employee_timesheets(punches, requests)


def timesheet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's punch count, hours, first and last work date, and department count."""
    return summaries.timesheet_summary(open_layers(spark, data_dir).stg_timesheets())


def timesheet_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timesheet summary for each request's employee and date range."""
    requests = _requests(spark, data_dir, "lookup_requests", "summary")
    punches = open_layers(spark, data_dir).stg_timesheets()
    return summaries.get_requested_summaries(punches, requests)


def validate_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each change request against the field rules and list any violations."""
    validated = validation.validate_changes(
        read_raw(spark, data_dir, "employee_changes")
    )
    return validated.select("request_id", "is_valid", "reasons")


def employee_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each change request would be applied, or why it would be rejected."""
    requests = read_raw(spark, data_dir, "employee_changes")
    outcomes = changes.with_change_outcomes(
        open_layers(spark, data_dir).dim_employees(), requests
    )
    return outcomes.select("request_id", "change_kind", EMPLOYEE_ID, "outcome")


def _requests(
    spark: SparkSession, data_dir: str, table: str, endpoint: str
) -> DataFrame:
    return read_raw(spark, data_dir, table).filter(F.col("endpoint") == endpoint)
