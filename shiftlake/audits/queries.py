"""Entry points for running audits on a warehouse or a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shiftlake.audits import (
    adjustments,
    badges,
    buddy_punching,
    punches,
    reconciliation,
)
from shiftlake.models.timesheets import timesheet_rejects, valid_punches
from shiftlake.sources import tables
from shiftlake.sources.layers import open_layers, repartition_if_small


def reconcile_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file ledger with bronze row counts to find missing or duplicate loads."""
    layers = open_layers(spark, data_dir)
    return reconciliation.reconcile_file_ledger(
        layers.processed_files(),
        layers.file_rows(tables.BRONZE_EMPLOYEES),
        layers.file_rows(tables.BRONZE_TIMESHEETS),
    )


def reconcile_punch_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw punches from bronze through to the fact table, per source file."""
    layers = open_layers(spark, data_dir)
    bronze = layers.bronze_timesheets()
    rejects = timesheet_rejects(
        repartition_if_small(bronze), layers.bronze_employees(), layers.policy
    )
    return reconciliation.reconcile_punch_layers(
        bronze,
        rejects,
        layers.stg_timesheets(),
        layers.dim_employees(),
        layers.dim_date(),
    )


def unknown_badge_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unknown badge id in the raw punches to employees, ignoring padding."""
    layers = open_layers(spark, data_dir)
    return badges.unknown_badge_matches(
        layers.bronze_timesheets(), layers.bronze_employees()
    )


def punch_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from a punch's work date to its warehouse load, by load month."""
    return reconciliation.punch_load_lag(open_layers(spark, data_dir).stg_timesheets())


def punch_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find punches corrected after their first load, with the change in hours."""
    return punches.punch_corrections(_load_punch_versions(spark, data_dir))


def closed_month_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving punches and corrections changed hours in closed payroll months."""
    return adjustments.closed_month_adjustments(_load_punch_versions(spark, data_dir))


def hours_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find punches whose reported hours differ from their clocked hours."""
    return punches.hours_mismatch(open_layers(spark, data_dir).stg_timesheets())


def overlapping_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find punches that start while the employee is still clocked in and may be paid twice."""
    return punches.overlapping_punches(open_layers(spark, data_dir).stg_timesheets())


def punches_outside_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with punches before their hire date or after their termination date."""
    layers = open_layers(spark, data_dir)
    return punches.punches_outside_employment(
        layers.stg_timesheets(), layers.dim_employees()
    )


def buddy_punch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee pairs who repeatedly clock in and out within seconds of each other."""
    return buddy_punching.buddy_punch_pairs(
        open_layers(spark, data_dir).stg_timesheets()
    )


def _load_punch_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = open_layers(spark, data_dir)
    return valid_punches(
        repartition_if_small(layers.bronze_timesheets()),
        layers.bronze_employees(),
        layers.policy,
    )
