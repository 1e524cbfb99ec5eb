"""Run warehouse jobs against a scratch copy. Each function creates a warehouse in the shared
scratch directory from the tables in ``data_dir``, runs its job and returns the updated table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.plans import edits, gold
from shiftlake.service.validation import CREATE, DELETE, PATCH, is_kind
from shiftlake.sources import tables
from shiftlake.sources.layers import open_scratch_warehouse, read_raw


def dim_date_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension extended with the missing work dates, flagged ``is_added``."""
    layers, warehouse = open_scratch_warehouse(spark, data_dir)
    gold.refresh_dim_date(warehouse)
    work_dates = layers.stg_timesheets().select("punch_apply_date")
    gold.extend_calendar(warehouse, work_dates)
    is_added = ~F.col("date_actual").between(
        layers.policy.calendar_start, layers.policy.calendar_end
    )
    return warehouse.read(tables.DIM_DATE).withColumn("is_added", is_added)


def create_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the create requests and return the dimension. Existing ids are rejected."""
    return _dimension_after(spark, data_dir, CREATE)


def patch_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the patch requests and return the dimension. Only the supplied fields are updated."""
    return _dimension_after(spark, data_dir, PATCH)


def soft_delete_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests and return the dimension. Rows are kept but marked inactive."""
    return _dimension_after(spark, data_dir, DELETE)


def replay_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole change log in request order and return the dimension."""
    return _dimension_after(spark, data_dir)


def _dimension_after(
    spark: SparkSession, data_dir: str, kind: str | None = None
) -> DataFrame:
    layers, warehouse = open_scratch_warehouse(spark, data_dir)
    warehouse.overwrite(tables.DIM_EMPLOYEES, layers.dim_employees())
    requests = read_raw(spark, data_dir, "employee_changes")
    edits.apply_employee_changes(
        warehouse, requests.filter(is_kind(kind)) if kind else requests
    )
    return warehouse.read(tables.DIM_EMPLOYEES)
