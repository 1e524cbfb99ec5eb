"""Update silver and gold tables from streams of raw rows and change requests.

Each micro-batch of raw rows is first written to bronze under its batch ID, so that a rebuild can
reprocess it. It is then merged by a single run of the incremental job.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shiftlake.plans import edits, gold, silver
from shiftlake.runtime import run_concurrently
from shiftlake.sources import tables
from shiftlake.sources.raw_rows import employee_sources, punch_sources
from shiftlake.sources.warehouse import Warehouse
from shiftlake.streaming.runner import start_stream

_PUNCH_STREAM = "attendance"
_EMPLOYEE_STREAM = "dim_employees"


def stream_attendance(
    punches: DataFrame,
    employees: DataFrame | None,
    warehouse: Warehouse,
    as_of: date,
    every: str | None = None,
) -> StreamingQuery:
    """Merge raw punches, including late and out-of-order ones, into silver and the fact table.

    ``employees`` holds raw rows that seed the bronze employee table if it is empty, and is ignored
    otherwise. The dimensions are refreshed before the stream starts.
    """
    warehouse.finish_interrupted_writes()
    if employees is not None and warehouse.read(tables.BRONZE_EMPLOYEES).isEmpty():
        warehouse.write_batch(tables.BRONZE_EMPLOYEES, 0, employees)
    run_concurrently(
        warehouse.spark,
        partial(_refresh_employees, warehouse, as_of),
        partial(gold.refresh_dim_date, warehouse),
    )
    return start_stream(punches, warehouse, _PUNCH_STREAM, merge_punches, every)


def merge_punches(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    warehouse.write_batch(tables.STREAMED_TIMESHEETS, batch_id, batch)
    silver.refresh_stg_timesheets(
        warehouse, punch_sources(warehouse), employee_sources(warehouse)
    )
    gold.refresh_fact_attendance(warehouse)


def stream_dim_employees(
    exports: DataFrame, warehouse: Warehouse, as_of: date, every: str | None = None
) -> StreamingQuery:
    """Upsert raw employee rows into silver and the dimension. Late rows never overwrite newer ones."""
    return start_stream(
        exports, warehouse, _EMPLOYEE_STREAM, partial(merge_exports, as_of), every
    )


def merge_exports(
    as_of: date, warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    warehouse.write_batch(tables.STREAMED_EMPLOYEES, batch_id, batch)
    _refresh_employees(warehouse, as_of)


def stream_employee_changes(
    requests_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Apply change requests to the employee dimension. Batches must arrive in request order;
    rows within a batch may be in any order."""

    def apply_changes(target: Warehouse, batch: DataFrame, _: int) -> None:
        edits.apply_employee_changes(target, batch)

    return start_stream(
        requests_df, warehouse, "employee_changes", apply_changes, every
    )


def _refresh_employees(warehouse: Warehouse, as_of: date) -> None:
    edits.merge_pending_changes(warehouse)
    silver.refresh_stg_employees(warehouse, employee_sources(warehouse))
    gold.refresh_dim_employees(warehouse, as_of)
