"""Apply change requests to the stored employee dimension, each exactly once.

Requests are not idempotent: a patch that preceded its create would succeed on replay. Each change
set is therefore written ahead to a log, first the resulting rows and then each request's outcome.
The second write is the commit. Merging the logged rows into the dimension is idempotent, and a
request with a recorded outcome is never re-evaluated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.operators.joins import join_on
from shiftlake.operators.merge import find_new_rows, keep_latest
from shiftlake.plans.gold import upsert_employees
from shiftlake.runtime import scratch_tables
from shiftlake.schemas import DIM_EMPLOYEES, EMPLOYEE_ID
from shiftlake.service.changes import APPLIED, changed_employees, with_change_outcomes
from shiftlake.sources import tables
from shiftlake.sources.progress import Progress, read_progress, save_progress
from shiftlake.sources.warehouse import BATCH, Warehouse


def apply_employee_changes(warehouse: Warehouse, requests: DataFrame) -> None:
    """Validate and apply creates, patches and deletes in request order."""
    warehouse.finish_interrupted_writes()
    merge_pending_changes(warehouse)
    batch_id = warehouse.last_batch(tables.CHANGE_OUTCOMES) + 1
    employees = warehouse.read(tables.DIM_EMPLOYEES)
    lineage = warehouse.read(tables.STG_EMPLOYEES).select(
        EMPLOYEE_ID, "source_file", F.col("loaded_at").alias("file_loaded_at")
    )
    with scratch_tables(warehouse.spark) as materialize:
        outcomes = materialize(
            with_change_outcomes(employees, _pending_requests(warehouse, requests))
        )
        changed = changed_employees(
            employees, outcomes, warehouse.policy.early_attrition_days
        )
        with_lineage = join_on(changed, lineage, [EMPLOYEE_ID, "source_file"], "left")
        warehouse.write_batch(tables.CHANGED_EMPLOYEES, batch_id, with_lineage)
        warehouse.write_batch(tables.CHANGE_OUTCOMES, batch_id, outcomes)
    merge_pending_changes(warehouse)


def merge_pending_changes(warehouse: Warehouse) -> None:
    """Merge committed change sets not yet in the dimension. After a rebuild, all are replayed."""
    last_committed = warehouse.last_batch(tables.CHANGE_OUTCOMES)
    last_merged = read_progress(warehouse, tables.CHANGED_EMPLOYEES).run
    if last_committed > last_merged:
        changes = warehouse.read(tables.CHANGED_EMPLOYEES, with_batch=True)
        pending = changes.filter(F.col(BATCH).between(last_merged + 1, last_committed))
        if last_committed > last_merged + 1:
            pending = keep_latest(pending, [EMPLOYEE_ID], [BATCH])
        upsert_employees(warehouse, pending.select(*DIM_EMPLOYEES.names))
        save_progress(warehouse, tables.CHANGED_EMPLOYEES, Progress(last_committed))


def rejected_changes(warehouse: Warehouse) -> DataFrame:
    """Return the rejected requests with their ``outcome`` and validation ``reasons``."""
    return warehouse.read(tables.CHANGE_OUTCOMES).filter(F.col("outcome") != APPLIED)


def _pending_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return the requests with no recorded outcome, deduplicated by ``request_id``."""
    # Ids increase over time, so this bound lets Parquet statistics skip most of the outcome log.
    min_request_id = requests.agg(F.min("request_id")).first()[0]
    recorded = warehouse.read(tables.CHANGE_OUTCOMES).filter(
        F.col("request_id") >= min_request_id
    )
    new_requests = find_new_rows(recorded, requests, ["request_id"])
    return keep_latest(new_requests, ["request_id"], order=["requested_at"])
