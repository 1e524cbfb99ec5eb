"""Reprocess redelivered files, replacing their rows from bronze through to the fact table.

The daily job loads each file name once and only adds versions, whereas this job also deletes rows.
Silver rows record their source file, which identifies the keys that lose their latest version.
Those keys are resolved again from the remaining bronze rows. Every step is idempotent and the
ledger is written last, so after a crash the same files are still pending and the job can be rerun.
"""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.clock import wall_clock_literal
from shiftlake.models.employees import employee_rejects, stg_employees
from shiftlake.models.timesheets import (
    UNKNOWN_EMPLOYEE,
    accepted_punches,
    validate_punches,
    latest_punches,
    rejected_punches,
    valid_punches,
)
from shiftlake.operators.joins import join_on, with_resolved_id
from shiftlake.operators.merge import find_new_rows, replace_groups, union_all
from shiftlake.operators.sieve import KeyPrefilter
from shiftlake.plans import bronze, daily, gold, silver
from shiftlake.runtime import Store, checkpoint, run_concurrently, scratch_tables
from shiftlake.schemas import EMPLOYEE_ID, LINEAGE, PUNCH_KEY
from shiftlake.sources import tables
from shiftlake.sources.drop_folder import (
    FEEDS,
    DropFolder,
    Feed,
    InspectionResult,
    batch_files,
)
from shiftlake.sources.progress import read_progress, save_progress
from shiftlake.sources.raw_rows import union_sources, employee_sources, punch_sources
from shiftlake.sources.warehouse import BATCH, Warehouse

# A transform that flags the rows to replace by adding an ``is_replaced`` column.
_Scope = Callable[[DataFrame], DataFrame]


def replace_redelivered_files(
    folder: str,
    warehouse: Warehouse,
    run_time: datetime,
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Reload the files delivered after their ledger entry and return a per-file status report.

    ``deliveries`` is a transfer log of ``file_name`` and ``delivered_at``. If omitted, file
    modification times are used. ``status`` is 'replaced', or 'failed' for an invalid file, whose
    existing rows are kept. Files that were never loaded are left to the daily job.
    """
    daily.refresh_models(warehouse, run_time.date())
    drop_folder = DropFolder(warehouse.spark, folder)
    files = drop_folder.input_files()
    delivery_times = (files if deliveries is None else deliveries).select(
        "file_name", "delivered_at"
    )
    processed = join_on(
        delivery_times, warehouse.read(tables.PROCESSED_FILES), ["file_name"]
    )
    redelivered = processed.filter(
        F.col("processed_at") < F.col("delivered_at")
    ).select("file_name")
    pending_files = checkpoint(join_on(files, redelivered, ["file_name"], "semi"))
    for file_batch in filter(None, batch_files(pending_files)):
        with scratch_tables(warehouse.spark, compact=True) as materialize:
            inspection = drop_folder.inspect(file_batch, materialize)
            bronze.record_bad_files(inspection, warehouse)
            if not inspection.sound_files().isEmpty():
                _replace_files(warehouse, inspection, run_time, materialize)
    status = F.when(F.col("fault").isNull(), "replaced").otherwise("failed")
    report = join_on(
        pending_files, warehouse.read(tables.BAD_FILES), ["file_name"], "left"
    )
    return report.select(
        "file_name", "table_name", status.alias("status"), "fault", "cause"
    )


def _replace_files(
    warehouse: Warehouse,
    inspection: InspectionResult,
    run_time: datetime,
    materialize: Store,
) -> None:
    batch_id = warehouse.last_batch(tables.PROCESSED_FILES)
    now = wall_clock_literal(run_time)
    valid_files = inspection.sound_files()

    def replace_bronze(feed: Feed) -> _Scope:
        file_names = valid_files.filter(F.col("table_name") == feed.name).select(
            "file_name"
        )
        file_scope = _scope_by_values(F.col("source_file"), file_names)
        if not file_names.isEmpty():
            new_rows = inspection.rows_of(feed).withColumn("loaded_at", now)
            _replace_rows(warehouse, feed.table, file_scope, new_rows, batch_id)
        return file_scope

    employee_scope, timesheet_scope = run_concurrently(
        warehouse.spark, *(partial(replace_bronze, feed) for feed in FEEDS)
    )
    _reprocess_employees(warehouse, employee_scope, run_time.date(), materialize)
    _reprocess_punches(warehouse, employee_scope, timesheet_scope, materialize)
    gold.refresh_fact_attendance(warehouse)
    ledger_scope = _scope_by_values(F.col("file_name"), valid_files.select("file_name"))
    _replace_rows(
        warehouse,
        tables.PROCESSED_FILES,
        ledger_scope,
        valid_files.withColumn("processed_at", now),
        batch_id,
    )


def _reprocess_employees(
    warehouse: Warehouse, scope: _Scope, as_of: date, materialize: Store
) -> None:
    """Resolve the latest version of each id in the old or new contents of the replaced files.

    Employees whose latest version is unchanged keep their edits.
    """
    sources = employee_sources(warehouse)
    table = tables.STG_EMPLOYEES
    raw = union_sources(sources)
    existing = warehouse.read(table, with_batch=True)
    next_progress = read_progress(warehouse, table).advanced(
        silver.compute_watermarks(warehouse, sources)
    )
    affected_ids = materialize(
        union_all(
            _rows_in_scope(scope, df).select(EMPLOYEE_ID) for df in (raw, existing)
        ).distinct()
    )
    latest = stg_employees(
        join_on(raw, affected_ids, [EMPLOYEE_ID], "semi", nulls_match=True)
    )
    version_cols = [EMPLOYEE_ID, *LINEAGE]
    unchanged = _rows_outside_scope(scope, existing).select(*version_cols, BATCH)
    with_batch_id = join_on(latest, unchanged, version_cols, "left", nulls_match=True)
    warehouse.overwrite(
        table,
        replace_groups(
            existing, affected_ids, with_batch_id.fillna({BATCH: next_progress.run})
        ),
    )
    save_progress(warehouse, table, next_progress)
    rejects = employee_rejects(_rows_in_scope(scope, raw))
    _replace_rows(warehouse, tables.EMPLOYEE_REJECTS, scope, rejects, next_progress.run)

    gold.refresh_dim_employees(warehouse, as_of)
    dimension = warehouse.read(tables.DIM_EMPLOYEES)
    removed = find_new_rows(
        warehouse.read(table), _rows_in_scope(scope, dimension), [EMPLOYEE_ID]
    )
    warehouse.overwrite(
        tables.DIM_EMPLOYEES, find_new_rows(removed, dimension, [EMPLOYEE_ID])
    )


def _reprocess_punches(
    warehouse: Warehouse,
    employee_scope: _Scope,
    timesheet_scope: _Scope,
    materialize: Store,
) -> None:
    """Resolve the latest punch versions for the replaced files and any added or removed employees."""
    table = tables.STG_TIMESHEETS
    policy = warehouse.policy
    punch_inputs = punch_sources(warehouse)
    employee_inputs = employee_sources(warehouse)
    raw = union_sources(punch_inputs)
    employees = union_sources(employee_inputs)
    existing = warehouse.read(table)
    next_progress = read_progress(warehouse, table).advanced(
        silver.compute_watermarks(warehouse, {**punch_inputs, **employee_inputs})
    )
    changed_ids = _added_or_removed_ids(warehouse, employee_scope, employees)
    affected_scope = _union_scopes(
        timesheet_scope,
        _scope_by_values(_normalized_badge(), changed_ids.select(_normalized_badge())),
    )

    validated = materialize(
        validate_punches(_rows_in_scope(affected_scope, raw), employees, policy)
    )
    keys = materialize(
        union_all(
            [accepted_punches(validated), _rows_in_scope(affected_scope, existing)]
        )
        .select(*PUNCH_KEY)
        .distinct()
    )
    versions = valid_punches(
        _rows_in_scope(
            _scope_by_values(_normalized_badge(), keys.select(_normalized_badge())), raw
        ),
        employees,
        policy,
    )
    latest = materialize(
        latest_punches(
            join_on(KeyPrefilter(keys).near(versions), keys, PUNCH_KEY, "semi")
        )
    )
    # An employee with only invalid rows left is still known, but is no longer in the dimension.
    dimension_ids = warehouse.read(tables.DIM_EMPLOYEES).selectExpr(
        EMPLOYEE_ID, f"{EMPLOYEE_ID} AS owner"
    )
    orphaned = (
        with_resolved_id(existing, dimension_ids)
        .filter(F.col("owner").isNull())
        .drop("owner")
    )
    retained_keys = union_all(
        [latest, find_new_rows(keys, orphaned, PUNCH_KEY)]
    ).select(*PUNCH_KEY)
    changed_keys = retained_keys.withColumn("is_withdrawn", F.lit(False)).union(
        find_new_rows(latest, keys, PUNCH_KEY).withColumn("is_withdrawn", F.lit(True))
    )
    # Write silver last: a retry could not find a punch that had already been deleted from it.
    warehouse.write_batch(tables.CHANGED_PUNCH_KEYS, next_progress.run, changed_keys)
    save_progress(warehouse, table, next_progress)
    _replace_rows(
        warehouse,
        tables.TIMESHEET_REJECTS,
        affected_scope,
        rejected_punches(validated),
        next_progress.run,
    )
    warehouse.replace_groups(table, warehouse.periods_of(table, keys), keys, latest)


def _added_or_removed_ids(
    warehouse: Warehouse, scope: _Scope, employees: DataFrame
) -> DataFrame:
    """Return the ids found only in the replaced exports, plus previously known ids now missing."""
    current_ids = (
        scope(employees).groupBy(EMPLOYEE_ID).agg(F.every("is_replaced").alias("came"))
    )
    rejects = warehouse.read(tables.TIMESHEET_REJECTS).filter(
        F.col("reason") != UNKNOWN_EMPLOYEE
    )
    previous_ids = union_all(
        df.select(EMPLOYEE_ID)
        for df in (rejects, warehouse.read(tables.STG_TIMESHEETS))
    )
    removed_ids = find_new_rows(current_ids, previous_ids.distinct(), [EMPLOYEE_ID])
    return current_ids.filter("came").select(EMPLOYEE_ID).union(removed_ids)


def _replace_rows(
    warehouse: Warehouse,
    table: tables.BatchLogTable,
    scope: _Scope,
    new_rows: DataFrame,
    batch_id: int,
) -> None:
    """Delete the rows in ``scope`` and add ``new_rows`` to batch ``batch_id`` in a single write."""
    existing = warehouse.read(table, with_batch=True)
    affected_batches = (
        _rows_in_scope(scope, existing).select(BATCH).distinct().collect()
    )
    batch_ids = {batch_id, *(row[BATCH] for row in affected_batches)}
    retained = _rows_outside_scope(scope, existing.filter(F.col(BATCH).isin(batch_ids)))
    added = new_rows.select(*table.schema.names, F.lit(batch_id).alias(BATCH))
    warehouse.rewrite_batches(table, batch_ids, retained.unionByName(added))


def _scope_by_values(column: Column, values: DataFrame) -> _Scope:
    """Build a scope matching the rows whose ``column`` is in the single-column ``values``."""
    prefilter = KeyPrefilter(checkpoint(values.toDF("_listed").distinct()))

    def flag_rows(df: DataFrame) -> DataFrame:
        return prefilter.flagged(df.withColumn("_listed", column), "is_replaced").drop(
            "_listed"
        )

    return flag_rows


def _union_scopes(first: _Scope, second: _Scope) -> _Scope:
    def flag_rows(df: DataFrame) -> DataFrame:
        flagged = second(first(df).withColumnRenamed("is_replaced", "_in_first"))
        in_either = F.col("is_replaced") | F.col("_in_first")
        return flagged.withColumn("is_replaced", in_either).drop("_in_first")

    return flag_rows


def _rows_in_scope(scope: _Scope, df: DataFrame) -> DataFrame:
    return scope(df).filter("is_replaced").drop("is_replaced")


def _rows_outside_scope(scope: _Scope, df: DataFrame) -> DataFrame:
    return scope(df).filter("NOT is_replaced").drop("is_replaced")


def _normalized_badge() -> Column:
    """Strip leading zeros so that all variants of a badge id match under any policy."""
    return F.regexp_replace(EMPLOYEE_ID, "^0+", "")
