"""Incrementally refresh the silver tables from the raw rows above their watermarks.

Rows are merged by version, so duplicate and out-of-order input is safe. Each run logs its rejects
under its own run number and saves its watermarks last, so a restart repeats the run without
creating duplicates.

Raw rows are passed per source, or as a single DataFrame that is treated as the bronze source.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.models.employees import employee_rejects, valid_employees
from shiftlake.models.timesheets import (
    UNKNOWN_EMPLOYEE,
    accepted_punches,
    validate_punches,
    build_badge_lookup,
    latest_punches,
    rejected_punches,
)
from shiftlake.operators.joins import join_on
from shiftlake.operators.merge import (
    keep_latest,
    resolve_latest_versions,
    replace_groups,
    union_all,
)
from shiftlake.runtime import run_concurrently, scratch_tables
from shiftlake.schemas import EMPLOYEE_ID, PUNCH_KEY
from shiftlake.sources import tables
from shiftlake.sources.progress import (
    Watermark,
    Progress,
    is_above_watermark,
    load_mark,
    read_progress,
    rows_above_watermark,
    save_progress,
)
from shiftlake.sources.raw_rows import Sources, union_sources
from shiftlake.sources.warehouse import BATCH, Warehouse

EMPLOYEE_SOURCE = tables.BRONZE_EMPLOYEES.name
TIMESHEET_SOURCE = tables.BRONZE_TIMESHEETS.name


def refresh_stg_employees(warehouse: Warehouse, employees: DataFrame | Sources) -> None:
    """Merge new employee rows by id."""
    progress = read_progress(warehouse, tables.STG_EMPLOYEES)
    unread = _unread_rows(_by_source(employees, EMPLOYEE_SOURCE), progress)
    if not (watermarks := compute_watermarks(warehouse, unread)):
        return
    next_progress = progress.advanced(watermarks)
    pending = union_sources(unread)
    # Tag each row with its run number so the dimension refresh can tell which rows to rebuild.
    versions = valid_employees(pending).withColumn(BATCH, F.lit(next_progress.run))
    run_concurrently(
        warehouse.spark,
        lambda: _merge_employees(warehouse, versions, next_progress.run),
        lambda: warehouse.write_batch(
            tables.EMPLOYEE_REJECTS, next_progress.run, employee_rejects(pending)
        ),
    )
    save_progress(warehouse, tables.STG_EMPLOYEES, next_progress)


def refresh_stg_timesheets(
    warehouse: Warehouse, punches: DataFrame | Sources, employees: DataFrame | Sources
) -> None:
    """Merge new punches and corrections, and retry the quarantined punches of new employees.

    ``employees`` must contain all raw employee rows, not just the new ones.
    """
    progress = read_progress(warehouse, tables.STG_TIMESHEETS)
    employees = _by_source(employees, EMPLOYEE_SOURCE)
    unread = _unread_rows(_by_source(punches, TIMESHEET_SOURCE), progress)
    if not (
        watermarks := compute_watermarks(
            warehouse, unread | _unread_rows(employees, progress)
        )
    ):
        return
    next_progress = progress.advanced(watermarks)
    pending = union_sources(unread)
    if progress.run and watermarks.keys() & employees.keys():
        pending = pending.unionByName(
            _punches_of_new_employees(warehouse, employees, progress)
        )
    with scratch_tables(warehouse.spark, compact=True) as materialize:
        validated = materialize(
            validate_punches(pending, union_sources(employees), warehouse.policy)
        )
        run_concurrently(
            warehouse.spark,
            lambda: merge_punches(
                warehouse, accepted_punches(validated), next_progress.run
            ),
            lambda: warehouse.write_batch(
                tables.TIMESHEET_REJECTS, next_progress.run, rejected_punches(validated)
            ),
        )
    save_progress(warehouse, tables.STG_TIMESHEETS, next_progress)


def merge_punches(warehouse: Warehouse, versions: DataFrame, run_number: int) -> None:
    """Upsert already materialized punch versions and log their keys for the fact refresh."""
    table = tables.STG_TIMESHEETS
    if run_number == 1:
        latest = latest_punches(versions, warehouse.period_of(table, table.day()))
        warehouse.replace_periods(table, latest, is_ranged=True)
        return
    keys = versions.select(*PUNCH_KEY)

    def upsert() -> None:
        warehouse.merge_latest(
            table, warehouse.periods_of(table, keys), PUNCH_KEY, versions
        )

    changed_keys = keys.withColumn("is_withdrawn", F.lit(False))
    run_concurrently(
        warehouse.spark,
        upsert,
        partial(
            warehouse.write_batch, tables.CHANGED_PUNCH_KEYS, run_number, changed_keys
        ),
    )


def quarantined_punches(warehouse: Warehouse, employees: DataFrame) -> DataFrame:
    """Return the logged rejects, excluding unknown-employee rejects whose employee now exists."""
    badges = build_badge_lookup(employees, warehouse.policy)
    resolved = badges.select(EMPLOYEE_ID, F.lit(UNKNOWN_EMPLOYEE).alias("reason"))
    return join_on(
        warehouse.read(tables.TIMESHEET_REJECTS),
        resolved,
        resolved.columns,
        "left_anti",
    )


def compute_watermarks(warehouse: Warehouse, sources: Sources) -> dict[str, Watermark]:
    """Compute the watermark of each source, omitting empty sources."""
    watermarks = run_concurrently(
        warehouse.spark, *(partial(load_mark, df) for df in sources.values())
    )
    return {
        name: watermark for name, watermark in zip(sources, watermarks) if watermark
    }


def _by_source(data: DataFrame | Sources, default_name: str) -> Sources:
    return {default_name: data} if isinstance(data, DataFrame) else data


def _unread_rows(sources: Sources, progress: Progress) -> dict[str, DataFrame]:
    return {
        name: rows_above_watermark(df, progress.marks.get(name))
        for name, df in sources.items()
    }


def _merge_employees(
    warehouse: Warehouse, versions: DataFrame, run_number: int
) -> None:
    """Upsert employees, comparing versions only for incoming ids and copying all other rows."""
    table = tables.STG_EMPLOYEES
    if run_number == 1:
        warehouse.overwrite(table, keep_latest(versions, [EMPLOYEE_ID]))
        return
    with scratch_tables(warehouse.spark, compact=True) as materialize:
        existing = warehouse.read(table, with_batch=True)
        incoming = materialize(versions)
        latest = resolve_latest_versions(existing, incoming, [EMPLOYEE_ID])
        warehouse.overwrite(
            table, replace_groups(existing, incoming.select(EMPLOYEE_ID), latest)
        )


def _punches_of_new_employees(
    warehouse: Warehouse, employees: Sources, progress: Progress
) -> DataFrame:
    """Return the earlier raw punches of employees that first appear above the watermarks.

    All were rejected as unknown, so they are read from the reject log instead of scanning bronze.
    """
    previous_employees = union_all(
        df.filter(~is_above_watermark(df, progress.marks.get(name)))
        for name, df in employees.items()
    )
    previous_ids, current_ids = (
        build_badge_lookup(df, warehouse.policy).select(EMPLOYEE_ID)
        for df in (previous_employees, union_sources(employees))
    )
    quarantined = warehouse.read(tables.TIMESHEET_REJECTS, with_batch=True).filter(
        (F.col("reason") == UNKNOWN_EMPLOYEE) & (F.col(BATCH) <= progress.run)
    )
    return join_on(
        quarantined, current_ids.subtract(previous_ids), [EMPLOYEE_ID], "left_semi"
    ).drop("reason", BATCH)
