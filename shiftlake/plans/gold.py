"""Incrementally refresh the dimensions and the attendance fact from silver.

Each gold model records the progress of its silver table as of the model's last refresh.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.dates import date_key
from shiftlake.models.attendance import (
    OUTSIDE_CALENDAR,
    daily_attendance,
    fact_attendance,
    with_exclusion_reason,
)
from shiftlake.models.calendar import date_series, with_calendar_attributes
from shiftlake.models.employees import dim_employees
from shiftlake.operators.merge import find_new_rows, union_all, upsert
from shiftlake.operators.ranges import range_partition, range_partition_with_flag
from shiftlake.operators.sieve import KeyPrefilter
from shiftlake.runtime import run_concurrently, scratch_tables
from shiftlake.schemas import EMPLOYEE_ID, PUNCH_KEY, PUNCH_LISTS
from shiftlake.sources import tables
from shiftlake.sources.progress import Progress, read_progress, save_progress
from shiftlake.sources.warehouse import BATCH, Warehouse

_log = logging.getLogger(__name__)


def refresh_dim_employees(warehouse: Warehouse, as_of: date) -> None:
    """Rebuild the employees whose silver row has changed, overwriting any edits made to them.

    All other employees keep their edits and their previously computed tenure.
    """
    processed = read_progress(warehouse, tables.DIM_EMPLOYEES)
    available = read_progress(warehouse, tables.STG_EMPLOYEES)
    if processed == available:
        return
    changed = warehouse.read(tables.STG_EMPLOYEES, with_batch=True).filter(
        _is_pending_batch(processed, available)
    )
    rebuilt = dim_employees(changed, as_of, warehouse.policy.early_attrition_days)
    if processed.run == 0 and warehouse.last_batch(tables.CHANGE_OUTCOMES):
        rebuilt = _exclude_superseded_rows(warehouse, rebuilt)
    upsert_employees(warehouse, rebuilt)
    save_progress(warehouse, tables.DIM_EMPLOYEES, available)


def upsert_employees(warehouse: Warehouse, rows: DataFrame) -> None:
    """Upsert whole rows into the stored employee dimension."""
    merged = upsert(warehouse.read(tables.DIM_EMPLOYEES), rows, [EMPLOYEE_ID])
    warehouse.overwrite(tables.DIM_EMPLOYEES, merged)


def refresh_dim_date(
    warehouse: Warehouse, start: date | None = None, end: date | None = None
) -> None:
    """Extend the date dimension to cover ``start`` to ``end``, defaulting to the policy's range."""
    start = start or warehouse.policy.calendar_start
    end = end or warehouse.policy.calendar_end
    extend_calendar(warehouse, date_series(warehouse.spark, start, end))


def extend_calendar(warehouse: Warehouse, days: DataFrame) -> None:
    """Append any missing dates from ``days``, a single date column, to the date dimension."""
    incoming = with_calendar_attributes(days.toDF("date_actual").dropna().distinct())
    existing = warehouse.read(tables.DIM_DATE)
    warehouse.append(tables.DIM_DATE, find_new_rows(existing, incoming, ["date_key"]))


def build_fact_attendance(
    warehouse: Warehouse, punches: DataFrame, employees: DataFrame, calendar: DataFrame
) -> None:
    """Build the fact table from all punches and record the excluded ones."""
    period = warehouse.period_of(tables.FACT_ATTENDANCE, F.col("punch_apply_date"))
    fact = fact_attendance(punches, employees, calendar, warehouse.policy.grace, period)
    validated = with_exclusion_reason(punches.select(*PUNCH_KEY), employees, calendar)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_periods(tables.FACT_ATTENDANCE, fact, is_ranged=True),
        lambda: warehouse.overwrite(
            tables.UNCOUNTED_PUNCHES, validated.dropna(subset="reason")
        ),
    )


def refresh_fact_attendance(warehouse: Warehouse) -> int:
    """Recompute only the changed employee-days and record them in refreshed_days.

    These are the days of newly merged or withdrawn punches, and of previously excluded punches
    whose employee or date has since been added to a dimension. All are logged, so finding them
    needs no scan of silver. Returns the number of punches outside the calendar, and logs a warning
    if there are any.
    """
    processed = read_progress(warehouse, tables.FACT_ATTENDANCE)
    available = read_progress(warehouse, tables.STG_TIMESHEETS)
    employees = warehouse.read(tables.DIM_EMPLOYEES)
    calendar = warehouse.read(tables.DIM_DATE)
    if processed.run == 0:
        build_fact_attendance(
            warehouse, warehouse.read(tables.STG_TIMESHEETS), employees, calendar
        )
        days = warehouse.read(tables.FACT_ATTENDANCE).select(EMPLOYEE_ID, "date_key")
        warehouse.overwrite(
            tables.REFRESHED_DAYS, range_partition(days, days.columns).distinct()
        )
    else:
        with scratch_tables(warehouse.spark, compact=True) as materialize:
            validated = materialize(
                with_exclusion_reason(
                    _pending_punches(warehouse, processed, available),
                    employees,
                    calendar,
                )
            )
            _recompute_changed_days(
                warehouse,
                validated.filter(F.col("is_touched") | F.col("reason").isNull()),
            )
            excluded = validated.filter(
                F.col("reason").isNotNull() & ~F.col("is_withdrawn")
            )
            warehouse.overwrite(tables.UNCOUNTED_PUNCHES, excluded)
    if processed != available:
        save_progress(warehouse, tables.FACT_ATTENDANCE, available)
    outside_calendar = warehouse.read(tables.UNCOUNTED_PUNCHES).filter(
        F.col("reason") == OUTSIDE_CALENDAR
    )
    if count := outside_calendar.count():
        _log.warning("%d punches are not counted until the calendar is extended", count)
    return count


def fact_with_refresh_flag(warehouse: Warehouse) -> DataFrame:
    """Return the fact table with ``is_refreshed`` marking the days its last refresh recomputed."""
    prefilter = KeyPrefilter(warehouse.read(tables.REFRESHED_DAYS))
    return prefilter.flagged(warehouse.read(tables.FACT_ATTENDANCE), "is_refreshed")


def _is_pending_batch(processed: Progress, available: Progress) -> Column:
    return F.col(BATCH).between(processed.run + 1, available.run)


def _exclude_superseded_rows(warehouse: Warehouse, rebuilt: DataFrame) -> DataFrame:
    """Exclude source rows that a committed edit was based on, since the edited row is newer."""
    edits = warehouse.read(tables.CHANGED_EMPLOYEES, with_batch=True)
    base_versions = edits.filter(
        F.col(BATCH) <= warehouse.last_batch(tables.CHANGE_OUTCOMES)
    ).select(EMPLOYEE_ID, "source_file", F.col("file_loaded_at").alias("loaded_at"))
    return find_new_rows(base_versions, rebuilt, base_versions.columns)


def _pending_punches(
    warehouse: Warehouse, processed: Progress, available: Progress
) -> DataFrame:
    """Return the key and latest state of each newly changed or previously excluded punch."""
    changed_keys = warehouse.read(tables.CHANGED_PUNCH_KEYS, with_batch=True).filter(
        _is_pending_batch(processed, available)
    )
    pending = union_all(
        [changed_keys, warehouse.read(tables.UNCOUNTED_PUNCHES).select(*PUNCH_KEY)]
    )
    return pending.groupBy(*PUNCH_KEY).agg(
        (F.count(BATCH) > 0).alias("is_touched"),
        F.coalesce(F.max_by("is_withdrawn", BATCH), F.lit(False)).alias("is_withdrawn"),
    )


def _recompute_changed_days(warehouse: Warehouse, changed_punches: DataFrame) -> None:
    """Replace all fact rows for the affected employee-days, so no department's row goes stale."""
    silver_table = tables.STG_TIMESHEETS
    fact_table = tables.FACT_ATTENDANCE
    with_date_key = changed_punches.withColumn(
        "date_key", date_key(F.col("punch_apply_date"))
    )
    changed_days = with_date_key.select(EMPLOYEE_ID, "date_key")
    silver_periods, fact_periods = run_concurrently(
        warehouse.spark,
        lambda: warehouse.periods_of(silver_table, with_date_key),
        lambda: warehouse.periods_of(fact_table, with_date_key),
    )
    valid_days = changed_punches.filter(F.col("reason").isNull()).select(
        EMPLOYEE_ID, "punch_apply_date"
    )

    def replace_days() -> None:
        if not fact_periods:
            return
        prefilter = KeyPrefilter(valid_days)
        silver_punches = warehouse.read_periods(silver_table, silver_periods).drop(
            *PUNCH_LISTS
        )
        with scratch_tables(warehouse.spark, compact=True) as materialize:
            candidates = materialize(prefilter.near(silver_punches))
            punches = range_partition_with_flag(
                candidates, valid_days, "is_due", candidates.count() + prefilter.size
            )
            totals = daily_attendance(punches.filter("is_due"), warehouse.policy.grace)
            warehouse.replace_groups(fact_table, fact_periods, changed_days, totals)

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(tables.REFRESHED_DAYS, changed_days.distinct()),
        replace_days,
    )
