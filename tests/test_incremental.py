"""Tests that incremental refreshes match a full build, regardless of how rows are batched."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shiftlake.functions.clock import wall_clock_literal
from shiftlake.models.employees import employee_rejects
from shiftlake.models.timesheets import parse_timesheets, timesheet_rejects
from shiftlake.plans import gold, silver
from shiftlake.settings import DEFAULT_AS_OF, Policy
from shiftlake.sources import tables
from shiftlake.sources.layers import DerivedLayers
from shiftlake.sources.progress import read_progress
from shiftlake.sources.warehouse import Warehouse
from tests.awkward import LOAD_TIMESTAMPS
from tests.building import (
    NEXT_LOAD,
    bronze_employees,
    bronze_timesheets,
    employee,
    punch,
)
from tests.comparing import assert_same_rows, list_data_files

MODEL_TABLES = tables.CORE_TABLES[3:]


def refresh(warehouse, punches, employees, as_of=DEFAULT_AS_OF):
    silver.refresh_stg_employees(warehouse, employees)
    silver.refresh_stg_timesheets(warehouse, punches, employees)
    gold.refresh_dim_employees(warehouse, as_of)
    gold.refresh_dim_date(warehouse)
    gold.refresh_fact_attendance(warehouse)


@pytest.mark.parametrize(
    ("period", "cuts"), [("month", LOAD_TIMESTAMPS[:2]), ("day", LOAD_TIMESTAMPS[2:3])]
)
def test_incremental_refresh_matches_full_build(
    spark, awkward_dir, tmp_path, period, cuts
):
    expected = DerivedLayers(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path), period)
    punches = expected.bronze_timesheets()
    employees = expected.bronze_employees()
    for cutoff in [*cuts, LOAD_TIMESTAMPS[-1]]:
        is_loaded = F.col("loaded_at") <= wall_clock_literal(cutoff)
        refresh(warehouse, punches.filter(is_loaded), employees.filter(is_loaded))

    for model in MODEL_TABLES:
        assert_same_rows(warehouse.read(model), expected[model.name])
    assert_same_rows(
        warehouse.read(tables.EMPLOYEE_REJECTS), employee_rejects(employees)
    )
    assert_same_rows(
        silver.quarantined_punches(warehouse, employees),
        timesheet_rejects(punches, employees),
    )
    watermarks = read_progress(warehouse, tables.FACT_ATTENDANCE).marks
    assert watermarks[silver.TIMESHEET_SOURCE].loaded_at == LOAD_TIMESTAMPS[-1]

    files = list_data_files(warehouse, *MODEL_TABLES)
    refresh(warehouse, punches, employees)
    assert list_data_files(warehouse, *MODEL_TABLES) == files


def test_refresh_recomputes_only_affected_days_and_partitions(spark, warehouse):
    employees = [employee("001"), employee("002", dob="")]
    punches = [
        punch("001", "2025-01-06"),
        punch("001", "2025-03-03"),
        punch("001", "2025-03-04", department_name=""),
        punch("001", "2025-03-05"),
        punch("002"),
        punch("003"),
        punch("001", "2024-12-31"),
    ]
    refresh(
        warehouse,
        bronze_timesheets(spark, *punches),
        bronze_employees(spark, *employees),
    )
    uncounted = warehouse.read(tables.UNCOUNTED_PUNCHES).select(
        "client_employee_id", "reason"
    )
    assert_same_rows(uncounted, [("001", "outside_calendar"), ("002", "no_employee")])
    january_files = {
        path
        for path in list_data_files(warehouse, *MODEL_TABLES)
        if "=2025-01-06" in str(path)
    }

    employees += [
        employee("002", loaded_at=NEXT_LOAD),
        employee("003", loaded_at=NEXT_LOAD),
    ]
    punches += [
        punch("001", "2025-03-03", department_name="Ward", loaded_at=NEXT_LOAD),
        punch(
            "001",
            "2025-03-04",
            "17:00:00",
            "18:00:00",
            department_name="",
            loaded_at=NEXT_LOAD,
        ),
    ]
    refresh(
        warehouse,
        bronze_timesheets(spark, *punches),
        bronze_employees(spark, *employees),
    )
    columns = (
        "client_employee_id",
        "date_key",
        "department_name",
        "total_punches",
        "is_refreshed",
    )
    assert_same_rows(
        gold.fact_with_refresh_flag(warehouse).select(*columns),
        [
            ("001", 20250106, "Lab", 1, False),
            ("001", 20250303, "Ward", 1, True),
            ("001", 20250304, None, 2, True),
            ("001", 20250305, "Lab", 1, False),
            ("002", 20250303, "Lab", 1, True),
            ("003", 20250303, "Lab", 1, True),
        ],
    )
    assert len(january_files) == 2 and january_files <= list_data_files(
        warehouse, *MODEL_TABLES
    )

    gold.refresh_dim_date(warehouse, date(2024, 12, 31), date(2025, 1, 5))
    gold.refresh_fact_attendance(warehouse)
    assert warehouse.read(tables.DIM_DATE).count() == 731
    assert warehouse.read(tables.FACT_ATTENDANCE).count() == 7
    assert warehouse.read(tables.UNCOUNTED_PUNCHES).isEmpty()


def test_inserts_rewrite_no_files_and_update_rewrites_one_partition(spark, warehouse):
    employees = bronze_employees(spark, employee("001"), employee("002"))
    punches = []

    def load_and_get_rewrites(*batch) -> set[str]:
        before = list_data_files(warehouse, *MODEL_TABLES)
        punches.extend(
            row | {"loaded_at": NEXT_LOAD + timedelta(len(punches))} for row in batch
        )
        refresh(warehouse, bronze_timesheets(spark, *punches), employees)
        return {
            path.parent.name
            for path in before - list_data_files(warehouse, *MODEL_TABLES)
        }

    load_and_get_rewrites()
    load_and_get_rewrites(punch(day="2025-03-03"), punch(day="2025-03-04"))
    assert_same_rows(
        gold.fact_with_refresh_flag(warehouse).select("is_refreshed"), [[True]] * 2
    )
    assert (
        load_and_get_rewrites(punch("002", "2025-03-03"), punch(day="2025-03-05"))
        == set()
    )
    correction = punch(day="2025-03-04", hours_worked="7")
    assert load_and_get_rewrites(correction, punch("002", "2025-03-05")) == {
        "work_day=2025-03-04"
    }
    assert (
        warehouse.read(tables.FACT_ATTENDANCE)
        .agg(F.sum("total_hours_worked"))
        .first()[0]
        == 39
    )


def test_merging_stale_version_with_new_punch_creates_no_duplicates(spark, warehouse):
    latest = punch(hours_worked="7", loaded_at=NEXT_LOAD)
    for run_id, batch in enumerate([[latest], [punch(), punch("002")]], start=1):
        silver.merge_punches(
            warehouse, parse_timesheets(bronze_timesheets(spark, *batch)), run_id
        )
    hours = warehouse.read(tables.STG_TIMESHEETS).select(
        "client_employee_id", "hours_worked"
    )
    assert_same_rows(hours, [("001", 7), ("002", 8)])


def test_tenure_is_recomputed_only_for_reloaded_employees(spark, warehouse):
    employees = [employee("001"), employee(None)]
    reloaded = employee(None, loaded_at=NEXT_LOAD)
    for as_of, updates in ((date(2025, 4, 1), []), (date(2027, 4, 1), [reloaded])):
        silver.refresh_stg_employees(
            warehouse, bronze_employees(spark, *employees, *updates)
        )
        gold.refresh_dim_employees(warehouse, as_of)
    tenures = warehouse.read(tables.DIM_EMPLOYEES).select(
        "client_employee_id", "tenure"
    )
    assert_same_rows(tenures, [("001", 5), (None, 7)])


def test_refresh_jobs_use_warehouse_policy(spark, tmp_path):
    day = date(2024, 6, 3)
    policy = Policy(
        " T", timedelta(0), early_attrition_days=9, calendar_start=day, calendar_end=day
    )
    warehouse = Warehouse(spark, str(tmp_path), policy=policy)
    late_punch = punch(day="2024-06-03", punch_in_datetime="2024-06-03T08:00:01")
    terminated = employee(term_date="2020-03-09")
    refresh(
        warehouse,
        bronze_timesheets(spark, late_punch),
        bronze_employees(spark, terminated),
    )
    assert warehouse.read(tables.FACT_ATTENDANCE).first().late_arrival_count == 1
    assert not warehouse.read(tables.DIM_EMPLOYEES).first().is_early_attrition
    assert warehouse.read(tables.DIM_DATE).count() == 1
