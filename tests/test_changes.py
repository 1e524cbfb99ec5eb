"""Test create, patch and delete requests against hand-computed results."""

from datetime import date

import pytest

from shiftlake import schemas
from shiftlake.models.employees import dim_employees, stg_employees
from shiftlake.plans import edits, gold, silver
from shiftlake.service.changes import apply_changes
from shiftlake.settings import DEFAULT_AS_OF
from shiftlake.sources import tables
from tests.building import (
    NEXT_LOAD,
    CrashAfterWriteWarehouse,
    bronze_employees,
    make_change_request,
    employee,
    table,
    retry_until_success,
)
from tests.comparing import assert_same_rows

NEW_HIRE = {"fullname": "Bo Kim", "hire_date": date(2026, 3, 1)}


def requests(spark, *changes):
    return table(spark, schemas.EMPLOYEE_CHANGES, changes)


def load_employees(warehouse, *rows):
    silver.refresh_stg_employees(warehouse, bronze_employees(warehouse.spark, *rows))
    gold.refresh_dim_employees(warehouse, DEFAULT_AS_OF)


@pytest.mark.usefixtures("tiny_partitions")
def test_applies_requests_sequentially(spark):
    early_termination = {"term_date": "2020-04-01", "active_status": "0"}
    employees = [
        employee(employee_id, **early_termination)
        for employee_id in ("unsent", "cleared", "gone")
    ]
    employees += [
        employee(employee_id)
        for employee_id in ("twice", "back", "untouched", "no recent")
    ]
    initial_df = dim_employees(
        stg_employees(bronze_employees(spark, *employees)), DEFAULT_AS_OF
    )
    updated_df, rejected_df = apply_changes(
        initial_df,
        requests(
            spark,
            make_change_request(1, "patch", "unsent", job_title="Chief"),
            make_change_request(2, "patch", "cleared", term_date=None),
            make_change_request(3, "delete", "gone"),
            make_change_request(4, "delete", "twice"),
            make_change_request(5, "delete", "twice"),
            make_change_request(6, "delete", "back"),
            make_change_request(
                7, "patch", "back", recent_hire_date=date(2026, 1, 1), is_active=True
            ),
            make_change_request(8, "patch", "no recent", recent_hire_date=None),
            make_change_request(9, "patch", "new", job_title="Too soon"),
            make_change_request(
                10, "create", "new", term_date=date(2026, 4, 1), **NEW_HIRE
            ),
            make_change_request(11, "create", "new", **NEW_HIRE),
            make_change_request(12, "create", "gone", **NEW_HIRE),
            make_change_request(
                13, "patch", "untouched", fullname="", scheduled_weekly_hour=169
            ),
        ),
    )
    checked_columns = (
        "job_title",
        "term_date",
        "tenure",
        "is_active",
        "is_rehired",
        "is_early_attrition",
    )
    assert_same_rows(
        updated_df.select("client_employee_id", *checked_columns),
        [
            ("unsent", "Chief", date(2020, 4, 1), 0, False, False, True),
            ("cleared", "Nurse", None, 5, False, False, True),
            ("gone", "Nurse", date(2020, 4, 1), 0, False, False, True),
            ("twice", "Nurse", date(2026, 2, 5), 5, False, False, False),
            ("back", "Nurse", date(2026, 2, 7), 0, True, True, True),
            ("no recent", "Nurse", None, 5, True, False, False),
            ("new", None, None, -1, True, False, False),
            ("untouched", "Nurse", None, 5, True, False, False),
        ],
    )
    assert_same_rows(
        rejected_df.select("request_id", "outcome", "reasons"),
        [
            (9, "not_found", ""),
            (11, "already_exists", ""),
            (12, "already_exists", ""),
            (13, "invalid", "fullname,hours"),
        ],
    )


def test_applies_requests_exactly_once_despite_crashes_and_redelivery(spark, warehouse):
    load_employees(warehouse, employee("001"))
    premature_patch = make_change_request(1, "patch", "002", fullname="Cy")
    create_request = make_change_request(2, "create", "002", **NEW_HIRE)
    crash_tables = {"changed_employees", "change_outcomes", "dim_employees"}
    crashing_warehouse = CrashAfterWriteWarehouse(
        spark, warehouse.root, doomed=crash_tables
    )
    requests_df = requests(spark, premature_patch, create_request, create_request)
    assert (
        retry_until_success(
            lambda: edits.apply_employee_changes(crashing_warehouse, requests_df)
        )
        == 3
    )

    edits.apply_employee_changes(
        warehouse,
        requests(spark, premature_patch, make_change_request(3, "delete", "001")),
    )
    employees_df = warehouse.read(tables.DIM_EMPLOYEES).select("fullname", "is_active")
    assert_same_rows(employees_df, [("Ann  Lee", False), ("Bo Kim", True)])
    rejected_df = edits.rejected_changes(warehouse)
    assert_same_rows(rejected_df.select("request_id", "outcome"), [(1, "not_found")])


def test_reload_preserves_edits_unless_new_source_row_arrives(spark, warehouse):
    employees = [employee("001"), employee("002")]
    load_employees(warehouse, *employees)
    patches = [
        make_change_request(i, "patch", f"00{i}", job_title="Edited") for i in (1, 2)
    ]
    edits.apply_employee_changes(warehouse, requests(spark, *patches))
    load_employees(
        warehouse,
        *employees,
        employee("001", job_title="Reloaded", loaded_at=NEXT_LOAD),
    )
    titles_df = warehouse.read(tables.DIM_EMPLOYEES).select(
        "client_employee_id", "job_title"
    )
    assert_same_rows(titles_df, [("001", "Reloaded"), ("002", "Edited")])
