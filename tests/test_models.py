"""Tests that compare the data models with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from shiftlake import schemas
from shiftlake.models.attendance import daily_attendance, fact_attendance
from shiftlake.models.calendar import dim_date
from shiftlake.models.employees import dim_employees, employee_rejects, stg_employees
from shiftlake.models.timesheets import stg_timesheets, timesheet_rejects
from shiftlake.sources import tables
from shiftlake.sources.layers import DerivedLayers
from tests.building import (
    NEXT_LOAD,
    bronze_employees,
    bronze_timesheets,
    employee,
    punch,
)
from tests.comparing import assert_same_rows

AS_OF = date(2026, 1, 1)
UNSCHEDULED = {"scheduled_start_datetime": "", "scheduled_end_datetime": ""}


def test_models_match_declared_schemas(spark, small_dir):
    layers = DerivedLayers(spark, small_dir)
    for table in tables.CORE_TABLES:
        assert layers[table.name].schema.simpleString() == table.schema.simpleString()


def test_employee_dimension(spark):
    hire_dates = {"hire_date": "2025-01-01", "recent_hire_date": "2025-01-01"}
    bronze = bronze_employees(
        spark,
        employee("001"),
        employee(
            "002",
            middle_name="J",
            recent_hire_date="2025-01-01",
            term_date="2025-06-29",
        ),
        employee("003", middle_name=None, term_date="2025-06-30", **hire_dates),
        employee("004", recent_hire_date="2026-01-11"),
        employee("005", recent_hire_date=None),
    )
    columns = (
        "fullname",
        "anniversary_date",
        "tenure",
        "is_rehired",
        "is_early_attrition",
    )
    assert_same_rows(
        dim_employees(stg_employees(bronze), AS_OF).select(
            schemas.EMPLOYEE_ID, *columns
        ),
        [
            ("001", "Ann  Lee", date(2021, 2, 28), 5, False, False),
            ("002", "Ann J Lee", date(2026, 1, 1), 0, True, True),
            ("003", "Ann Lee", date(2026, 1, 1), 0, False, False),
            ("004", "Ann  Lee", date(2027, 1, 11), 0, True, False),
            ("005", "Ann  Lee", None, None, True, False),
        ],
    )


def test_malformed_employee_is_quarantined_without_replacing_valid_record(spark):
    invalid = employee(
        job_title="Chief", dob="", scheduled_weekly_hour="37.5", loaded_at=NEXT_LOAD
    )
    bronze = bronze_employees(spark, employee(), invalid)
    assert [row.job_title for row in stg_employees(bronze).collect()] == ["Nurse"]
    assert employee_rejects(bronze).first().bad_columns == "dob,scheduled_weekly_hour"
    with pytest.raises(
        SparkRuntimeException, match="unreadable dob,scheduled_weekly_hour"
    ):
        stg_employees(bronze, strict=True).collect()


def test_punches_from_bronze_to_fact_table(spark):
    employees = bronze_employees(
        spark, employee("001"), employee("001"), employee("002")
    )
    night = dict(
        punch_out_datetime="2025-03-05 06:00:00", department_name="", hours_worked="-8"
    )
    bronze = bronze_timesheets(
        spark,
        punch("001", "2025-03-03", "08:05:00", "15:55:00", hours_worked="7.83"),
        punch("001", "2025-03-04", "08:05:01", "15:54:59", hours_worked="7.83"),
        punch("001", "2025-03-05", end="16:05:01", hours_worked="8.085"),
        punch("001", "2025-03-06", end="12:00:00", hours_worked="4"),
        punch(
            "001",
            "2025-03-06",
            punch_in_datetime="2025-03-06t08:00:00",
            loaded_at=NEXT_LOAD,
        ),
        punch(
            "001", "2025-03-03", "08:05:00", hours_worked="1150", loaded_at=NEXT_LOAD
        ),
        punch("002", end="12:00:00", hours_worked="4", **UNSCHEDULED),
        punch(
            "002",
            start="13:00:00",
            hours_worked="3",
            department_name="Ward",
            **UNSCHEDULED
        ),
        punch("002", "2025-03-04", "22:00:00", **night, **UNSCHEDULED),
        punch("2"),
        punch("002", "2025-03-07", punch_out_datetime=""),
        punch("002", "2025-03-08", punch_in_datetime="2025-03-08T08:00:00"),
        punch("002", "2024-12-31"),
    )
    reasons = sorted(
        row.reason for row in timesheet_rejects(bronze, employees).collect()
    )
    assert reasons == ["bad_value", "blank_punch", "unknown_employee", "unparsed_punch"]

    with pytest.raises(SparkRuntimeException, match="impossible hours or schedule"):
        stg_timesheets(bronze, employees, strict=True).collect()

    silver = stg_timesheets(bronze, employees)
    assert silver.count() == 8
    fact = fact_attendance(
        silver, dim_employees(stg_employees(employees), AS_OF), dim_date(spark)
    )
    count_cols = (
        "total_punches",
        "late_arrival_count",
        "early_departure_count",
        "overtime_count",
    )
    assert_same_rows(
        fact.select(*schemas.FACT_KEY, "total_hours_worked", *count_cols),
        [
            ("001", 20250303, "Lab", Decimal("7.83"), 1, 0, 0, 0),
            ("001", 20250304, "Lab", Decimal("7.83"), 1, 1, 1, 0),
            ("001", 20250305, "Lab", Decimal("8.09"), 1, 0, 0, 1),
            ("001", 20250306, "Lab", Decimal("8.00"), 1, 0, 0, 0),
            ("002", 20250303, "Lab", Decimal("4.00"), 1, 0, 0, 0),
            ("002", 20250303, "Ward", Decimal("3.00"), 1, 0, 0, 0),
            ("002", 20250304, None, None, 1, 0, 0, 0),
        ],
    )
    without_grace = daily_attendance(silver, timedelta(0)).collect()
    assert sum(row.late_arrival_count for row in without_grace) == 2


def test_date_dimension(spark):
    days = dim_date(spark).collect()
    assert len(days) == 730
    assert sum(day.is_weekend for day in days) == 208
    assert sum(day.is_last_day_of_month for day in days) == 24
    assert [day.date_key for day in days if day.year != day.date_actual.year] == [
        20251229,
        20251230,
        20251231,
    ]
    assert tuple(days[4])[:7] == (
        20250105,
        date(2025, 1, 5),
        "Sunday   ",
        7,
        5,
        1,
        "January  ",
    )
