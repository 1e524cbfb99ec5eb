"""Data quality rule definitions."""

from shiftlake.quality.checks import (
    WARN_ONLY,
    Severity,
    accepted_range,
    accepted_values,
    column_expression,
    not_null,
    relationship,
    row_expression,
    unique,
    unique_combination,
)
from shiftlake.schemas import EMPLOYEE_ID, FACT_KEY

_PUNCHES = "stg_timesheets"
_EMPLOYEES = "stg_employees"
_DIM = "dim_employees"
_FACT = "fact_attendance"

_FTE_STATUSES = ("full_time", "part_time", "on_call")
_FLAGS = ("is_active", "is_rehired", "is_early_attrition")
_COUNTS = ("late_arrival_count", "early_departure_count", "overtime_count")

# Columns that must not be null, by table.
_REQUIRED_COLUMNS = {
    _PUNCHES: (EMPLOYEE_ID, "punch_apply_date", "hours_worked"),
    _EMPLOYEES: (EMPLOYEE_ID,),
    _DIM: (
        EMPLOYEE_ID,
        "hire_date",
        "recent_hire_date",
        "tenure",
        *_FLAGS,
        "loaded_at",
    ),
    _FACT: (
        EMPLOYEE_ID,
        "date_key",
        "total_punches",
        "total_hours_worked",
        "first_punch_in",
        "last_punch_out",
        *_COUNTS,
        "loaded_at",
    ),
}

# Rules that the daily job checks on the silver and gold layers.
WAREHOUSE_RULES = (
    *(
        not_null(table, column)
        for table, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ),
    unique(_EMPLOYEES, EMPLOYEE_ID),
    unique(_DIM, EMPLOYEE_ID),
    unique(_DIM, "work_email"),
    unique_combination(_FACT, "grain", FACT_KEY),
    *(accepted_values(_DIM, flag, (True, False)) for flag in _FLAGS),
    accepted_range(_PUNCHES, "hours_worked", 0, 24, WARN_ONLY),
    column_expression(_DIM, "years_of_experience", ">= 0"),
    column_expression(_DIM, "scheduled_weekly_hour", "BETWEEN 0 AND 168"),
    column_expression(_DIM, "tenure", ">= 0"),
    column_expression(_FACT, "total_punches", "> 0"),
    *(
        column_expression(_FACT, column, ">= 0")
        for column in ("total_hours_worked", *_COUNTS)
    ),
    row_expression(
        _DIM, "hire_order", "hire_date <= recent_hire_date", Severity(error_above=10)
    ),
    row_expression(_DIM, "term_order", "term_date >= recent_hire_date"),
    row_expression(_FACT, "punch_order", "first_punch_in <= last_punch_out"),
    row_expression(_FACT, "late_bound", "late_arrival_count <= total_punches"),
    row_expression(_FACT, "early_bound", "early_departure_count <= total_punches"),
    row_expression(_FACT, "overtime_bound", "overtime_count <= total_punches"),
    relationship(_FACT, EMPLOYEE_ID, _DIM, EMPLOYEE_ID),
    relationship(_FACT, "date_key", "dim_date", "date_key"),
)

# Source feed rules. They flag issues to raise with the sending site and never block the pipeline.
FEED_RULES = (
    accepted_values("bronze_employees", "fte_status", _FTE_STATUSES, WARN_ONLY),
    accepted_values("bronze_employees", "active_status", ("0", "1"), WARN_ONLY),
    relationship("bronze_timesheets", EMPLOYEE_ID, _EMPLOYEES, EMPLOYEE_ID, WARN_ONLY),
    relationship(_DIM, "manager_employee_id", _DIM, EMPLOYEE_ID, WARN_ONLY),
)
