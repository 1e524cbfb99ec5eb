"""Transform raw employee exports into the silver table and the employee dimension."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions import employment, parsing
from shiftlake.functions.text import full_name, strip_department_prefix
from shiftlake.operators.merge import keep_latest
from shiftlake.operators.projection import with_column_once
from shiftlake.schemas import (
    BRONZE_EMPLOYEES,
    DIM_EMPLOYEES,
    EMPLOYEE_ID,
    STG_EMPLOYEES,
)
from shiftlake.settings import EARLY_ATTRITION_DAYS

# Parser for each typed export column, in schema order.
_PARSERS = {
    "job_start_date": parsing.parse_date,
    "dob": parsing.parse_date,
    "hire_date": parsing.parse_date,
    "recent_hire_date": parsing.parse_date,
    "term_date": parsing.parse_date,
    "years_of_experience": parsing.parse_experience,
    "is_per_deim": parsing.parse_flag,
    "scheduled_weekly_hour": parsing.parse_integer,
    "active_status": parsing.parse_flag,
}
_NON_BLANK_COLUMNS = {"job_start_date", "dob", "hire_date", "recent_hire_date"}


def valid_employees(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Parse and clean export rows, dropping those with an invalid date, number or flag.

    With ``strict``, an invalid row fails the job instead of being dropped.
    """
    is_valid = _bad_columns() == ""
    if strict:
        error_message = F.format_string(
            "unreadable %s in %s", _bad_columns(), "source_file"
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    return _with_parsed(bronze).filter(is_valid).select(*_typed_columns())


def stg_employees(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Return the latest valid row for each employee, ignoring newer invalid rows."""
    return keep_latest(valid_employees(bronze, strict), [EMPLOYEE_ID])


def employee_rejects(bronze: DataFrame) -> DataFrame:
    """Return raw rows that fail parsing, with a comma-separated list of ``bad_columns``."""
    return (
        _with_parsed(bronze)
        .select(*BRONZE_EMPLOYEES.names, _bad_columns().alias("bad_columns"))
        .filter(F.col("bad_columns") != "")
    )


def dim_employees(
    staged: DataFrame, as_of: date, early_attrition_days: int = EARLY_ATTRITION_DAYS
) -> DataFrame:
    """Build the employee dimension.

    Tenure runs from the most recent hire date to the termination date, or to ``as_of`` if there
    is none.
    """
    recent_hire_date = F.col("recent_hire_date")
    term_date = F.col("term_date")
    derived_columns = {
        "fullname": full_name(
            F.col("first_name"), F.col("middle_name"), F.col("last_name")
        ),
        "tenure": employment.tenure_years(
            recent_hire_date, F.coalesce(term_date, F.lit(as_of))
        ),
        "is_active": F.col("active_status"),
        "is_rehired": employment.is_rehired(F.col("hire_date"), recent_hire_date),
        "is_early_attrition": employment.is_early_attrition(
            recent_hire_date, term_date, early_attrition_days
        ),
    }
    return staged.withColumns(derived_columns).selectExpr(*DIM_EMPLOYEES.names)


def _with_parsed(bronze: DataFrame) -> DataFrame:
    return with_column_once(bronze, "_parsed", _parsed_values())


@cache
def _parsed_values() -> Column:
    return F.struct(
        *(parse(F.col(name)).alias(name) for name, parse in _PARSERS.items())
    )


@cache
def _typed_columns() -> tuple[Column, ...]:
    typed = {name: F.col(f"_parsed.{name}") for name in _PARSERS}
    typed["anniversary_date"] = employment.anniversary_date(typed["recent_hire_date"])
    typed["department_name"] = strip_department_prefix(
        F.col("department_name"), F.col("department_id")
    )
    return tuple(
        typed.get(name, F.col(name)).alias(name) for name in STG_EMPLOYEES.names
    )


@cache
def _bad_columns() -> Column:
    def is_invalid(name: str) -> Column:
        must_parse = (
            F.col(name).isNotNull() if name in _NON_BLANK_COLUMNS else F.col(name) != ""
        )
        return must_parse & F.col(f"_parsed.{name}").isNull()

    return F.concat_ws(",", *(F.when(is_invalid(name), name) for name in _PARSERS))
