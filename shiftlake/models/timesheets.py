"""Parse, validate and deduplicate raw punches for the silver layer."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions import parsing
from shiftlake.functions.text import (
    blank_to_null,
    is_missing,
    marker_to_null,
    split_pipe_list,
)
from shiftlake.operators.joins import with_resolved_id
from shiftlake.operators.merge import keep_latest
from shiftlake.operators.projection import with_column_once
from shiftlake.operators.ranges import PERIOD, range_partition
from shiftlake.schemas import BRONZE_TIMESHEETS, EMPLOYEE_ID, PUNCH_KEY, STG_TIMESHEETS
from shiftlake.settings import DEFAULT_POLICY, Policy

BAD_VALUE = "bad_value"
UNKNOWN_EMPLOYEE = "unknown_employee"

_DEPARTMENTS = (
    "department_id",
    "department_name",
    "home_department_id",
    "home_department_name",
)
_COMMENTS = ("punch_in_comment", "punch_out_comment")
_PUNCH_TIMES = ("punch_in_datetime", "punch_out_datetime")
_SCHEDULE_TIMES = ("scheduled_start_datetime", "scheduled_end_datetime")
_REQUIRED_COLUMNS = ("punch_apply_date", *_PUNCH_TIMES)
_PARSED_COLUMNS = ("hours_worked", *_REQUIRED_COLUMNS, *_SCHEDULE_TIMES)


def parse_timesheets(bronze: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse every raw punch into typed columns. Unparseable values become null."""
    return _with_parsed(bronze, policy.time_separators).select(*_typed_columns())


def build_badge_lookup(
    employees: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Map each id a punch may use to its canonical id (``owner``) in the raw ``employees``."""
    employee_ids = employees.select(F.col(EMPLOYEE_ID).alias("owner")).distinct()
    owner = F.col("owner")
    if not policy.restore_leading_zeros:
        return employee_ids.select(owner.alias(EMPLOYEE_ID), owner)
    leading_zero_count = F.length(F.regexp_extract(owner, r"\A(0*)[0-9]++\z", 1))
    id_variants = F.transform(
        F.sequence(F.lit(0), leading_zero_count),
        lambda offset: F.substr(owner, offset + 1),
    )
    exact_match = F.max(F.when(owner == F.col(EMPLOYEE_ID), owner))
    return (
        employee_ids.withColumn(EMPLOYEE_ID, F.explode(id_variants))
        .groupBy(EMPLOYEE_ID)
        .agg(
            F.coalesce(exact_match, F.when(F.count("*") == 1, F.max(owner))).alias(
                "owner"
            )
        )
        .dropna(subset="owner")
    )


def valid_punches(
    bronze: DataFrame,
    employees: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Return all valid punches with typed columns, without deduplicating.

    With ``strict``, out-of-range hours or schedule times fail the job instead of being dropped.
    """
    error = _validation_error(policy.time_separators)
    if strict:
        error_message = F.format_string(
            "impossible hours or schedule in %s", "source_file"
        )
        error = F.when(error == BAD_VALUE, F.raise_error(error_message)).otherwise(
            error
        )
    matched = with_resolved_id(bronze, build_badge_lookup(employees, policy)).filter(
        "owner IS NOT NULL"
    )
    parsed = _with_parsed(
        matched.withColumn(EMPLOYEE_ID, F.col("owner")), policy.time_separators
    )
    return parsed.filter(error.isNull()).select(*_typed_columns())


def latest_punches(versions: DataFrame, period: Column | None = None) -> DataFrame:
    """Return the latest version of each punch.

    If ``period`` (derived from the work date) is given, the result is range-partitioned by period
    and employee, which reads ``versions`` more than once.
    """
    if period is None:
        # Put the punch-in time first in the key: it is nearly unique, which keeps sorting cheap.
        return keep_latest(versions, PUNCH_KEY[::-1])
    partitioned = range_partition(
        versions.withColumn(PERIOD, period), [PERIOD, *PUNCH_KEY]
    )
    return keep_latest(partitioned, [*PUNCH_KEY, PERIOD]).drop(PERIOD)


def stg_timesheets(
    bronze: DataFrame,
    employees: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Return the latest valid version of each punch for known employees.

    Validation runs before deduplication, so an invalid correction never replaces a valid punch.
    Punches with no hours or schedule are kept, as are those that end before they start.
    """
    return latest_punches(valid_punches(bronze, employees, policy, strict))


def timesheet_rejects(
    bronze: DataFrame, employees: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return raw punches that fail validation, with the first ``reason`` that applies.

    - 'unknown_employee': the id matches no employee.
    - 'blank_punch': the work date, punch-in or punch-out is missing.
    - 'unparsed_punch': one of those fields cannot be parsed.
    - 'bad_value': the hours or a schedule time are well-formed but out of range.
    """
    return rejected_punches(validate_punches(bronze, employees, policy))


def validate_punches(
    bronze: DataFrame, employees: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Parse and validate each raw punch once.

    Persist the result, then split it with ``accepted_punches`` and ``rejected_punches``.
    """
    resolved = with_resolved_id(bronze, build_badge_lookup(employees, policy))
    error = _validation_error(policy.time_separators)
    reason = F.when(F.col("owner").isNull(), UNKNOWN_EMPLOYEE).otherwise(error)
    raw_record = F.when(F.col("reason").isNotNull(), F.struct(*BRONZE_TIMESHEETS.names))
    return (
        resolved.withColumn("_parsed", _parsed_values(policy.time_separators))
        .withColumn("reason", reason)
        .withColumns({"as_sent": raw_record, EMPLOYEE_ID: F.col("owner")})
        .select(*_typed_columns(), "reason", "as_sent")
    )


def accepted_punches(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).select(*STG_TIMESHEETS.names)


def rejected_punches(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull()).select("as_sent.*", "reason")


def _with_parsed(bronze: DataFrame, separators: str) -> DataFrame:
    return with_column_once(bronze, "_parsed", _parsed_values(separators))


@cache
def _parsed_values(separators: str) -> Column:
    return F.struct(
        parsing.parse_hours(F.col("hours_worked")).alias("hours_worked"),
        parsing.parse_date(F.col("punch_apply_date")).alias("punch_apply_date"),
        *(
            parsing.parse_timestamp(F.col(name), separators).alias(name)
            for name in _PUNCH_TIMES + _SCHEDULE_TIMES
        ),
    )


@cache
def _typed_columns() -> tuple[Column, ...]:
    typed = {
        "pay_code": split_pipe_list(blank_to_null(F.col("pay_code"))),
        **{name: blank_to_null(F.col(name)) for name in _DEPARTMENTS},
        **{name: split_pipe_list(marker_to_null(F.col(name))) for name in _COMMENTS},
        **{name: F.col(f"_parsed.{name}") for name in _PARSED_COLUMNS},
    }
    return tuple(
        typed.get(name, F.col(name)).alias(name) for name in STG_TIMESHEETS.names
    )


@cache
def _validation_error(separators: str) -> Column:
    """Return a row's first field-level validation error, or null if it has none."""

    def parsed_is_null(name: str) -> Column:
        return F.col(f"_parsed.{name}").isNull()

    is_blank = is_unparsed = F.lit(False)
    for name in _REQUIRED_COLUMNS:
        is_blank |= is_missing(F.col(name))
        is_unparsed |= parsed_is_null(name)
    is_out_of_range = parsed_is_null("hours_worked") & parsing.looks_like_hours(
        F.col("hours_worked")
    )
    for name in _SCHEDULE_TIMES:
        is_out_of_range |= parsed_is_null(name) & parsing.looks_like_timestamp(
            F.col(name), separators
        )
    return (
        F.when(is_blank, "blank_punch")
        .when(is_unparsed, "unparsed_punch")
        .when(is_out_of_range, BAD_VALUE)
    )
