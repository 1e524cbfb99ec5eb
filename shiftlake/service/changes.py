"""Replay a log of creates, patches and soft deletes against the employee dimension.

The result is equivalent to applying the requests sequentially, but is computed without iterating
over them. Each column is resolved by last-write-wins. The only prior state a write depends on is
the three employment dates, which are computed as running values over the log. As a result, even
a skewed id with millions of requests is distributed across the cluster.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.employment import floored_tenure_years, is_early_attrition
from shiftlake.operators.joins import join_on
from shiftlake.operators.merge import union_all, upsert
from shiftlake.operators.running import split_into_counted_chunks, running_max
from shiftlake.runtime import checkpoint
from shiftlake.schemas import DATE, DIM_EMPLOYEES, EDITABLE_FIELDS, EMPLOYEE_ID
from shiftlake.service.validation import (
    CREATE,
    DELETE,
    is_kind,
    is_patched,
    validate_changes,
)
from shiftlake.settings import EARLY_ATTRITION_DAYS

APPLIED = "applied"
REQUEST_ORDER = ("requested_at", "request_id")
# The source_file value for employees created by a change request.
CREATED_SOURCE = "api"

_DATES = ("hire_date", "recent_hire_date", "term_date")


def with_change_outcomes(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``outcome``: 'invalid', 'already_exists', 'not_found' or 'applied'.

    An id exists if it is in the dimension or has an earlier valid create, even if soft-deleted.
    """
    validated = validate_changes(requests)
    request_order = F.struct(*REQUEST_ORDER)
    create_order = F.col("_created")
    creates = validated.filter(F.col("is_valid") & is_kind(CREATE))
    created_ids = creates.select(EMPLOYEE_ID, request_order.alias("_created"))
    known_ids = (
        union_all([created_ids, employees.select(EMPLOYEE_ID)])
        .groupBy(EMPLOYEE_ID)
        .agg(
            F.min(create_order).alias("_created"),
            F.bool_or(create_order.isNull()).alias("_is_stored"),
        )
    )
    exists = F.col("_is_stored") | (create_order < request_order)
    outcome = (
        F.when(~F.col("is_valid"), "invalid")
        .when(is_kind(CREATE), F.when(exists, "already_exists").otherwise(APPLIED))
        .otherwise(F.when(exists, APPLIED).otherwise("not_found"))
    )
    outcomes = join_on(validated, known_ids, [EMPLOYEE_ID], "left").withColumn(
        "outcome", outcome
    )
    return outcomes.drop("is_valid", "_created", "_is_stored")


def changed_employees(
    employees: DataFrame,
    outcomes: DataFrame,
    early_attrition_days: int = EARLY_ATTRITION_DAYS,
) -> DataFrame:
    """Return the final row for each employee created or edited by the applied requests."""
    applied = outcomes.filter(F.col("outcome") == APPLIED)
    edits = applied.filter(~is_kind(CREATE))
    existing_rows = join_on(
        employees, edits.select(EMPLOYEE_ID).distinct(), [EMPLOYEE_ID], "left_semi"
    )
    initial_rows = existing_rows.unionByName(
        _created_rows(applied.filter(is_kind(CREATE)))
    )
    # The initial row has a null request time, so it sorts first in each employee's log.
    change_log = union_all(
        [edits, initial_rows.select(EMPLOYEE_ID, F.struct("*").alias("_start"))]
    )
    final_columns = _final_columns(early_attrition_days)
    return _with_dates_after_edit(change_log).groupBy(EMPLOYEE_ID).agg(*final_columns)


def apply_changes(
    employees: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the updated dimension and the rejected requests with their reasons."""
    outcomes = checkpoint(with_change_outcomes(employees, requests))
    changed_rows = checkpoint(changed_employees(employees, outcomes))
    return upsert(employees, changed_rows, [EMPLOYEE_ID]), outcomes.filter(
        F.col("outcome") != APPLIED
    )


def _created_rows(creates: DataFrame) -> DataFrame:
    tenure_start = F.coalesce("recent_hire_date", "hire_date")
    derived_columns = {
        "recent_hire_date": tenure_start,
        "term_date": F.lit(None).cast(DATE),
        "tenure": floored_tenure_years(tenure_start, _request_date()),
        "is_active": F.lit(True),
        "is_rehired": tenure_start != F.col("hire_date"),
        "is_early_attrition": F.lit(False),
        "loaded_at": F.col("requested_at"),
        "source_file": F.lit(CREATED_SOURCE),
    }
    return creates.withColumns(derived_columns).selectExpr(*DIM_EMPLOYEES.names)


def _with_dates_after_edit(change_log: DataFrame) -> DataFrame:
    """Add ``_then`` (the employment dates after each edit) and the ``_terminates`` flag.

    A delete sets the termination date only if the initial or last patched value is null and no
    other delete has occurred since.
    """
    patches = {name: _write(is_patched(name), F.col(name)) for name in _DATES}
    deletion = _write(is_kind(DELETE), _request_date())
    current_dates = {
        name: _updated_value_or(F.col(f"_{name}"), F.col(f"_stored.{name}"))
        for name in _DATES
    }
    not_deleted = F.greatest("_deletion", "_term_date").eqNullSafe(F.col("_term_date"))
    is_termination = is_kind(DELETE) & current_dates["term_date"].isNull() & not_deleted
    return (
        split_into_counted_chunks(change_log, [EMPLOYEE_ID], REQUEST_ORDER)
        .scan(
            _stored=running_max(F.struct(*(f"_start.{name}" for name in _DATES))),
            _deletion=running_max(deletion, inclusive=False),
            **{f"_{name}": running_max(patch) for name, patch in patches.items()},
        )
        .transform(lambda df: df.withColumn("_terminates", is_termination))
        .stored()
        .scan(_termination=running_max(F.when(F.col("_terminates"), deletion)))
        .result()
        .withColumn("_term_date", F.greatest("_term_date", "_termination"))
        .withColumn(
            "_then",
            F.struct(*(value.alias(name) for name, value in current_dates.items())),
        )
    )


@cache
def _final_columns(early_attrition_days: int) -> tuple[Column, ...]:
    """Build per-employee aggregates for each column's last write, or its initial value if none."""
    initial_row = F.max("_start")
    aggregates = {
        name: initial_row[name] for name in DIM_EMPLOYEES.names if name != EMPLOYEE_ID
    }
    for name, update in _column_updates(early_attrition_days).items():
        aggregates[name] = _updated_value_or(F.max(update), initial_row[name])
    return tuple(value.alias(name) for name, value in aggregates.items())


def _column_updates(early_attrition_days: int) -> dict[str, Column]:
    """Map each mutable column to its update expression, which is null if an edit doesn't set it."""
    hire_date, recent_hire_date, term_date = (F.col(f"_then.{name}") for name in _DATES)
    # A patch falls back to the original hire date to compute tenure; a delete does not.
    tenure_start = F.when(F.col("_terminates"), recent_hire_date).when(
        is_patched("term_date") | is_patched("recent_hire_date"),
        F.coalesce(recent_hire_date, hire_date),
    )
    return {name: _write(is_patched(name), F.col(name)) for name in EDITABLE_FIELDS} | {
        "term_date": _write(is_patched("term_date") | F.col("_terminates"), term_date),
        "is_active": _write(
            is_patched("is_active") | is_kind(DELETE),
            ~is_kind(DELETE) & F.col("is_active"),
        ),
        "tenure": _write(
            tenure_start.isNotNull(),
            floored_tenure_years(tenure_start, F.coalesce(term_date, _request_date())),
        ),
        "is_early_attrition": _write(
            tenure_start.isNotNull() & term_date.isNotNull(),
            is_early_attrition(tenure_start, term_date, early_attrition_days),
        ),
        "is_rehired": _write(
            is_patched("hire_date") | is_patched("recent_hire_date"),
            recent_hire_date.isNotNull() & ~recent_hire_date.eqNullSafe(hire_date),
        ),
        "loaded_at": _write(F.col("_start").isNull(), F.col("requested_at")),
    }


def _write(condition: Column, value: Column) -> Column:
    """Wrap ``value`` in a struct with the request's sort key when ``condition`` holds, so that
    ``max`` picks the latest write and writing null is distinct from not writing."""
    return F.when(condition, F.struct(*REQUEST_ORDER, value.alias("value")))


def _updated_value_or(update: Column, default: Column) -> Column:
    return F.when(update.isNull(), default).otherwise(update["value"])


def _request_date() -> Column:
    return F.col("requested_at").cast(DATE)
