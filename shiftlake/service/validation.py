"""Field validation rules for employee change requests."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.text import is_missing
from shiftlake.schemas import EMPLOYEE_ID

CREATE = "create"
PATCH = "patch"
DELETE = "delete"

# Constraints on request fields. Bounds are inclusive and lengths are in characters.
MAX_ID_LENGTH = 50
NAME_LENGTH = (1, 200)
YEARS_OF_EXPERIENCE = (0, 99)
WEEKLY_HOURS = (0, 168)
EMAIL_PATTERN = r"^[^@\s]+@[^@\s.]+(?:\.[^@\s.]+)++\z"


def is_kind(kind: str) -> Column:
    return F.col("change_kind") == kind


def is_patched(field: str) -> Column:
    """Return whether the request is a patch that sets the field, including to an explicit null."""
    return is_kind(PATCH) & F.array_contains("set_fields", field).eqNullSafe(True)


def validate_changes(requests: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed rules, and ``is_valid``.

    Only fields that a request sets are validated. This does not check that the employee id exists.
    """
    return requests.withColumn("reasons", _validation_errors()).withColumn(
        "is_valid", F.col("reasons") == ""
    )


@cache
def _validation_errors() -> Column:
    def is_set(field: str) -> Column:
        return is_kind(CREATE) | is_patched(field)

    def is_out_of_range(field: str, bounds: tuple[int, int]) -> Column:
        return is_set(field) & ~F.col(field).between(*bounds)

    employee_id = F.col(EMPLOYEE_ID)
    name = F.col("fullname")
    violations = {
        "kind": ~F.col("change_kind").isin(CREATE, PATCH, DELETE).eqNullSafe(True),
        "id": is_missing(employee_id)
        | (is_kind(CREATE) & (F.length(employee_id) > MAX_ID_LENGTH)),
        "fullname": (is_set("fullname") & ~F.length(name).between(*NAME_LENGTH))
        | (is_kind(CREATE) & name.isNull()),
        "hire_date": is_kind(CREATE) & F.col("hire_date").isNull(),
        "email": is_set("work_email") & ~F.col("work_email").rlike(EMAIL_PATTERN),
        "experience": is_out_of_range("years_of_experience", YEARS_OF_EXPERIENCE),
        "hours": is_out_of_range("scheduled_weekly_hour", WEEKLY_HOURS),
    }
    return F.concat_ws(
        ",", *(F.when(is_violated, rule) for rule, is_violated in violations.items())
    )
