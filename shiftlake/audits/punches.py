"""Punch audits: corrections, hours mismatches, overlaps and punches outside employment dates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.clock import (
    MICROS_PER_HOUR,
    to_micros,
    micros_between,
    seconds_between,
)
from shiftlake.functions.punches import total_hours
from shiftlake.operators.joins import join_on
from shiftlake.operators.merge import version_struct
from shiftlake.operators.running import split_into_counted_chunks, running_max
from shiftlake.schemas import BIGINT, EMPLOYEE_ID, PUNCH_KEY, TOTAL_HOURS

# Maximum difference between reported and clocked hours; allows for a meal break.
HOURS_TOLERANCE = timedelta(minutes=45)

# Columns compared to detect a correction, mapped to their names in the report.
_CORRECTION_COLUMNS = {
    "punch_out_datetime": "punch_out",
    "hours_worked": "hours",
    "department_name": "department",
}


def punch_corrections(versions: DataFrame) -> DataFrame:
    """Find punches whose final version differs from the first in punch-out, hours or department."""
    version = version_struct(versions, PUNCH_KEY)
    first_and_final = versions.groupBy(*PUNCH_KEY[::-1]).agg(
        F.count("*").alias("versions"),
        F.min(version).alias("first"),
        F.max(version).alias("final"),
    )
    first = F.struct(*(f"first.{name}" for name in _CORRECTION_COLUMNS))
    final = F.struct(*(f"final.{name}" for name in _CORRECTION_COLUMNS))
    change = F.col("final.hours_worked") - F.col("first.hours_worked")
    return first_and_final.filter(first != final).select(
        *PUNCH_KEY,
        "versions",
        *(
            F.col(f"{prefix}.{name}").alias(f"{prefix}_{label}")
            for name, label in (
                {"loaded_at": "loaded_at"} | _CORRECTION_COLUMNS
            ).items()
            for prefix in ("first", "final")
        ),
        change.cast(TOTAL_HOURS).alias("hours_change"),
    )


def hours_mismatch(
    punches: DataFrame, tolerance: timedelta = HOURS_TOLERANCE
) -> DataFrame:
    """Find punches whose reported and clocked hours differ by more than ``tolerance``.

    The absolute difference is compared in integer microseconds to avoid rounding at the boundary.
    """
    clocked_micros = micros_between(
        F.col("punch_in_datetime"), F.col("punch_out_datetime")
    )
    excess_micros = (F.col("hours_worked") * MICROS_PER_HOUR).cast(
        BIGINT
    ) - clocked_micros
    return punches.filter(F.abs(excess_micros) > to_micros(tolerance)).select(
        *PUNCH_KEY,
        "hours_worked",
        (clocked_micros / MICROS_PER_HOUR).alias("clock_hours"),
        (excess_micros / MICROS_PER_HOUR).alias("excess_hours"),
    )


def overlapping_punches(punches: DataFrame) -> DataFrame:
    """Find punches that start before ``busy_until``, the latest punch-out among the employee's
    earlier punches."""
    start, end, busy_until = map(
        F.col, ("punch_in_datetime", "punch_out_datetime", "busy_until")
    )
    intervals = punches.filter(end > start).select(*PUNCH_KEY, end)
    return (
        split_into_counted_chunks(
            intervals, [EMPLOYEE_ID], ["punch_in_datetime", "punch_apply_date"]
        )
        .scan(busy_until=running_max(end, inclusive=False))
        .result()
        .filter(start < busy_until)
        .withColumn("overlap_seconds", seconds_between(start, F.least(end, busy_until)))
    )


def punches_outside_employment(punches: DataFrame, employees: DataFrame) -> DataFrame:
    """Summarize each employee's punches dated 'after_termination' or 'before_hire'."""
    employment_periods = employees.select(
        EMPLOYEE_ID,
        F.least("hire_date", "recent_hire_date").alias("hired"),
        "term_date",
    )
    day = F.col("punch_apply_date")
    finding = F.when(day > F.col("term_date"), "after_termination").when(
        day < F.col("hired"), "before_hire"
    )
    return (
        join_on(punches, employment_periods, [EMPLOYEE_ID])
        .filter(finding.isNotNull())
        .groupBy(EMPLOYEE_ID, finding.alias("finding"))
        .agg(
            F.count("*").alias("punches"),
            total_hours("hours_worked").alias("hours"),
            F.min(day).alias("first_work_date"),
            F.max(day).alias("last_work_date"),
        )
    )
