"""Date and measure expressions over the fact table, aliased to their report column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlake.functions.dates import date_from_key
from shiftlake.functions.punches import total_hours

FACT_MEASURES = {
    "punches": "total_punches",
    "hours": "total_hours_worked",
    "late_arrivals": "late_arrival_count",
    "early_departures": "early_departure_count",
    "overtime_punches": "overtime_count",
}


def work_date() -> Column:
    return date_from_key(F.col("date_key")).alias("work_date")


def work_month() -> Column:
    return F.trunc(date_from_key(F.col("date_key")), "month").alias("work_month")


def sum_fact_measures(*names: str) -> list[Column]:
    """Build sum expressions for the named measures over fact rows. Null hours count as 0."""
    return [_sum_measure(name, FACT_MEASURES[name]) for name in names]


def sum_subtotals(*names: str) -> list[Column]:
    """Build sum expressions over rows already aggregated with ``sum_fact_measures``."""
    return [_sum_measure(name, name) for name in names]


def safe_divide(dividend: str | Column, divisor: str | Column) -> Column:
    """Divide as doubles, returning null where ``divisor`` is 0."""
    dividend, divisor = (
        F.col(c) if isinstance(c, str) else c for c in (dividend, divisor)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def _sum_measure(name: str, column: str) -> Column:
    return (total_hours(column) if name == "hours" else F.sum(column)).alias(name)
