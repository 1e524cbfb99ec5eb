"""Tenure, rehires and early attrition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlake.schemas import INT
from shiftlake.settings import EARLY_ATTRITION_DAYS

DAYS_PER_TENURE_YEAR = 365


def tenure_years(start: Column, end: Column) -> Column:
    """Return years of service truncated toward zero, as used by the models."""
    return (F.datediff(end, start) / DAYS_PER_TENURE_YEAR).cast(INT)


def floored_tenure_years(start: Column, end: Column) -> Column:
    """Return years of service rounded down, as used by edits. A near-future start gives -1."""
    return F.floor(F.datediff(end, start) / DAYS_PER_TENURE_YEAR).cast(INT)


def is_early_attrition(
    start: Column, term_date: Column, days: int = EARLY_ATTRITION_DAYS
) -> Column:
    """Return whether employment ended in fewer than ``days`` days; false if either date is null."""
    return F.coalesce(F.datediff(term_date, start) < days, F.lit(False))


def is_rehired(hire_date: Column, recent_hire_date: Column) -> Column:
    """Return true unless both hire dates are non-null and equal."""
    return F.coalesce(hire_date != recent_hire_date, F.lit(True))


def anniversary_date(recent_hire_date: Column) -> Column:
    """Return the date one year after the latest hire; 29 February maps to 28 February."""
    return F.add_months(recent_hire_date, 12)
