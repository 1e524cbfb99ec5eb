"""Calendar attributes of a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlake.schemas import INT

# Day and month names are padded with spaces to the length of the longest one.
NAME_WIDTH = 9


def date_key(date_col: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return F.make_date((key / 10000).cast(INT), (key / 100).cast(INT) % 100, key % 100)


def day_of_week(date_col: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def is_weekend(date_col: Column) -> Column:
    return day_of_week(date_col) >= 6


def iso_year(date_col: Column) -> Column:
    """Return the ISO week-numbering year. Late December dates can fall in the next year."""
    return F.extract(F.lit("YEAROFWEEK"), date_col)


def day_name(date_col: Column) -> Column:
    return F.rpad(F.date_format(date_col, "EEEE"), NAME_WIDTH, " ")


def month_name(date_col: Column) -> Column:
    return F.rpad(F.date_format(date_col, "MMMM"), NAME_WIDTH, " ")
