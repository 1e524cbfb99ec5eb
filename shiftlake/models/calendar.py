"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.functions import dates
from shiftlake.schemas import INT
from shiftlake.settings import CALENDAR_END, CALENDAR_START


def date_series(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one ``date_actual`` row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast(INT)).alias("date_actual")
    )


def with_calendar_attributes(df: DataFrame) -> DataFrame:
    """Derive calendar attributes from ``date_actual``. Holidays are not tracked or flagged."""
    day = F.col("date_actual")
    return df.select(
        dates.date_key(day).alias("date_key"),
        day,
        dates.day_name(day).alias("day_name"),
        dates.day_of_week(day).alias("day_of_week"),
        F.dayofmonth(day).alias("day_of_month"),
        F.month(day).alias("month_actual"),
        dates.month_name(day).alias("month_name"),
        F.quarter(day).alias("quarter"),
        dates.iso_year(day).alias("year"),
        dates.is_weekend(day).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        (day == F.last_day(day)).alias("is_last_day_of_month"),
    )


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the calendar dimension from ``start`` to ``end``, inclusive."""
    return with_calendar_attributes(date_series(spark, start, end))
