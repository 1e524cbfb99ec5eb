"""Forecast each department's daily hours as level x weekday share x growth.

The level tracks the last few weeks. Weekday shares are more stable and use a longer history.
Growth is pooled across departments because per-department estimates are mostly noise. All three
are weighted sums, so every department is fitted in the same aggregation.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.attendance.measures import sum_fact_measures, work_date
from shiftlake.operators.joins import join_on, large
from shiftlake.runtime import checkpoint
from shiftlake.schemas import TOTAL_HOURS

# Exponential decay factors: the weight of a week relative to the following week.
LEVEL_DECAY = 0.6
SHARE_DECAY = 0.9
# Growth compares two consecutive periods of this many weeks; the weekly factor is clamped.
GROWTH_WEEKS = 4
GROWTH_BOUNDS = (0.98, 1.02)


def forecast_department_hours(
    fact: DataFrame, cutoff: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual hours for ``days`` days from ``cutoff``, fitting only on
    earlier dates."""
    date_col = F.col("work_date")
    daily_hours = checkpoint(
        fact.filter(F.col("department_name").isNotNull())
        .groupBy("department_name", work_date())
        .agg(*sum_fact_measures("hours"))
    )
    history = daily_hours.filter(date_col < cutoff).select(
        "department_name",
        F.weekday(date_col).alias("weekday"),
        F.floor((F.datediff(F.lit(cutoff), date_col) - 1) / 7).alias("weeks_ago"),
        F.col("hours").cast("double").alias("hours"),
    )
    horizon = F.explode(
        F.sequence(F.lit(cutoff), F.lit(cutoff + timedelta(days=days - 1)))
    )
    level_lag_weeks = LEVEL_DECAY / (1 - LEVEL_DECAY) + 0.5
    growth = F.pow(
        F.lit(_estimate_weekly_growth(history)),
        F.datediff(date_col, F.lit(cutoff)) / 7 + level_lag_weeks,
    )
    forecast = F.col("level") * F.get("shares", F.weekday(date_col)) * growth
    forecast_grid = _fit(history).withColumn("work_date", horizon)
    return join_on(
        forecast_grid, large(daily_hours), ["department_name", "work_date"], "left"
    ).select(
        "department_name",
        date_col,
        F.zeroifnull("hours").cast(TOTAL_HOURS).alias("actual_hours"),
        F.round(F.zeroifnull(forecast), 2).alias("forecast_hours"),
    )


def _fit(history: DataFrame) -> DataFrame:
    """Estimate each department's weekly ``level`` and weekday ``shares``. Missing days count as 0,
    but only from the department's first week onward."""

    def weighted_hours(decay: float) -> Column:
        return F.col("hours") * F.pow(F.lit(decay), F.col("weeks_ago"))

    total_weight = (1 - F.pow(F.lit(LEVEL_DECAY), F.max("weeks_ago") + 1)) / (
        1 - LEVEL_DECAY
    )
    shares = (
        F.try_divide(
            F.sum(F.when(F.col("weekday") == weekday, weighted_hours(SHARE_DECAY))),
            F.sum(weighted_hours(SHARE_DECAY)),
        )
        for weekday in range(7)
    )
    return history.groupBy("department_name").agg(
        (F.sum(weighted_hours(LEVEL_DECAY)) / total_weight).alias("level"),
        F.array(*shares).alias("shares"),
    )


def _estimate_weekly_growth(history: DataFrame) -> float:
    period = F.floor(F.col("weeks_ago") / GROWTH_WEEKS)
    totals = (F.sum(F.when(period == index, F.col("hours"))) for index in (0, 1))
    recent_hours, previous_hours = history.agg(*totals).first()
    if not (recent_hours and previous_hours):
        return 1.0
    low, high = GROWTH_BOUNDS
    return min(max((recent_hours / previous_hours) ** (1 / GROWTH_WEEKS), low), high)
