"""Reports on time clock entries: pay codes, comments and punch-in punctuality."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.clock import seconds_between
from shiftlake.functions.punches import is_early_departure, is_late_arrival, total_hours
from shiftlake.schemas import EMPLOYEE_ID
from shiftlake.settings import GRACE

ARRIVAL_PERCENTILES = (50, 90, 99)
# The relative rank error within a department is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def pay_code_hours(punches: DataFrame) -> DataFrame:
    """Aggregate punches, distinct employees and hours by month and pay code.

    A punch counts in full under each of its codes, or under a null code if it has none.
    """
    return (
        punches.withColumn(
            "code", F.explode_outer(_normalize_distinct_items("pay_code", F.upper))
        )
        .groupBy(F.trunc("punch_apply_date", "month").alias("work_month"), "code")
        .agg(
            F.count("*").alias("punches"),
            F.count_distinct(EMPLOYEE_ID).alias("employees"),
            total_hours("hours_worked").alias("hours"),
        )
    )


def punch_comment_reasons(punches: DataFrame, grace: timedelta = GRACE) -> DataFrame:
    """Count punches, employees and off-schedule punches by direction ('in' or 'out') and reason."""

    def build_side(direction: str, is_off_schedule: Column) -> Column:
        return F.struct(
            F.lit(direction).alias("side"),
            _normalize_distinct_items(f"punch_{direction}_comment", F.lower).alias(
                "reasons"
            ),
            is_off_schedule.alias("is_off_schedule"),
        )

    sides = F.array(
        build_side("in", is_late_arrival(grace)),
        build_side("out", is_early_departure(grace)),
    )
    return (
        punches.select(EMPLOYEE_ID, F.inline(sides))
        .withColumn("reason", F.explode("reasons"))
        .groupBy("side", "reason")
        .agg(
            F.count("*").alias("punches"),
            F.count_distinct(EMPLOYEE_ID).alias("employees"),
            F.count_if("is_off_schedule").alias("off_schedule"),
        )
    )


def approx_arrival_quantiles(punches: DataFrame, grace: timedelta = GRACE) -> DataFrame:
    """Estimate percentiles of the seconds from scheduled start to punch-in, per department."""
    offset = seconds_between(
        F.col("scheduled_start_datetime"), F.col("punch_in_datetime")
    )
    probabilities = [percentile / 100 for percentile in ARRIVAL_PERCENTILES]
    quantiles = F.percentile_approx(offset, probabilities, PERCENTILE_ACCURACY)
    return (
        punches.filter(F.col("scheduled_start_datetime").isNotNull())
        .groupBy("department_name")
        .agg(
            F.count("*").alias("punches"),
            F.count_if(is_late_arrival(grace)).alias("late_punches"),
            *(
                quantiles[i].alias(f"p{p}_seconds")
                for i, p in enumerate(ARRIVAL_PERCENTILES)
            ),
        )
    )


def _normalize_distinct_items(
    array_col: str, normalize_case: Callable[[Column], Column]
) -> Column:
    normalized = F.transform(array_col, lambda item: normalize_case(F.trim(item)))
    return F.array_remove(F.array_distinct(normalized), "")
