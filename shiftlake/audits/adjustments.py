"""Retroactive payroll adjustments for closed months."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.functions.punches import total_hours
from shiftlake.operators.merge import keep_latest
from shiftlake.schemas import DATE, EMPLOYEE_ID, PUNCH_KEY, TOTAL_HOURS

_GROUP_KEYS = [EMPLOYEE_ID, "work_month", "department_name"]


def closed_month_adjustments(versions: DataFrame) -> DataFrame:
    """Return changes to totals per employee, work month and department in each later load month.

    Uses deltas instead of rebuilding historical snapshots. A punch's latest version in each load
    month adds an entry and reverses the version it supersedes. Running sums of the entries give the
    totals before and after. Both windows have monthly grain, so the date range bounds their size.
    """
    load_month = F.trunc(F.col("loaded_at").cast(DATE), "month")
    latest = keep_latest(
        versions.withColumn("load_month", load_month), [*PUNCH_KEY[::-1], "load_month"]
    )

    def build_entry(sign: int) -> Column:
        return F.struct("department_name", F.lit(sign), sign * F.col("hours_worked"))

    reversal = F.lag(build_entry(-1)).over(
        Window.partitionBy(*PUNCH_KEY).orderBy("load_month")
    )
    deltas = (
        latest.withColumn(
            "bookings", F.array_compact(F.array(build_entry(1), reversal))
        )
        .select(
            EMPLOYEE_ID,
            F.trunc("punch_apply_date", "month").alias("work_month"),
            "load_month",
            F.inline("bookings").alias("department_name", "punches", "hours"),
        )
        .groupBy(*_GROUP_KEYS, "load_month")
        .agg(F.sum("punches").alias("punches"), total_hours("hours").alias("hours"))
        .filter((F.col("punches") != 0) | (F.col("hours") != 0))
    )
    window = Window.partitionBy(*_GROUP_KEYS).orderBy("load_month")
    running_punches = F.sum("punches").over(window)
    running_hours = F.sum("hours").over(window)
    return deltas.select(
        *_GROUP_KEYS,
        "load_month",
        (running_punches - F.col("punches")).alias("punches_before"),
        running_punches.alias("punches_after"),
        (running_hours - F.col("hours")).cast(TOTAL_HOURS).alias("hours_before"),
        running_hours.cast(TOTAL_HOURS).alias("hours_after"),
        F.col("hours").alias("hours_change"),
    ).filter(F.col("load_month") > F.col("work_month"))
