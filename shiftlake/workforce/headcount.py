"""Headcount and turnover over time.

Each employee yields a hire event and, if terminated, a termination event. Events are aggregated per
period and a running sum gives the headcount, which avoids joining employees to the calendar.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.operators.series import fill_gaps
from shiftlake.schemas import BIGINT

_ORGANIZATION = "organization_name"


def active_headcount_daily(employees: DataFrame, start: date, end: date) -> DataFrame:
    """Return active headcount and total scheduled weekly hours per organization and day.

    An employee is active from their latest hire date (inclusive) to their termination date (exclusive).
    """
    delta = F.col("step")
    changes_df = (
        _build_headcount_events(employees, start)
        .groupBy(_ORGANIZATION, F.col("day").alias("calendar_date"))
        .agg(
            F.sum(delta).alias("headcount"),
            F.sum(delta * F.zeroifnull("scheduled_weekly_hour")).alias(
                "scheduled_hours"
            ),
        )
    )
    running_window = Window.partitionBy(_ORGANIZATION).orderBy("calendar_date")
    return fill_gaps(
        changes_df, [_ORGANIZATION], "calendar_date", through=end
    ).withColumns(
        {
            name: F.sum(name).over(running_window)
            for name in ("headcount", "scheduled_hours")
        }
    )


def turnover_monthly(
    employees: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return opening and closing headcount, hires, leavers and turnover per organization and month.

    The turnover rate is leavers divided by the mean of opening and closing headcount.
    ``first_month`` and ``last_month`` may be any day of their month.
    """
    first_month = first_month.replace(day=1)
    last_month = last_month.replace(day=1)
    is_hire = F.col("step") == 1
    is_termination = F.col("step") == -1
    metrics = {
        "hires": is_hire,
        "rehires": is_hire & F.col("is_rehired"),
        "leavers": is_termination,
        "early_leavers": is_termination & F.col("is_early_attrition"),
    }
    changes_df = (
        _build_headcount_events(employees, first_month - timedelta(days=1))
        .groupBy(_ORGANIZATION, F.trunc("day", "month").alias("month_start"))
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in metrics.items())
        )
    )
    net_change = F.col("hires") - F.col("leavers")
    closing = F.col("closing")
    running_window = Window.partitionBy(_ORGANIZATION).orderBy("month_start")
    return (
        fill_gaps(changes_df, [_ORGANIZATION], "month_start", "MONTH", last_month)
        .withColumn("closing", F.sum(net_change).over(running_window))
        .filter(F.col("month_start") >= first_month)
        .select(
            _ORGANIZATION,
            "month_start",
            (closing - net_change).alias("opening"),
            *metrics,
            closing
        )
        .withColumn(
            "turnover_rate", F.try_divide("leavers", (F.col("opening") + closing) / 2)
        )
    )


def _build_headcount_events(employees: DataFrame, start: date) -> DataFrame:
    """Return events with a ``step`` of +1 on the ``day`` of hire and -1 on termination.

    Earlier dates are clamped to ``start``. A step of 0 at ``start`` makes every organization's
    series begin on that date.
    """

    def event(day: Column, delta: int) -> Column:
        return F.struct(day.alias("day"), F.lit(delta).cast(BIGINT).alias("step"))

    hire_date = F.col("recent_hire_date")
    term_date = F.col("term_date")
    return (
        employees.filter(F.coalesce(term_date, hire_date) >= hire_date)
        .select(
            "*",
            F.inline(
                F.array(
                    event(F.lit(start), 0), event(hire_date, 1), event(term_date, -1)
                )
            ),
        )
        .filter(F.col("day").isNotNull())
        .withColumn("day", F.greatest("day", F.lit(start)))
    )
