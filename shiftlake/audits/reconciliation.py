"""Reconcile files and row counts across layers, and measure load lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.functions.punches import total_hours
from shiftlake.models.attendance import (
    NO_EMPLOYEE,
    OUTSIDE_CALENDAR,
    with_exclusion_reason,
)
from shiftlake.operators.joins import join_on
from shiftlake.operators.merge import union_all
from shiftlake.schemas import DATE, EMPLOYEE_ID
from shiftlake.sources.drop_folder import FEEDS


def reconcile_file_ledger(
    ledger: DataFrame, employees: DataFrame, timesheets: DataFrame
) -> DataFrame:
    """Compare recorded and stored row counts for each file in the ledger or bronze.

    ``status`` is 'not_in_ledger', 'ok', 'no_rows' or 'count_differs'.
    """
    bronze_counts = union_all(
        df.groupBy(F.col("source_file").alias("file_name"))
        .count()
        .withColumn("table_name", F.lit(feed.name))
        for feed, df in zip(FEEDS, (employees, timesheets))
    )
    stored_rows = F.zeroifnull("count")
    status = (
        F.when(F.col("_in_ledger").isNull(), "not_in_ledger")
        .when(F.col("record_count") == stored_rows, "ok")
        .when(stored_rows == 0, "no_rows")
        .otherwise("count_differs")
    )
    return (
        ledger.withColumn("_in_ledger", F.lit(True))
        .join(bronze_counts, ["table_name", "file_name"], "full")
        .select(
            "table_name",
            "file_name",
            F.col("record_count").alias("recorded_rows"),
            stored_rows.alias("stored_rows"),
            status.alias("status"),
        )
    )


def loaded_file_totals(ledger: DataFrame, *bronze_tables: DataFrame) -> DataFrame:
    """Return each ledger entry with its row count and distinct employee count in bronze."""
    bronze_counts = (
        union_all(df.select("source_file", EMPLOYEE_ID) for df in bronze_tables)
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct(EMPLOYEE_ID).alias("employees"),
        )
    )
    entries = ledger.select("file_name", "table_name", "record_count")
    return join_on(entries, bronze_counts, ["file_name"], "left").fillna(
        0, ["stored_rows", "employees"]
    )


def reconcile_punch_layers(
    bronze: DataFrame,
    rejects: DataFrame,
    silver: DataFrame,
    employees: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Count each file's raw punches by outcome. Punches that are neither rejected nor in silver
    were superseded by another version."""
    silver_outcomes = (NO_EMPLOYEE, OUTSIDE_CALENDAR, "in_fact")
    labeled_punches = union_all(
        [
            bronze.select("source_file", F.lit("bronze_rows").alias("fate")),
            rejects.select("source_file", F.lit("rejected").alias("fate")),
            with_exclusion_reason(silver, employees, calendar).select(
                "source_file",
                F.coalesce("reason", F.lit("in_fact")).alias("fate"),
                "hours_worked",
            ),
        ]
    )
    outcome = F.col("fate")
    return labeled_punches.groupBy("source_file").agg(
        *(
            F.count_if(outcome == name).alias(name)
            for name in ("bronze_rows", "rejected")
        ),
        F.sum(F.when(outcome == "bronze_rows", 1).otherwise(-1)).alias("superseded"),
        *(F.count_if(outcome == name).alias(name) for name in silver_outcomes),
        total_hours(F.when(outcome == "in_fact", F.col("hours_worked"))).alias(
            "fact_hours"
        ),
    )


def punch_load_lag(punches: DataFrame) -> DataFrame:
    """Summarise the lag in days between work date and load date for each load month.

    Percentiles are exact and computed from a histogram whose size is bounded by the date range.
    """
    load_date = F.col("loaded_at").cast(DATE)
    lag = F.col("lag")
    count = F.col("count")
    histogram = punches.groupBy(
        F.trunc(load_date, "month").alias("load_month"),
        F.datediff(load_date, "punch_apply_date").alias("lag"),
        F.trunc("punch_apply_date", "month").alias("work_month"),
    ).count()
    month_window = Window.partitionBy("load_month")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum(count).over(month_window.orderBy(lag)),
            "in_all": F.sum(count).over(month_window),
        }
    )

    def percentile(percent: int):
        return F.min(F.when(100 * F.col("so_far") >= percent * F.col("in_all"), lag))

    return cumulative.groupBy("load_month").agg(
        F.sum(count).alias("punches"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        F.max(lag).alias("max_lag"),
        F.sum(F.when(lag > 30, count).otherwise(0)).alias("over_30_days"),
        F.count_distinct("work_month").alias("work_months"),
    )
