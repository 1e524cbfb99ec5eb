"""SCD Type 2 employee history, built from the exports because the dimension keeps only current values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.punches import total_hours
from shiftlake.operators.asof import as_of_join
from shiftlake.operators.joins import join_on
from shiftlake.operators.merge import keep_latest
from shiftlake.operators.running import (
    split_into_counted_chunks,
    running_count,
    running_max,
    running_min,
)
from shiftlake.runtime import checkpoint
from shiftlake.schemas import EMPLOYEE_ID, INT, TIMESTAMP_NTZ

TRACKED_COLUMNS = (
    "job_title",
    "department_id",
    "manager_employee_id",
    "scheduled_weekly_hour",
    "active_status",
)


def get_employee_snapshots(parsed_df: DataFrame) -> DataFrame:
    """Return the tracked columns per employee and load, with the load time as ``valid_from``."""
    with_id_df = parsed_df.filter(F.col(EMPLOYEE_ID).isNotNull())
    deduplicated_df = keep_latest(
        with_id_df, [EMPLOYEE_ID, "loaded_at"], order=["source_file"]
    )
    return deduplicated_df.select(
        EMPLOYEE_ID, F.col("loaded_at").alias("valid_from"), *TRACKED_COLUMNS
    )


def build_employee_history(snapshots_df: DataFrame) -> DataFrame:
    """Build a version for each snapshot that changes a tracked column, valid until the next version."""
    tracked_values = F.struct(*TRACKED_COLUMNS)
    valid_from = F.col("valid_from")
    is_change = ~F.col("previous.values").eqNullSafe(tracked_values)
    return (
        split_into_counted_chunks(snapshots_df, [EMPLOYEE_ID], ["valid_from"])
        .scan(
            previous=running_max(
                F.struct(valid_from, tracked_values.alias("values")), inclusive=False
            )
        )
        .transform(lambda df: checkpoint(df.filter(is_change).drop("previous")))
        .scan(version_no=running_count())
        .reversed()
        .scan(valid_to=running_min(valid_from, inclusive=False))
        .result()
        .select(
            EMPLOYEE_ID,
            F.col("version_no").cast(INT),
            valid_from,
            "valid_to",
            *TRACKED_COLUMNS
        )
    )


def hours_by_job_at_the_time(
    punches_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Aggregate monthly hours by job title as of punch-in.

    Punches before an employee's first version use that version's title. ``versions_df`` may be the
    employee history or the snapshots. ``retitled_punches`` counts punches whose title at the time
    differs from the employee's latest title.
    """
    titles_df = checkpoint(versions_df.select(EMPLOYEE_ID, "valid_from", "job_title"))
    first_last_df = titles_df.groupBy(EMPLOYEE_ID).agg(
        F.min_by("job_title", "valid_from").alias("job_title"),
        F.max_by("job_title", "valid_from").alias("last_title"),
    )
    fallback_df = first_last_df.withColumn(
        "valid_from", F.lit(None).cast(TIMESTAMP_NTZ)
    ).drop("last_title")
    timeline_df = titles_df.unionByName(fallback_df)
    hours_df = punches_df.select(
        EMPLOYEE_ID,
        "punch_in_datetime",
        F.trunc("punch_apply_date", "month").alias("work_month"),
        "hours_worked",
    )
    employee_totals_df = (
        as_of_join(
            hours_df, timeline_df, [EMPLOYEE_ID], "punch_in_datetime", "valid_from"
        )
        .groupBy("work_month", "job_title", EMPLOYEE_ID)
        .agg(F.count("*").alias("punches"), total_hours("hours_worked").alias("hours"))
    )
    is_latest_title = F.col("job_title").eqNullSafe(F.col("last_title"))
    return (
        join_on(employee_totals_df, first_last_df.drop("job_title"), [EMPLOYEE_ID])
        .groupBy("work_month", "job_title")
        .agg(
            F.count("*").alias("employees"),
            F.sum("punches").alias("punches"),
            total_hours("hours").alias("hours"),
            F.sum(F.when(is_latest_title, 0).otherwise(F.col("punches"))).alias(
                "retitled_punches"
            ),
        )
    )
