"""Live monitors of the raw punch stream. Unlike silver, they require no known employee or punch-out.

Their state tables are append-only and are read only for the partitions that a batch affects.
Duplicate state rows do not change the results, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftlake.functions.clock import start_of_hour
from shiftlake.functions.punches import is_late_arrival
from shiftlake.models.timesheets import parse_timesheets
from shiftlake.operators.joins import join_on
from shiftlake.operators.merge import find_new_rows
from shiftlake.operators.ranges import range_partition
from shiftlake.operators.sieve import KeyPrefilter
from shiftlake.runtime import run_concurrently, scratch_tables
from shiftlake.schemas import EMPLOYEE_ID, PUNCH_KEY
from shiftlake.sources.tables import (
    CLOSED_PUNCHES,
    HOURLY_ARRIVALS,
    OPEN_PUNCHES,
    SEEN_ARRIVALS,
)
from shiftlake.sources.warehouse import BATCH, Warehouse
from shiftlake.streaming.runner import start_stream

_HOURLY_KEY = ["hour_start", "department_name"]
_ARRIVAL_KEY = [*_HOURLY_KEY, EMPLOYEE_ID, "punch_in_datetime"]


def stream_hourly_arrivals(
    punches: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain arrival and late-arrival counts per department and hour in the hourly_arrivals table."""
    return start_stream(punches, warehouse, HOURLY_ARRIVALS.name, merge_arrivals, every)


def merge_arrivals(warehouse: Warehouse, batch: DataFrame, _: int) -> None:
    """Append the batch's arrivals to the state table and recompute counts for the affected hours.

    Duplicate arrivals count once, and an arrival is late if any of its rows is flagged as late.
    """
    parsed_df = (
        parse_timesheets(batch, warehouse.policy)
        .dropna(subset=[EMPLOYEE_ID, "punch_in_datetime"])
        .withColumn("hour_start", start_of_hour(F.col("punch_in_datetime")))
        .withColumn("is_late", is_late_arrival(warehouse.policy.grace))
    )
    with scratch_tables(warehouse.spark, compact=True) as materialize:
        arrivals_df = materialize(parsed_df.select(*_ARRIVAL_KEY, "is_late"))
        _, hourly_keys_df, state_periods, output_periods = run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                SEEN_ARRIVALS, _deduplicate_arrivals(arrivals_df), is_ranged=True
            ),
            lambda: materialize(arrivals_df.select(*_HOURLY_KEY).distinct()),
            lambda: warehouse.periods_of(SEEN_ARRIVALS, arrivals_df),
            lambda: warehouse.periods_of(HOURLY_ARRIVALS, arrivals_df),
        )
        state_df = KeyPrefilter(hourly_keys_df).near(
            warehouse.read_periods(SEEN_ARRIVALS, state_periods)
        )
        counts_df = (
            _deduplicate_arrivals(state_df)
            .groupBy(*_HOURLY_KEY)
            .agg(
                F.count("*").alias("arrivals"),
                F.count_if("is_late").alias("late_arrivals"),
            )
        )
        updates_df = join_on(
            counts_df, hourly_keys_df, _HOURLY_KEY, "left_semi", nulls_match=True
        )
        warehouse.replace_groups(
            HOURLY_ARRIVALS, output_periods, hourly_keys_df, updates_df
        )


def stream_open_punches(
    punches: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track punches that have no parseable punch-out yet in the open_punches table."""
    return start_stream(
        punches, warehouse, OPEN_PUNCHES.name, merge_open_punches, every
    )


def merge_open_punches(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Upsert the batch's open punches and remove those closed in this or any earlier batch."""
    parsed_df = parse_timesheets(batch, warehouse.policy).dropna(subset=list(PUNCH_KEY))
    with scratch_tables(warehouse.spark, compact=True) as materialize:
        stats_df = materialize(
            parsed_df.groupBy(*PUNCH_KEY).agg(
                F.count("*").alias("times_sent"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
                (F.count("punch_out_datetime") > 0).alias("is_closed"),
            )
        )
        closed_df = stats_df.filter("is_closed")
        open_df = stats_df.filter("NOT is_closed").drop("is_closed")
        _, periods = run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(CLOSED_PUNCHES, closed_df),
            lambda: warehouse.periods_of(CLOSED_PUNCHES, open_df),
        )
        stored_df = warehouse.read(OPEN_PUNCHES, with_batch=True)
        already_closed_df = join_on(
            warehouse.read_periods(CLOSED_PUNCHES, periods),
            open_df,
            PUNCH_KEY,
            "left_semi",
        )
        # Each row records the last batch merged into it, so a replayed batch is not counted twice.
        already_counted_df = stored_df.filter(F.col(BATCH) >= batch_id).select(
            *PUNCH_KEY
        )
        updates_df = find_new_rows(
            already_closed_df.union(already_counted_df), open_df, PUNCH_KEY
        )
        still_open_df = (
            find_new_rows(closed_df, stored_df, PUNCH_KEY)
            .unionByName(updates_df.withColumn(BATCH, F.lit(batch_id)))
            .groupBy(*PUNCH_KEY)
            .agg(
                F.sum("times_sent").alias("times_sent"),
                F.min("first_loaded_at").alias("first_loaded_at"),
                F.max("last_loaded_at").alias("last_loaded_at"),
                F.max(BATCH).alias(BATCH),
            )
        )
        warehouse.overwrite(OPEN_PUNCHES, still_open_df)


def _deduplicate_arrivals(df: DataFrame) -> DataFrame:
    return (
        range_partition(df, _ARRIVAL_KEY)
        .groupBy(*_ARRIVAL_KEY)
        .agg(F.bool_or("is_late").alias("is_late"))
    )
