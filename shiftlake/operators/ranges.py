"""Range partitioning that lets aggregations, windows and partitioned writes share one shuffle."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000
MIN_ROWS_PER_TASK = 20_000

# Temporary column that holds each row's storage partition.
PERIOD = "_period"


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that fits each task's rows in memory and keeps the cores busy."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(row_count / MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, ceil(row_count / ROWS_PER_TASK))


def range_partition(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Range-partition ``rows`` evenly by ``keys``. The input should be cheap to re-read.

    A later grouping that includes these keys needs no shuffle. If the first key is a date or
    ``PERIOD``, neither does writing well-sized files by period. The rows are counted unless
    ``row_count`` provides an estimate.

    Prefer partitioning by period, then employee. An employee's rows are similar and compress well
    when co-located, whereas date ranges scatter them further as the number of employees grows.
    """
    row_count = rows.count() if row_count is None else row_count
    return rows.repartitionByRange(task_count(rows.sparkSession, row_count), *keys)


def range_partition_with_flag(
    rows: DataFrame, keys_df: DataFrame, name: str, row_count: int
) -> DataFrame:
    """Range-partition ``rows`` by the columns of ``keys_df`` and flag rows whose key is in it.

    ``name`` is the flag column. Key comparisons are null-safe. ``row_count`` estimates the
    combined size of both tables.
    """
    combined = rows.unionByName(
        keys_df.withColumn("_is_key", F.lit(True)), allowMissingColumns=True
    )
    has_match = F.count("_is_key").over(Window.partitionBy(*keys_df.columns)) > 0
    flagged = range_partition(combined, keys_df.columns, row_count).withColumn(
        name, has_match
    )
    return flagged.filter(F.col("_is_key").isNull()).drop("_is_key")
