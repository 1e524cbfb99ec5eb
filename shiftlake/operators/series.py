"""Gap filling for sparse time series, without a cross join against the calendar."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.schemas import DATE


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    unit: str = "DAY",
    through: date | None = None,
) -> DataFrame:
    """Add zero-filled rows for the days or months missing from each key's series.

    ``df`` has one row per key and ``period_col``, so the calendar bounds the size of each window
    partition. All other columns are measures. A series runs from its first period to its last, or
    to ``through`` if given. Periods after ``through`` are dropped.
    """
    step = F.expr(f"INTERVAL 1 {unit}")
    start = F.col(period_col)
    if through:
        df = df.filter(start <= through)
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    end = F.coalesce(
        (next_period - step).cast(DATE), F.lit(through) if through else start
    )
    exploded = df.withColumn("_until", end).withColumn(
        "_period", F.explode(F.sequence(start, F.col("_until"), step))
    )
    measures = [
        F.when(F.col("_period") == start, F.col(field.name))
        .otherwise(F.lit(0).cast(field.dataType))
        .alias(field.name)
        for field in df.schema
        if field.name not in {*keys, period_col}
    ]
    return exploded.select(*keys, F.col("_period").alias(period_col), *measures)
