"""Single-pass profiling of string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.sketches import distinct_sketch
from shiftlake.functions.text import NULL_MARKER


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact row, null, blank and null marker counts, maximum length and
    approximate distinct count. An empty table still yields one row per column."""

    def profile_column(name: str):
        column = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            F.count_if(column == "").alias("blank_count"),
            F.count_if(column == NULL_MARKER).alias("marker_count"),
            F.max(F.length(column)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("distinct_values"),
        )

    return df.agg(F.array(*map(profile_column, columns)).alias("profiles")).select(
        F.inline("profiles")
    )
