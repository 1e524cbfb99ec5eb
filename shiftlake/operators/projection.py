"""Avoid recomputing expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters reuse instead of recomputing.

    Predicate pushdown inlines a projected expression into the filter, so parsing a column and then
    filtering on the result parses it twice. Spark does not inline generator output, and filters
    on the other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
