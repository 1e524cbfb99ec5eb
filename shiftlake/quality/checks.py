"""Generic data quality checks. A ``Rule`` configures a check, and ``failing`` returns its failures.

Nulls pass every check except the not-null check.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.operators.joins import join_on
from shiftlake.operators.ranges import range_partition


class Tables(Protocol):
    """A lookup of tables by name, such as a dict or the layers of a warehouse."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def check_unique_combination(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the duplicate key combinations with their ``row_count`` and any extra
    ``aggregates``. Nulls compare as equal.

    Nearly all keys are unique, so map-side aggregation would hold a whole split in memory without
    reducing the shuffle. Rows are repartitioned first, with a partition count based on the row
    count. Range partitioning keeps similar keys together, so the shuffle compresses well at any
    partition count.
    """
    partitioned = range_partition(df, keys)
    key_counts = partitioned.groupBy(*keys).agg(
        F.count("*").alias("row_count"), *aggregates
    )
    return key_counts.filter(F.col("row_count") > 1)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicate ``value`` with its ``row_count``."""
    return _value_counts(df, column).filter(F.col("row_count") > 1)


def check_accepted_values(df: DataFrame, column: str, allowed: Sequence) -> DataFrame:
    """Return each ``value`` not in ``allowed`` with its ``row_count``."""
    return _value_counts(df.filter(~F.col(column).isin(*allowed)), column)


def check_relationship(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each foreign key ``value`` missing from the parent table, with its ``row_count``.

    Rows are aggregated first, so the join processes each value only once.
    """
    parent_keys = parent_df.select(F.col(parent_key).alias("value"))
    return join_on(_value_counts(df, column), parent_keys, ["value"], "left_anti")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
    return values.groupBy("value").agg(F.count("*").alias("row_count"))


@dataclass(frozen=True)
class Severity:
    """Failure count thresholds for warnings and errors. ``error_above=None`` disables errors."""

    warn_above: int = 0
    error_above: int | None = 0


STRICT = Severity()
WARN_ONLY = Severity(error_above=None)


@dataclass(frozen=True)
class Rule:
    table: str
    check: str
    subject: str
    severity: Severity


@dataclass(frozen=True)
class RowRule(Rule):
    """A row-level SQL condition. A suite evaluates all of a table's row rules in one scan."""

    condition: str

    @property
    def violation(self) -> str:
        return f"NOT ({self.condition})"

    def failing(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.violation)


@dataclass(frozen=True)
class ValueRule(Rule):
    """A rule that needs an aggregation or join. Failures are counted per distinct value, or per
    row if ``counts_rows`` is set."""

    failing: Callable[[Tables], DataFrame]
    counts_rows: bool = False


def not_null(table: str, column: str, severity: Severity = STRICT) -> RowRule:
    return RowRule(table, "not_null", column, severity, f"`{column}` IS NOT NULL")


def accepted_range(
    table: str,
    column: str,
    min_value: float,
    max_value: float,
    severity: Severity = STRICT,
) -> RowRule:
    condition = f"`{column}` BETWEEN {min_value} AND {max_value}"
    return RowRule(table, "accepted_range", column, severity, condition)


def column_expression(
    table: str, column: str, predicate: str, severity: Severity = STRICT
) -> RowRule:
    """Build a rule from the column name followed by a SQL ``predicate``, such as ``>= 0``."""
    return RowRule(
        table, "column_expression", column, severity, f"`{column}` {predicate}"
    )


def row_expression(
    table: str, label: str, condition: str, severity: Severity = STRICT
) -> RowRule:
    return RowRule(table, "row_expression", label, severity, condition)


def unique(table: str, column: str, severity: Severity = STRICT) -> ValueRule:
    def find_failures(tables: Tables) -> DataFrame:
        return check_unique(tables[table], column)

    return ValueRule(table, "unique", column, severity, find_failures)


def unique_combination(
    table: str, label: str, keys: Sequence[str], severity: Severity = STRICT
) -> ValueRule:
    def find_failures(tables: Tables) -> DataFrame:
        return check_unique_combination(tables[table], keys)

    return ValueRule(table, "unique_combination", label, severity, find_failures)


def accepted_values(
    table: str, column: str, allowed: Sequence, severity: Severity = STRICT
) -> ValueRule:
    def find_failures(tables: Tables) -> DataFrame:
        return check_accepted_values(tables[table], column, allowed)

    return ValueRule(table, "accepted_values", column, severity, find_failures)


def relationship(
    table: str,
    column: str,
    parent_table: str,
    parent_key: str,
    severity: Severity = STRICT,
) -> ValueRule:
    def find_failures(tables: Tables) -> DataFrame:
        return check_relationship(
            tables[table], column, tables[parent_table], parent_key
        )

    return ValueRule(
        table, "relationship", column, severity, find_failures, counts_rows=True
    )
