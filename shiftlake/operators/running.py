"""Per-key running aggregates that never need all rows of a key in one task.

A window partitioned by employee would send a skewed key, such as a shared badge with a third of
all punches, to a single task. Instead, the rows are range-partitioned into evenly sized chunks, so
a skewed key spans many chunks. Each chunk is scanned independently, then combined with its carry:
the aggregate of the key's preceding chunks. This is a standard two-level prefix scan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.operators.joins import MAX_BROADCAST_ROWS, join_on, measured
from shiftlake.runtime import checkpoint, partition_count

CHUNK = "_chunk"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over a key's preceding rows and, optionally, the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool


def running_sum(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return a cumulative sum, which is 0 when there are no non-null values."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), inclusive
    )


def running_count() -> RunningAggregate:
    """Return a 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return a running maximum that ignores nulls.

    For a struct whose leading fields are the sort columns, this is the latest value.
    """
    return RunningAggregate(value, F.max, F.greatest, inclusive)


def running_min(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least, inclusive)


@dataclass(frozen=True)
class Ordered:
    """Rows split into numbered chunks that follow ``order`` within each key.

    ``chunks`` is the chunk count, if known.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str | Column]
    chunks: int | None = None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Ordered":
        """Apply ``func`` to filter rows or add columns between scans, preserving the chunks."""
        return replace(self, rows=func(self.rows))

    def stored(self) -> "Ordered":
        """Checkpoint the rows unless there is only one chunk. Multi-chunk scans read them twice."""
        return self if self.chunks == 1 else self.transform(checkpoint)

    def reversed(self) -> "Ordered":
        """Reverse the scan order over the same chunks. ``order`` must contain only column names."""
        reversed_rows = self.rows.withColumn(CHUNK, -F.col(CHUNK))
        return replace(
            self, rows=reversed_rows, order=[F.desc(name) for name in self.order]
        )

    def scan(self, **aggregates: RunningAggregate) -> "Ordered":
        """Add a column for each running aggregate."""
        chunk_window = Window.partitionBy(*self.keys, CHUNK).orderBy(*self.order)
        chunk_aggregates = {
            name: agg.aggregate(agg.value).over(
                chunk_window.rowsBetween(
                    Window.unboundedPreceding, 0 if agg.inclusive else -1
                )
            )
            for name, agg in aggregates.items()
        }
        scanned, carry_columns = self.rows.withColumns(chunk_aggregates), dict.fromkeys(
            aggregates, F.lit(None)
        )
        if self.chunks is None or self.chunks > 1:
            # Only a chunk's first key can start in an earlier chunk: at most one carry per chunk.
            can_broadcast = (
                self.chunks is not None and self.chunks <= MAX_BROADCAST_ROWS
            )
            carries = (F.broadcast if can_broadcast else measured)(
                self._carries(aggregates)
            )
            scanned = join_on(
                scanned, carries, [*self.keys, CHUNK], "left", nulls_match=True
            )
            carry_columns = {name: F.col(f"_carry.{name}") for name in aggregates}
        combined = {
            name: agg.combine(carry_columns[name], F.col(name))
            for name, agg in aggregates.items()
        }
        return replace(self, rows=scanned.withColumns(combined).drop("_carry"))

    def result(self) -> DataFrame:
        return self.rows.drop(CHUNK)

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each chunk that continues a key, aggregate that key's preceding chunks."""
        chunk_totals = self.rows.groupBy(*self.keys, CHUNK).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        key_window = Window.partitionBy(*self.keys).orderBy(CHUNK)
        preceding_chunks = key_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_columns = [
            agg.aggregate(F.col(name)).over(preceding_chunks).alias(name)
            for name, agg in aggregates.items()
        ]
        has_previous_chunk = F.row_number().over(key_window) > 1
        return chunk_totals.select(
            *self.keys,
            CHUNK,
            F.when(has_previous_chunk, F.struct(*carry_columns)).alias("_carry"),
        ).filter(F.col("_carry").isNotNull())


def split_into_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> Ordered:
    """Range-partition ``df`` by ``keys`` and ``order`` into evenly sized chunks.

    Chunk boundaries are sampled, so the result is checkpointed to ensure that every downstream use
    and every retried task sees the same chunks.
    """
    chunked = df.repartitionByRange(*keys, *order).withColumn(
        CHUNK, F.spark_partition_id()
    )
    return Ordered(checkpoint(chunked), keys, order)


def split_into_counted_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> Ordered:
    """Run ``split_into_chunks`` and record the chunk count, so scans can skip counting carries."""
    ordered = split_into_chunks(df, keys, order)
    return replace(ordered, chunks=partition_count(ordered.rows))
