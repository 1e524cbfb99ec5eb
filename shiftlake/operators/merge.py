"""Deduplicate row versions and merge batches into tables. Key comparisons are null-safe."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.operators.joins import join_on, large
from shiftlake.operators.sieve import KeyPrefilter
from shiftlake.schemas import LINEAGE


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def version_struct(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = LINEAGE
) -> Column:
    """Pack the non-key columns into a struct that sorts by ``order``, then by the other columns.

    This is a total order, so the selected version never depends on partitioning or arrival order.
    """
    return F.struct(
        *order, *(name for name in df.columns if name not in {*keys, *order})
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = LINEAGE
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire latest row according to ``order``.

    Partial aggregation reduces each key to one row per task before the shuffle, regardless of how
    many duplicates it has.
    """
    latest = df.groupBy(*keys).agg(
        F.max(version_struct(df, keys, order)).alias("_latest")
    )
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def resolve_latest_versions(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each key in ``batch``, return the latest version across ``batch`` and ``target``."""
    matched = join_on(target, batch.select(*keys), keys, "left_semi", nulls_match=True)
    return keep_latest(matched.unionByName(batch), keys)


def find_new_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``target``."""
    return join_on(batch, target.select(*keys), keys, "left_anti", nulls_match=True)


def replace_groups(
    target: DataFrame, group_keys: DataFrame, batch: DataFrame
) -> DataFrame:
    """Drop the ``target`` rows that match ``group_keys``, then append ``batch``."""
    return find_new_rows(group_keys, target, group_keys.columns).unionByName(batch)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``target``, replacing matched rows in full and inserting the rest."""
    return replace_groups(target, batch.select(*keys), batch)


def with_merge_action(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    merged_keys: DataFrame | None = None,
) -> DataFrame:
    """Add a ``merge_action`` column to ``after``: 'inserted', 'replaced' or 'kept'.

    Rows are compared on the columns of ``before``. If given, ``merged_keys`` must contain every key
    the refresh merged; rows that cannot have changed then skip the shuffle.
    """
    if merged_keys is not None:
        prefilter = KeyPrefilter(merged_keys.select(*keys))
        compared = with_merge_action(
            prefilter.near(before), prefilter.near(after), keys
        )
        return compared.unionByName(
            prefilter.far(after).withColumn("merge_action", F.lit("kept"))
        )
    row_struct = F.struct(*before.columns)
    previous_row = F.col("_earlier")
    action = F.when(previous_row.isNull(), "inserted").when(
        previous_row == row_struct, "kept"
    )
    old_values = large(before.select(*keys, row_struct.alias("_earlier")))
    compared = join_on(after, old_values, keys, "left", nulls_match=True)
    return compared.withColumn("merge_action", action.otherwise("replaced")).drop(
        "_earlier"
    )
