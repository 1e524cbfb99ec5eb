"""Equi-joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.runtime import checkpoint

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_IDS = 1_000_000
ROWS_PER_SALT = 500


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join on ``keys``, preserving the left column order.

    Adaptive query execution (AQE) splits a skewed join partition only if each side has its own
    shuffle and nothing downstream relies on the join's partitioning. A plain join adjacent to an
    aggregation on the same key meets neither condition. Null-safe equality partitions the join by
    derived expressions, so it meets both, and a downstream aggregation still pre-aggregates. (Two
    consecutive joins on the same keys would again share a partitioning; combine their lookups
    first.)
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    if not nulls_match:
        right = right.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def large(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for joins where both sides grow with the data.

    Spark estimates sizes from compressed files. After parsing or exploding, the estimate can be
    far too low, causing Spark to broadcast millions of rows.
    """
    return side.hint("merge")


def measured(side: DataFrame) -> DataFrame:
    """Checkpoint and count a lookup table, then hint broadcast if small or sort-merge otherwise."""
    side = checkpoint(side)
    return F.broadcast(side) if side.count() <= MAX_BROADCAST_ROWS else large(side)


def with_resolved_id(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join to a two-column ``lookup`` that maps each unique id to its canonical id.

    Most ids map to themselves, so if the lookup is too large to broadcast, only the exceptions
    that occur in ``rows`` are broadcast. ``rows`` is shuffled only if there are also too many
    exceptions, or if broadcast joins are disabled for the session.
    """
    key, resolved_key = lookup.columns
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return join_on(rows, lookup, [key], "left")
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return join_on(rows, F.broadcast(lookup), [key], "left")
    referenced_ids = join_on(rows.select(key).distinct(), lookup, [key], "left")
    mismatched_ids = referenced_ids.filter(~F.col(resolved_key).eqNullSafe(F.col(key)))
    exceptions = checkpoint(mismatched_ids.withColumn("_differs", F.lit(True)))
    apply_hint = F.broadcast if exceptions.count() <= MAX_BROADCAST_IDS else large
    joined = join_on(rows, apply_hint(exceptions), [key], "left")
    resolved_id = F.when(F.col("_differs"), F.col(resolved_key)).otherwise(F.col(key))
    return joined.withColumn(resolved_key, resolved_id).drop("_differs")


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], above: int
) -> DataFrame | None:
    """Return keys with more than ``above`` rows, or None if there are none.

    The ``crowd`` column holds each key's row count.
    """
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("crowd"))
    skewed_keys = measured(key_counts.filter(F.col("crowd") > above))
    return None if skewed_keys.isEmpty() else skewed_keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame | None,
    salt_by: Column,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a many-to-many inner join, salting the skewed keys of ``right`` across several tasks.

    AQE detects skew from a partition's input size, so it misses keys with a large output fan-out.
    The right rows of each skewed key are hashed on ``salt_by`` into buckets of about
    ``rows_per_salt`` rows, and its left rows are replicated to every bucket. Each matching pair
    appears exactly once.
    """
    if skewed_keys is None:
        return join_on(left, large(right), keys)
    bucket_count = F.coalesce(F.ceil(F.col("crowd") / rows_per_salt), F.lit(1))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            join_on(rows, skewed_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("crowd")
        )

    replicated_left = with_salt(left, F.explode(F.sequence(F.lit(0), bucket_count - 1)))
    salted_right = with_salt(right, F.pmod(F.xxhash64(salt_by), bucket_count))
    return join_on(replicated_left, large(salted_right), [*keys, "_salt"]).drop("_salt")
