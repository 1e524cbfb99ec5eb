"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.operators.joins import find_skewed_keys

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to prune other columns and avoid name collisions."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def total_text_bytes(docs: DataFrame, row_overhead: int = 64) -> int:
    """Return the total text size in bytes, used to split work into partitions of bounded size.

    Each row adds ``row_overhead`` bytes, since even a row with empty text has a processing cost.
    """
    return (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + row_overhead)).first()[0]
        or 0
    )


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deduplicate the rest, keeping the row that sorts last per id.

    Only the ids are shuffled to find duplicates. Rows are ordered by ``text`` first, if present.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = find_skewed_keys(df, [key], 1)
    if duplicate_keys is None:
        return df
    row_struct = F.struct("*")
    sort_key = F.struct(*{"text"}.intersection(df.columns), F.to_json(row_struct))
    deduplicated = (
        df.join(duplicate_keys, key, "semi")
        .groupBy(key)
        .agg(F.max_by(row_struct, sort_key).alias("row"))
    )
    result = df.join(duplicate_keys, key, "anti").union(deduplicated.select("row.*"))
    return result.select(*(f"`{name.replace('`', '``')}`" for name in df.columns))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def hash_to_unit_interval(*cols: Column | str) -> Column:
    """Hash columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def is_held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` documents as held out, by the CRC-32 of its id as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection.

    A job with several materialized steps then needs only enough scratch disk for its largest step.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)
