"""Helpers for reading a folder as a stream and writing its micro-batches to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shiftlake.sources.warehouse import Warehouse

# By default Spark ignores files more than a week older than the newest one it has seen, which would
# skip backfills that preserve modification times. This effectively disables the limit.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with the given schema."""
    reader = spark.readStream.schema(schema).options(**UNLIMITED_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_path)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    merge_batch: Callable[[Warehouse, DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``merge_batch(warehouse, batch, batch_id)`` per micro-batch, resuming from the checkpoint.

    ``every`` is the trigger interval of a long-running stream, such as "1 minute". If omitted, the
    stream processes the data available at startup and then stops.
    """
    warehouse.finish_interrupted_writes()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch, batch_id: merge_batch(warehouse, batch, batch_id)
        )
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
