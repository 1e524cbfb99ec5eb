"""Load CSV files into bronze as they arrive."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shiftlake.plans.bronze import load_files
from shiftlake.sources.csv_files import source_file_name
from shiftlake.sources.drop_folder import FEEDS, FILES_PER_BATCH, DropFolder
from shiftlake.sources.warehouse import Warehouse
from shiftlake.streaming.runner import UNLIMITED_FILE_AGE_OPTIONS, start_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def stream_ingest(
    input_path: str,
    warehouse: Warehouse,
    clock: Callable[[], datetime] = datetime.now,
    every: str | None = None,
) -> StreamingQuery:
    """Watch the drop folder and pass new file names to the batch loader.

    The stream contains only file names. The loader skips processed files, which makes replays
    idempotent, and records bad files without failing. Spark emits each file name only once, so a
    file corrected in place is not loaded until the next daily run.
    """
    drop_folder = DropFolder(warehouse.spark, input_path)

    def load_batch(target: Warehouse, batch: DataFrame, _: int) -> None:
        files_df = drop_folder.input_files()
        # Empty files produce no rows in the stream but must still be reported.
        new_files_df = batch.union(files_df.filter("size = 0").select("file_name"))
        load_files(
            drop_folder,
            files_df.join(new_files_df, "file_name", "semi"),
            target,
            clock(),
        )

    file_names_df = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("pathGlobFilter", "{" + ",".join(feed.pattern for feed in FEEDS) + "}")
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
        .load(input_path)
        .select(source_file_name().alias("file_name"))
    )
    return start_stream(file_names_df, warehouse, "ingest", load_batch, every)
