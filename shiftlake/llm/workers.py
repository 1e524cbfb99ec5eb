"""Run vectorized functions on the executors in blocks of bounded size.

Invalid UTF-8 is converted to replacement characters first, so a malformed text cannot fail a job.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from shiftlake.filesystem import OwnedFolder
from shiftlake.llm.arrays import find_run_offsets
from shiftlake.runtime import unique_path

BLOCK_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "shiftlake-code.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to the executors once, and limit the Arrow batch size.

    A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES)
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # Imported from an archive, which the application has already distributed.
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            entry = zipfile.ZipInfo(source.relative_to(package_dir.parent).as_posix())
            archive.writestr(entry, source.read_bytes())
    folder = OwnedFolder(spark, unique_path(spark, "code"))
    folder.write_bytes(_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.uri()}/{_ARCHIVE}")


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of rows to any number of output rows. ``df`` must have a ``text`` column."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch["text"], block_bytes):
                yield from func(batch[block]).select(arrow_schema.names).cast(
                    arrow_schema
                ).to_batches()

    return df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        map_partition, schema
    )


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. Only the text is sent to Python, and nulls become ''."""
    prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        results = [
            func(texts[block]).cast(arrow_type) for block in _blocks(texts, block_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic so the optimizer does not run it for both a filter and a projection.
    text_udf = F.arrow_udf(map_batch, result_type).asNondeterministic()
    return text_udf(F.make_valid_utf8(text.cast("string")))


def _blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield row slices with at most ``block_bytes`` of text each, not counting their last row.

    Arrow's memory pool retains freed memory that the worker's NumPy arrays cannot use, so it is
    released after the last slice.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    offsets = find_run_offsets((np.cumsum(sizes) - sizes) // block_bytes).tolist()
    yield from map(slice, offsets, offsets[1:])
    pa.default_memory_pool().release_unused()
