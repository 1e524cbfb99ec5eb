"""Materialize intermediate results so they survive executor loss, and run jobs concurrently."""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftlake.filesystem import OwnedFolder

# Materializes a DataFrame to shared storage and reads it back.
Store = Callable[[DataFrame], DataFrame]

# Parquet expands about 20x when decoded, and a task must be able to sort its split in memory.
SPLIT_BYTES = 16 * 2**20
OPEN_COST_BYTES = 2**16
# The JVM does not JIT-compile larger methods, which Spark generates by default for wide rows.
COMPILED_METHOD_BYTES = 8000

_SETTINGS_LOCK = Lock()
_open_blocks: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Where that is unset, a folder in Spark's own warehouse serves, unless a cluster has that on
    a local disk.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        if not context.master.startswith("local") and urlsplit(
            warehouse_dir
        ).scheme in ("", "file"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = f"{warehouse_dir}/checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, truncating their lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def bounded_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism, split size and generated method size.

    This keeps splits small enough to fit in memory and generated code small enough to JIT-compile.
    The settings are session-wide. Values within the limits are left unchanged, and the rest are
    restored when the last active context across all threads exits.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
        "spark.sql.codegen.hugeMethodLimit": COMPILED_METHOD_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    with _SETTINGS_LOCK:
        if not _open_blocks[spark]:
            settings = {name: spark.conf.get(name) for name in limits}
            _original_settings[spark] = {
                k: v for k, v in settings.items() if _parse_size(v) > limits[k]
            }
            for name in _original_settings[spark]:
                spark.conf.set(name, limits[name])
        _open_blocks[spark] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _open_blocks[spark] -= 1
            if not _open_blocks[spark]:
                del _open_blocks[spark]
                for name, value in _original_settings.pop(spark).items():
                    spark.conf.set(name, value)


def write_parquet(
    rows: DataFrame, path: str, mode: str = "error", partition_by: str | None = None
) -> None:
    """Write zstd-compressed Parquet under ``bounded_scans``. Partitioned overwrites are dynamic:
    only the partitions present in ``rows`` are replaced."""
    writer = rows.write.option("compression", "zstd")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            partition_by
        )
    with bounded_scans(rows.sparkSession):
        writer.parquet(path, mode)


def saved(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but uses Parquet, which is much smaller and supports column pruning."""
    path = unique_path(rows.sparkSession, "saved")
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _parse_size(setting: str) -> int:
    """Parse a config value such as "32" or "128MB" into an integer."""
    digits, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(digits) * 1024 ** " kmgtp".index(unit)


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions in a file scan or checkpoint without running a job."""
    return df.rdd.getNumPartitions()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the shared folder and remove it on exit."""
    path = unique_path(spark, "scratch")
    folder = OwnedFolder(spark, path)
    try:
        yield path
    finally:
        folder.remove()


@contextmanager
def scratch_tables(spark: SparkSession, compact: bool = False) -> Iterator[Store]:
    """Yield a function that materializes DataFrames as Parquet tables, which are removed on exit.

    Unlike a checkpoint, a Parquet table has size statistics, so the planner can broadcast a small
    batch in a join with a large table without first shuffling that table. If ``compact`` is set,
    tables are written with ``write_parquet``; otherwise the session settings apply.
    """
    with scratch_folder(spark) as root:

        def materialize(rows: DataFrame) -> DataFrame:
            path = f"{root}/{uuid4().hex}"
            if compact:
                write_parquet(rows, path)
            else:
                rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield materialize


def local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Build a DataFrame of job parameters (e.g. file names) via Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised, so none keeps writing in the background.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
