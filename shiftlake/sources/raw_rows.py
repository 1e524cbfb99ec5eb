"""Raw input rows for a warehouse's models, by source: file loads and streams.

Each source is named after its table. Its rows carry a batch number, and each model tracks one
watermark per source.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.operators.merge import union_all
from shiftlake.sources import tables
from shiftlake.sources.warehouse import BATCH, Warehouse

Sources = Mapping[str, DataFrame]


def committed_rows(warehouse: Warehouse, table: tables.BatchLogTable) -> DataFrame:
    """Return bronze rows from batches committed to ``processed_files``, with their batch number."""
    last_committed_batch = warehouse.last_batch(tables.PROCESSED_FILES)
    return warehouse.read(table, with_batch=True).filter(
        F.col(BATCH) <= last_committed_batch
    )


def employee_sources(warehouse: Warehouse) -> Sources:
    return _get_source_tables(
        warehouse, tables.BRONZE_EMPLOYEES, tables.STREAMED_EMPLOYEES
    )


def punch_sources(warehouse: Warehouse) -> Sources:
    return _get_source_tables(
        warehouse, tables.BRONZE_TIMESHEETS, tables.STREAMED_TIMESHEETS
    )


def union_sources(sources: Sources) -> DataFrame:
    return union_all(sources.values()).drop(BATCH)


def _get_source_tables(
    warehouse: Warehouse,
    file_table: tables.BatchLogTable,
    stream_table: tables.BatchLogTable,
) -> Sources:
    sources = {file_table.name: committed_rows(warehouse, file_table)}
    if warehouse.exists(stream_table):
        sources[stream_table.name] = warehouse.read(stream_table, with_batch=True)
    return sources
