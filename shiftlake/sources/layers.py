"""A common interface to the bronze, silver and gold tables, whether stored or derived on demand."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.functions.parsing import parse_date
from shiftlake.models import attendance, calendar, employees, timesheets
from shiftlake.operators.joins import join_on, measured
from shiftlake.runtime import checkpoint, partition_count, run_concurrently
from shiftlake.settings import (
    CALENDAR_END,
    CALENDAR_START,
    DEFAULT_AS_OF,
    DEFAULT_POLICY,
    Policy,
)
from shiftlake.sources import tables
from shiftlake.sources.raw_rows import union_sources, employee_sources, punch_sources
from shiftlake.sources.warehouse import Warehouse

RAW_SCHEMAS = {
    "bronze_employees": schemas.BRONZE_EMPLOYEES,
    "bronze_timesheets": schemas.BRONZE_TIMESHEETS,
    "processed_files": schemas.PROCESSED_FILES,
    "employee_changes": schemas.EMPLOYEE_CHANGES,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "list_requests": schemas.LIST_REQUESTS,
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(bronze: DataFrame) -> DataFrame:
    """Repartition a bronze table with few partitions to parallelize parsing across all cores.

    A table that already has enough partitions for the cluster is not shuffled.
    """
    parallelism = bronze.sparkSession.sparkContext.defaultParallelism
    if 2 * partition_count(bronze) > parallelism:
        return bronze
    return bronze.repartition(parallelism, schemas.EMPLOYEE_ID, "source_file")


class Layers(ABC):
    """Interface to the eight core tables, each accessible by method or as ``layers[name]``."""

    def __getitem__(self, table: str) -> DataFrame:
        return getattr(self, table)()

    @property
    def policy(self) -> Policy:
        """The policy used to build the tables. Downstream reports must use the same one."""
        return DEFAULT_POLICY

    def file_rows(self, table: tables.BatchLogTable) -> DataFrame:
        """Return all rows of a file-loaded bronze table, including uncommitted batches."""
        return self[table.name]

    @abstractmethod
    def punches_of(self, ids: DataFrame) -> DataFrame:
        """Return the silver punches for the given employees, in a form that is cheap to reuse."""

    @abstractmethod
    def punches_on(self, dates: Sequence[date]) -> DataFrame:
        """Return the silver punches for the given work dates."""

    @abstractmethod
    def reusable_models(self) -> dict[str, DataFrame]:
        """Return all five models by name, cheap to reuse. Punches may omit their array columns."""


@dataclass(frozen=True)
class DerivedLayers(Layers):
    """Models computed on demand from a folder of raw tables."""

    spark: SparkSession
    data_dir: str
    as_of: date = DEFAULT_AS_OF

    def bronze_employees(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "bronze_employees")

    def bronze_timesheets(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "bronze_timesheets")

    def processed_files(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "processed_files")

    def stg_employees(self) -> DataFrame:
        return employees.stg_employees(repartition_if_small(self.bronze_employees()))

    def stg_timesheets(self) -> DataFrame:
        return timesheets.stg_timesheets(
            repartition_if_small(self.bronze_timesheets()), self.bronze_employees()
        )

    def dim_employees(self) -> DataFrame:
        return employees.dim_employees(self.stg_employees(), self.as_of)

    def dim_date(self) -> DataFrame:
        return calendar.dim_date(self.spark)

    def fact_attendance(self) -> DataFrame:
        """Build the fact table with one join instead of three. The employee dimension's ids are a
        subset of the bronze ids, and a new date dimension is a contiguous range."""
        valid_employees = employees.valid_employees(self.bronze_employees())
        punches = timesheets.stg_timesheets(
            repartition_if_small(self.bronze_timesheets()), valid_employees
        )
        in_calendar = F.col("punch_apply_date").between(CALENDAR_START, CALENDAR_END)
        return attendance.daily_attendance(punches.filter(in_calendar))

    def punches_of(self, ids: DataFrame) -> DataFrame:
        """Return the given employees' punches, filtering by employee before parsing."""
        known_ids = self.bronze_employees().select(schemas.EMPLOYEE_ID)
        matched_ids = known_ids.intersect(ids.select(schemas.EMPLOYEE_ID))
        return checkpoint(
            timesheets.stg_timesheets(
                repartition_if_small(self.bronze_timesheets()), matched_ids
            )
        )

    def punches_on(self, dates: Sequence[date]) -> DataFrame:
        """Return the punches for the given dates, filtering before parsing the other columns."""
        date_filter = parse_date(F.col("punch_apply_date")).isin(list(map(str, dates)))
        return timesheets.stg_timesheets(
            self.bronze_timesheets().filter(date_filter), self.bronze_employees()
        )

    def reusable_models(self) -> dict[str, DataFrame]:
        staged, punches = run_concurrently(
            self.spark,
            lambda: checkpoint(self.stg_employees()),
            lambda: checkpoint(self.stg_timesheets().drop(*schemas.PUNCH_LISTS)),
        )
        dim_employees = employees.dim_employees(staged, self.as_of)
        dim_date = self.dim_date()
        return {
            "stg_employees": staged,
            "stg_timesheets": punches,
            "dim_employees": dim_employees,
            "dim_date": dim_date,
            "fact_attendance": checkpoint(
                attendance.fact_attendance(punches, dim_employees, dim_date)
            ),
        }


@dataclass(frozen=True)
class StoredLayers(Layers):
    """The tables of a warehouse, as of its last refresh."""

    warehouse: Warehouse

    @property
    def policy(self) -> Policy:
        return self.warehouse.policy

    def file_rows(self, table: tables.BatchLogTable) -> DataFrame:
        return self.warehouse.read(table)

    def bronze_employees(self) -> DataFrame:
        return union_sources(employee_sources(self.warehouse))

    def bronze_timesheets(self) -> DataFrame:
        return union_sources(punch_sources(self.warehouse))

    def processed_files(self) -> DataFrame:
        return self.warehouse.read(tables.PROCESSED_FILES)

    def stg_employees(self) -> DataFrame:
        return self.warehouse.read(tables.STG_EMPLOYEES)

    def stg_timesheets(self) -> DataFrame:
        return self.warehouse.read(tables.STG_TIMESHEETS)

    def dim_employees(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_EMPLOYEES)

    def dim_date(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_DATE)

    def fact_attendance(self) -> DataFrame:
        return self.warehouse.read(tables.FACT_ATTENDANCE)

    def punches_of(self, ids: DataFrame) -> DataFrame:
        distinct_ids = measured(ids.select(schemas.EMPLOYEE_ID).distinct())
        return join_on(
            self.stg_timesheets(), distinct_ids, distinct_ids.columns, "semi"
        )

    def punches_on(self, dates: Sequence[date]) -> DataFrame:
        return self.warehouse.read_on(tables.STG_TIMESHEETS, dates)

    def reusable_models(self) -> dict[str, DataFrame]:
        models = (table for table in tables.CORE_TABLES if table.layer != "bronze")
        return {table.name: self.warehouse.read(table) for table in models}


def open_layers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DerivedLayers | StoredLayers:
    """Return stored layers if ``data_dir`` is a warehouse, else derive them from its raw tables."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(tables.FACT_ATTENDANCE):
        return StoredLayers(warehouse)
    return DerivedLayers(spark, data_dir, as_of)


def open_scratch_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Layers, Warehouse]:
    """Return the layers of ``data_dir`` and a new scratch warehouse with the same policy."""
    layers = open_layers(spark, data_dir)
    return layers, Warehouse.in_shared_folder(spark, layers.policy)
