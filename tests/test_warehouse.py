"""Test warehouse tables, load watermarks and temporary storage."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shiftlake.filesystem import Folder, OwnedFolder
from shiftlake.runtime import run_concurrently, scratch_tables, shared_folder
from shiftlake.schemas import DATE, columns
from shiftlake.settings import Policy
from shiftlake.sources.progress import (
    Watermark,
    Progress,
    reset_progress,
    read_progress,
    save_progress,
)
from shiftlake.sources.tables import DatePartitionedTable, SnapshotTable
from shiftlake.sources.warehouse import PolicyConflict, IncompleteWriteError, Warehouse
from tests.building import FIRST_LOAD, NEXT_LOAD, Crash, CrashMidWriteWarehouse, table
from tests.comparing import assert_same_rows, list_data_files

SNAPSHOT_TABLE = SnapshotTable("gold", "whole", columns(day=DATE))
PARTITIONED_TABLE = DatePartitionedTable(
    "gold", "dated", columns(day=DATE), lambda: F.col("day")
)
DAYS = [(date(2025, 3, 2),), (date(2025, 3, 4),), (date(2025, 3, 5),)]


def test_snapshot_supports_self_overwrite_and_survives_failed_write(spark, warehouse):
    warehouse.overwrite(SNAPSHOT_TABLE, table(spark, SNAPSHOT_TABLE.schema, DAYS))
    with pytest.raises(SparkRuntimeException):
        warehouse.overwrite(
            SNAPSHOT_TABLE,
            warehouse.read(SNAPSHOT_TABLE).withColumn("day", F.raise_error("no")),
        )
    warehouse.overwrite(
        SNAPSHOT_TABLE, warehouse.read(SNAPSHOT_TABLE).filter("day(day) > 2")
    )
    assert_same_rows(warehouse.read(SNAPSHOT_TABLE), DAYS[1:])
    warehouse.overwrite(
        SNAPSHOT_TABLE, warehouse.read(SNAPSHOT_TABLE).filter("day(day) > 9")
    )
    assert warehouse.read(SNAPSHOT_TABLE).isEmpty()


def test_interrupted_partition_overwrite_is_detected_and_recovered(spark, warehouse):
    warehouse.replace_periods(
        PARTITIONED_TABLE, table(spark, PARTITIONED_TABLE.schema, DAYS)
    )
    with pytest.raises(Crash):
        failing_warehouse = CrashMidWriteWarehouse(
            spark, warehouse.root, doomed={PARTITIONED_TABLE.name}
        )
        failing_warehouse.replace_periods(
            PARTITIONED_TABLE, table(spark, PARTITIONED_TABLE.schema, DAYS[:1] * 2)
        )
    with pytest.raises(IncompleteWriteError):
        warehouse.read(PARTITIONED_TABLE)
    warehouse.finish_interrupted_writes()
    assert_same_rows(warehouse.read(PARTITIONED_TABLE), DAYS + DAYS[:1])


def test_warehouse_persists_policy_and_rejects_conflicting_policy(spark, tmp_path):
    policy = Policy(
        " T", timedelta(seconds=1.5), 9, *DAYS[0], *DAYS[1], restore_leading_zeros=True
    )
    Warehouse(spark, str(tmp_path), policy=policy).append(
        PARTITIONED_TABLE, table(spark, PARTITIONED_TABLE.schema, DAYS)
    )
    assert Warehouse(spark, str(tmp_path)).policy == policy
    with pytest.raises(PolicyConflict):
        Warehouse(spark, str(tmp_path), policy=Policy())


def test_partitioned_table_keeps_original_partition_granularity(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "week").append(
        PARTITIONED_TABLE, table(spark, PARTITIONED_TABLE.schema, DAYS[:1])
    )
    reopened = Warehouse(spark, str(tmp_path))
    reopened.append(PARTITIONED_TABLE, table(spark, PARTITIONED_TABLE.schema, DAYS[1:]))
    partition_dirs = {
        path.parent.name for path in list_data_files(reopened, PARTITIONED_TABLE)
    }
    assert partition_dirs == {"work_week=2025-02-24", "work_week=2025-03-03"}
    assert_same_rows(
        reopened.read_days(PARTITIONED_TABLE, date(2025, 3, 5), None), DAYS[2:]
    )
    reopened.truncate(PARTITIONED_TABLE)
    assert (
        reopened.read(PARTITIONED_TABLE).dtypes == [("day", "date")]
        and reopened.read(PARTITIONED_TABLE).isEmpty()
    )


def test_truncated_progress_file_falls_back_to_previous_run(warehouse):
    first_run = Progress().advanced(
        {"a": Watermark(FIRST_LOAD), "b": Watermark(FIRST_LOAD, 4)}
    )
    second_run = first_run.advanced({"a": Watermark(NEXT_LOAD), "b": None})
    for progress in (first_run, second_run):
        save_progress(warehouse, SNAPSHOT_TABLE, progress)
    assert read_progress(warehouse, SNAPSHOT_TABLE) == second_run
    assert second_run.marks["b"] == Watermark(FIRST_LOAD, 4)

    Folder(warehouse.spark, f"{warehouse.root}/progress/whole").write_text(
        "even_run.json", '{"ru'
    )
    assert read_progress(warehouse, SNAPSHOT_TABLE) == first_run
    reset_progress(warehouse, SNAPSHOT_TABLE)
    assert read_progress(warehouse, SNAPSHOT_TABLE) == Progress()


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with scratch_tables(spark) as materialize:
        scratch_file = materialize(spark.range(3)).inputFiles()[0]
        assert urlsplit(shared_folder(spark)).path in scratch_file
    assert not Folder(spark, scratch_file).exists()


def test_owned_folder_rejects_existing_directory(spark, tmp_path: Path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        conf = {"spark.sql.warehouse.dir": "file:/home/spark-warehouse"}
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf=conf))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: row_counts.append(spark.range(5).count())
        )
    assert row_counts == [5]
