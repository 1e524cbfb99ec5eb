"""Test that each stream matches the batch result after a restart and a replayed micro-batch."""

import os
import time
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shiftlake.models.timesheets import parse_timesheets, timesheet_rejects
from shiftlake.settings import DEFAULT_AS_OF
from shiftlake.sources import tables
from shiftlake.sources.layers import RAW_SCHEMAS, DerivedLayers
from shiftlake.streaming import ingest, models, monitors
from shiftlake.streaming.runner import read_parquet_stream
from tests.building import FIRST_LOAD, CrashAfterWriteWarehouse, drop, write_table
from tests.comparing import assert_same_rows


def backdate(path: Path, years: int = 1) -> None:
    os.utime(path, (time.time() - years * 365 * 86_400,) * 2)


@pytest.fixture
def layers(spark, awkward_dir):
    return DerivedLayers(spark, awkward_dir)


@pytest.fixture
def stream(spark, awkward_dir, warehouse, tmp_path):
    """Return a function that streams a raw table in three micro-batches. The query fails in the
    second, just after writing to ``output_table``, so Spark replays that batch on restart. Each
    file's modification time is a year earlier than the previous one's, to simulate a backfill.
    """

    def run_stream(
        table_name: str, start_query, output_table: tables.Table, sort_key=None
    ):
        rows = pq.read_table(Path(awkward_dir, f"{table_name}.parquet")).to_pylist()
        Random(1).shuffle(rows)
        if sort_key:
            rows.sort(key=sort_key)
        batch_size = len(rows) // 3 + 1

        def process_batch(batch_index: int, target_warehouse) -> None:
            batch = rows[batch_index * batch_size :][:batch_size][::-1]
            write_table(
                tmp_path / "inbox" / f"{batch_index}.parquet",
                RAW_SCHEMAS[table_name],
                batch,
            )
            backdate(tmp_path / "inbox" / f"{batch_index}.parquet", years=batch_index)
            stream_df = read_parquet_stream(
                spark, str(tmp_path / "inbox"), RAW_SCHEMAS[table_name], 1
            )
            start_query(stream_df, warehouse=target_warehouse).awaitTermination()

        process_batch(0, warehouse)
        with pytest.raises(StreamingQueryException, match="Crash"):
            process_batch(
                1,
                CrashAfterWriteWarehouse(
                    spark, warehouse.root, doomed={output_table.name}
                ),
            )
        process_batch(2, warehouse)
        return warehouse.read(output_table)

    return run_stream


def test_attendance(stream, layers, warehouse):
    employees = layers.bronze_employees()
    start_query = partial(
        models.stream_attendance, employees=employees, as_of=DEFAULT_AS_OF
    )
    fact = stream("bronze_timesheets", start_query, tables.FACT_ATTENDANCE)
    assert_same_rows(fact, layers.fact_attendance())
    assert_same_rows(warehouse.read(tables.STG_TIMESHEETS), layers.stg_timesheets())
    expected_rejects = timesheet_rejects(layers.bronze_timesheets(), employees)
    assert_same_rows(warehouse.read(tables.TIMESHEET_REJECTS), expected_rejects)


def test_employee_dimension(stream, layers):
    start_query = partial(models.stream_dim_employees, as_of=DEFAULT_AS_OF)
    dimension = stream("bronze_employees", start_query, tables.DIM_EMPLOYEES)
    assert_same_rows(dimension, layers.dim_employees())


def test_hourly_arrivals(stream, layers):
    is_late = defaultdict(bool)
    for row in parse_timesheets(layers.bronze_timesheets()).collect():
        punch_in = row.punch_in_datetime
        scheduled_start = row.scheduled_start_datetime
        if row.client_employee_id is not None and punch_in:
            group_key = (
                row.department_name,
                punch_in.replace(minute=0, second=0, microsecond=0),
            )
            delay = punch_in - (scheduled_start or punch_in)
            is_late[group_key, row.client_employee_id, punch_in] |= delay > timedelta(
                minutes=5
            )
    arrival_counts = Counter(group_key for group_key, *_ in is_late)
    late_counts = Counter(arrival[0] for arrival in is_late if is_late[arrival])
    assert_same_rows(
        stream(
            "bronze_timesheets", monitors.stream_hourly_arrivals, tables.HOURLY_ARRIVALS
        ),
        [
            (*group_key, arrival_counts[group_key], late_counts[group_key])
            for group_key in arrival_counts
        ],
    )


def test_open_punches(stream, layers):
    load_times_by_key = defaultdict(list)
    excluded_keys = set()
    for row in parse_timesheets(layers.bronze_timesheets()).collect():
        key = (row.client_employee_id, row.punch_apply_date, row.punch_in_datetime)
        load_times_by_key[key].append(row.loaded_at)
        if row.punch_out_datetime or None in key:
            excluded_keys.add(key)
    assert_same_rows(
        stream("bronze_timesheets", monitors.stream_open_punches, tables.OPEN_PUNCHES),
        [
            (*key, len(times), min(times), max(times))
            for key, times in load_times_by_key.items()
            if key not in excluded_keys
        ],
    )


def test_ingest(spark, warehouse, tmp_path):
    valid_csv = "client_employee_id\n001\n"

    def ingest_files(files: dict[str, str], target_warehouse) -> None:
        landing_dir = drop(tmp_path / "drop", files)
        for file_name in files.keys() & {"employee_1.csv"}:
            backdate(tmp_path / "drop" / file_name)
        ingest.stream_ingest(
            landing_dir, target_warehouse, lambda: FIRST_LOAD
        ).awaitTermination()

    first_batch = {
        "timesheet_a+b 1%.csv": valid_csv,
        "timesheet_bad.csv": valid_csv + "1,2",
        "x.csv": valid_csv,
    }
    ingest_files(first_batch, warehouse)
    second_batch = {
        "timesheet_2.csv": valid_csv,
        "timesheet_empty.csv": "",
        "old/timesheet_3.csv": valid_csv,
    }
    with pytest.raises(StreamingQueryException, match="Crash"):
        ingest_files(
            second_batch,
            CrashAfterWriteWarehouse(spark, warehouse.root, doomed={"processed_files"}),
        )
    ingest_files({"employee_1.csv": valid_csv}, warehouse)

    expected_timesheet_files = [("timesheet_a+b 1%.csv",), ("timesheet_2.csv",)]
    assert_same_rows(
        warehouse.read(tables.BRONZE_TIMESHEETS).select("source_file"),
        expected_timesheet_files,
    )
    processed_files = warehouse.read(tables.PROCESSED_FILES).select("file_name")
    assert_same_rows(processed_files, [*expected_timesheet_files, ("employee_1.csv",)])
    file_errors = warehouse.read(tables.BAD_FILES).select("fault")
    assert_same_rows(file_errors, [("bad_row",), ("no_header",)])
