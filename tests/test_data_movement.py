"""Tests that large loads and merges avoid unnecessary shuffles and file reads."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shiftlake import runtime
from shiftlake.filesystem import Folder
from shiftlake.models import queries, timesheets
from shiftlake.operators import joins, ranges, sieve
from shiftlake.operators.merge import with_merge_action
from shiftlake.operators.sieve import KeyPrefilter
from shiftlake.plans import gold, silver
from shiftlake.quality.checks import check_unique_combination
from shiftlake.runtime import scratch_tables
from shiftlake.settings import Policy
from shiftlake.sources import drop_folder, tables
from shiftlake.sources.drop_folder import DropFolder, batch_files
from shiftlake.sources.warehouse import IncompleteWriteError, Warehouse
from shiftlake.streaming import monitors
from tests import building
from tests.building import FIRST_LOAD, NEXT_LOAD, to_csv, drop, punch, table
from tests.comparing import assert_same_rows, list_data_files


@pytest.fixture
def shuffles(capsys):
    def count_shuffles(df) -> int:
        df.explain()
        return len(re.findall(r"\bExchange ", capsys.readouterr().out))

    return count_shuffles


@pytest.fixture
def many_keys(monkeypatch):
    """Lower the limits so a few keys exceed the broadcast limit and saturate the Bloom filter."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 1)
    monkeypatch.setattr(sieve, "WORDS_PER_BLOCK", 1)
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 30)


def test_inspect_skips_missing_files_and_avoids_one_task_per_file(
    spark, tmp_path, monkeypatch
):
    contents = {f"timesheet_{i}.csv": to_csv(punch()) for i in range(300)}
    folder = DropFolder(spark, drop(tmp_path, contents))
    opened = []
    [files] = batch_files(folder.input_files())
    for i in range(20):
        Path(folder.path, f"timesheet_{i}.csv").unlink()
    monkeypatch.setattr(drop_folder, "read_failure", lambda *args: opened.append(args))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setJobGroup(tmp_path.name, "inspection")
    try:
        with scratch_tables(spark) as store:
            faults = [
                row.fault for row in folder.inspect(files, store).bad_files().collect()
            ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert faults == ["missing"] * 20 and not opened
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < 280


def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, shuffles
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    df = spark.range(5000).select(F.nullif("id", F.lit(0)).alias("id"))
    prefilter = KeyPrefilter(df.filter("id % 10 = 0 OR id IS NULL"))
    hits, misses = (
        {row.id for row in fn(df).collect()} for fn in (prefilter.near, prefilter.far)
    )
    assert hits >= {None, *range(10, 5000, 10)} and len(hits) < 700
    assert len(hits) + len(misses) == len(hits | misses) == 5000
    assert shuffles(prefilter.far(df)) == 0


def test_initial_load_deduplicates_and_writes_in_one_shuffle(
    spark, warehouse, monkeypatch, shuffles
):
    shuffle_counts = []
    monkeypatch.setattr(
        Warehouse, "_write", lambda *args: shuffle_counts.append(shuffles(args[4]))
    )
    versions = timesheets.parse_timesheets(
        building.bronze_timesheets(spark, punch(), punch())
    )
    silver.merge_punches(warehouse, versions, 1)
    assert shuffle_counts == [1]


def test_prefilter_false_positives_are_not_lost_or_duplicated(
    spark, warehouse, many_keys
):
    def make_batch(ids, hours: str, loaded_at):
        rows = (punch(str(i), hours_worked=hours, loaded_at=loaded_at) for i in ids)
        return timesheets.parse_timesheets(building.bronze_timesheets(spark, *rows))

    target = tables.STG_TIMESHEETS
    updates = make_batch(range(40, 70), "7", NEXT_LOAD)
    silver.merge_punches(warehouse, make_batch(range(60), "8", FIRST_LOAD), 1)
    silver.merge_punches(
        warehouse, updates.union(make_batch(range(30, 40), "1", FIRST_LOAD)), 2
    )
    groups = make_batch(range(30), "", FIRST_LOAD).select(
        "client_employee_id", "punch_apply_date"
    )
    replacements = make_batch(range(5), "2", FIRST_LOAD).union(
        make_batch([5], "8", FIRST_LOAD)
    )
    warehouse.replace_groups(target, [date(2025, 3, 3)], groups, replacements)
    expected = {2: range(5), 8: [5, *range(30, 40)], 7: range(40, 70)}
    assert_same_rows(
        warehouse.read(target).select("client_employee_id", "hours_worked"),
        [(str(i), hours) for hours, ids in expected.items() for i in ids],
    )


def test_writes_use_zstd_and_bounded_input_splits(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "SPLIT_BYTES", 20_000)
    path = str(tmp_path / "days")
    conf_key = "spark.sql.files.maxPartitionBytes"
    days = spark.range(0, 5000, 1, 1).selectExpr(
        "md5(string(id)) client_employee_id", "1 date_key"
    )
    days.write.option("parquet.block.size", 10_000).parquet(path)
    original_value = spark.conf.get(conf_key)
    warehouse.overwrite(tables.REFRESHED_DAYS, spark.read.parquet(path))
    files = [
        pq.read_metadata(file)
        for file in list_data_files(warehouse, tables.REFRESHED_DAYS)
    ]
    assert sum(file.num_rows for file in files) == 5000
    assert max(file.num_rows for file in files) < 2000
    assert {file.row_group(0).column(0).compression for file in files} == {"ZSTD"}
    assert spark.conf.get(conf_key) == original_value


def test_punches_are_not_shuffled_when_employees_exceed_broadcast_limit(
    spark, many_keys, monkeypatch, shuffles
):
    employees = building.bronze_employees(
        spark, *map(building.employee, ["001", "002", None])
    )
    punches = building.bronze_timesheets(spark, *map(punch, ["001", "2", "003", None]))
    policy = Policy(restore_leading_zeros=True)
    unknown = (None, timesheets.UNKNOWN_EMPLOYEE)
    with building.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        for max_broadcast_ids in (2, 1):
            monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", max_broadcast_ids)
            validated = timesheets.validate_punches(punches, employees, policy)
            assert (shuffles(validated) == 0) == (max_broadcast_ids == 2)
            assert_same_rows(
                validated.select("client_employee_id", "reason"),
                [("001", None), ("002", None), unknown, unknown],
            )


def test_flags_are_exact_when_bloom_filter_is_saturated(spark, many_keys):
    df = table(spark, "id int", [(i,) for i in [None, 2, *range(90)]])
    prefilter = KeyPrefilter(
        table(spark, "id int", [(i,) for i in [None, *range(0, 90, 2)]])
    )
    expected = [(None, False), (2, True), *((i, i % 2 == 0) for i in range(90))]
    assert_same_rows(prefilter.flagged(df, "is_even"), expected)


def test_parquet_snapshot_survives_source_table_overwrite(spark, warehouse):
    target = tables.REFRESHED_DAYS
    warehouse.overwrite(target, table(spark, target.schema, [("001", 1)]))
    snapshot = runtime.saved(warehouse.read(target))
    warehouse.overwrite(target, table(spark, target.schema, [("002", 2)]))
    assert snapshot.inputFiles()[0].endswith(".zstd.parquet")
    assert_same_rows(snapshot, [("001", 1)])


def test_refresh_flag_does_not_shuffle_fact_table(
    spark, warehouse, tiny_partitions, shuffles
):
    fact = tables.FACT_ATTENDANCE
    refreshed_days = tables.REFRESHED_DAYS
    rows = [
        {"client_employee_id": "001", "date_key": key} for key in (20250303, 20250304)
    ]
    warehouse.append(fact, table(spark, fact.schema, rows))
    warehouse.overwrite(refreshed_days, table(spark, refreshed_days.schema, rows[:1]))
    flagged = gold.fact_with_refresh_flag(warehouse).select("date_key", "is_refreshed")
    assert shuffles(flagged) == 0
    assert_same_rows(flagged, [(20250303, True), (20250304, False)])


def test_records_join_to_headers_without_shuffle(
    spark, tmp_path, tiny_partitions, shuffles
):
    folder = DropFolder(
        spark, drop(tmp_path, {"timesheet_1.csv": to_csv(punch(), punch())})
    )
    [files] = batch_files(folder.input_files())
    with scratch_tables(spark) as store:
        df = folder.inspect(files, store).rows_of(drop_folder.FEEDS[1])
        assert shuffles(df) == 0 and df.count() == 2


def test_fact_table_is_built_from_parquet_punches(spark, awkward_dir, monkeypatch):
    files = []
    monkeypatch.setattr(
        gold,
        "build_fact_attendance",
        lambda _, punches, *args: files.extend(punches.inputFiles()),
    )
    queries.fact_attendance(spark, awkward_dir)
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_seen_arrivals_are_range_partitioned_and_counted_once(
    spark, warehouse, many_keys, monkeypatch, capsys
):
    write, plans = Warehouse._write, []

    def spy_write(self, name, path, column, df, mode):
        if name == tables.SEEN_ARRIVALS.name:
            df.explain()
            plans.append(capsys.readouterr().out)
        write(self, name, path, column, df, mode)

    monkeypatch.setattr(Warehouse, "_write", spy_write)
    for i, departments in enumerate([range(60), range(40, 80)]):
        rows = [
            punch(str(i), department_name=str(department)) for department in departments
        ]
        monitors.merge_arrivals(
            warehouse, building.bronze_timesheets(spark, *rows, *rows), i
        )
    assert [re.findall(r"\bExchange (\w+)", plan) for plan in plans] == [
        ["rangepartitioning"]
    ] * 2
    assert_same_rows(
        warehouse.read(tables.HOURLY_ARRIVALS).select("department_name", "arrivals"),
        [
            (str(department), 2 if 40 <= department < 60 else 1)
            for department in range(80)
        ],
    )


def test_uniqueness_check_limits_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 200)
    df = spark.range(0, 4000, 1, 1).selectExpr(
        "nullif(id % 2000, 0) AS key", "id AS file"
    )
    duplicates = check_unique_combination(
        df, ["key"], F.count_distinct("file").alias("files")
    )
    per_task = duplicates.filter("files = 2").groupBy(F.spark_partition_id()).count()
    sizes = [size for _, size in per_task.collect()]
    assert sum(sizes) == 2000 and max(sizes) < 200


@pytest.fixture
def monthly(spark, tmp_path, many_keys) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "monthly"), "month")


def make_march_punches(spark, ids, days=range(1, 11), **overrides):
    dates = [f"2025-03-{day:02}" for day in days]
    rows = (
        punch(f"{i:03}", punch_apply_date=day, **overrides)
        for i in ids
        for day in dates
    )
    return timesheets.parse_timesheets(building.bronze_timesheets(spark, *rows))


def count_employees_per_file(warehouse, target) -> list[int]:
    files = (pq.ParquetFile(file).read() for file in list_data_files(warehouse, target))
    return [len(file["client_employee_id"].unique()) for file in files]


def test_punches_are_clustered_by_employee_when_month_spans_multiple_tasks(
    spark, monthly
):
    silver.merge_punches(monthly, make_march_punches(spark, range(15)), 1)
    employee_counts = count_employees_per_file(monthly, tables.STG_TIMESHEETS)
    assert len(employee_counts) > 1 and sum(employee_counts) < 15 + len(employee_counts)


def test_overwrite_moves_most_files_and_recovers_from_crashes(
    spark, warehouse, monkeypatch
):
    target = tables.REFRESHED_DAYS
    move = Folder.move
    write = Warehouse._write
    row_counts = []
    df = spark.range(0, 40, 1, 4).selectExpr(
        "string(id) client_employee_id", "2 date_key"
    )
    warehouse.overwrite(target, table(spark, target.schema, [("001", 1)]))

    def spy_write(self, name, path, column, df, mode):
        row_counts.append(df.count())
        write(self, name, path, column, df, mode)

    def move_then_crash(*args):
        move(*args)
        raise building.Crash(target.name)

    monkeypatch.setattr(Warehouse, "_write", spy_write)
    monkeypatch.setattr(Folder, "move", move_then_crash)
    retry = warehouse.finish_interrupted_writes
    for job in (lambda: warehouse.overwrite(target, df), retry, retry):
        with pytest.raises(building.Crash):
            job()
        with pytest.raises(IncompleteWriteError):
            warehouse.read(target)
    retry()
    assert row_counts == [10]
    assert_same_rows(warehouse.read(target), df)


def test_uniqueness_check_colocates_adjacent_keys(spark, many_keys):
    df = spark.range(300).selectExpr("id % 15 AS employee", "id % 150 AS day")
    duplicates = check_unique_combination(df, df.columns)
    employee_partitions = duplicates.select(
        "employee", F.spark_partition_id()
    ).collect()
    assert len(employee_partitions) == 150 and len(set(employee_partitions)) < 15 + 10


def test_update_does_not_count_or_sample_stored_partitions(spark, monthly, monkeypatch):
    employees = building.bronze_employees(spark, building.employee("001"))
    df_class, sampled_files = type(employees), []
    repartition_by_range = df_class.repartitionByRange

    def spy_repartition(df, *args):
        sampled_files.extend(name for name in df.inputFiles() if "work_month=" in name)
        return repartition_by_range(df, *args)

    def refresh(hours: str, loaded_at) -> None:
        row = punch("001", hours_worked=hours, loaded_at=loaded_at)
        silver.refresh_stg_timesheets(
            monthly, building.bronze_timesheets(spark, row), employees
        )
        gold.refresh_fact_attendance(monthly)

    silver.refresh_stg_employees(monthly, employees)
    gold.refresh_dim_employees(monthly, NEXT_LOAD.date())
    gold.refresh_dim_date(monthly)
    refresh("8", FIRST_LOAD)
    monkeypatch.setattr(df_class, "repartitionByRange", spy_repartition)
    refresh("7", NEXT_LOAD)
    assert not sampled_files
    assert_same_rows(
        monthly.read(tables.FACT_ATTENDANCE).select("total_hours_worked"), [(7,)]
    )


def test_bounded_scans_caps_and_restores_codegen_method_limit(spark):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_value = spark.conf.get(conf_key)
    with runtime.bounded_scans(spark):
        assert int(spark.conf.get(conf_key)) <= 8000
    assert spark.conf.get(conf_key) == original_value


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_merge_action_does_not_shuffle_unaffected_rows(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_broadcast)
    before = spark.range(0, 200, 1, 1).selectExpr(
        "nullif(id, 0) AS key", "false AS value"
    )
    after = spark.range(0, 202, 1, 1).selectExpr(
        "nullif(id, 0) AS key", "id < 2 AS value"
    )
    merged_keys = table(
        spark, "key bigint", [(key,) for key in (None, 1, 1, 2, 200, 201)]
    )
    with building.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = with_merge_action(before, after.repartition(2), ["key"], merged_keys)
        tasks = result.select("key", F.spark_partition_id().alias("task")).collect()
    assert (
        sum(size for _, size in Counter(row.task for row in tasks).most_common(2)) > 190
    )
    assert_same_rows(result, with_merge_action(before, after, ["key"]))


def test_fact_is_clustered_by_employee_when_month_spans_multiple_tasks(spark, monthly):
    punches = make_march_punches(spark, range(15))
    employees = punches.select("client_employee_id").distinct()
    gold.refresh_dim_date(monthly)
    gold.build_fact_attendance(
        monthly, punches, employees, monthly.read(tables.DIM_DATE)
    )
    employee_counts = count_employees_per_file(monthly, tables.FACT_ATTENDANCE)
    assert len(employee_counts) > 1 and sum(employee_counts) < 15 + len(employee_counts)
    assert monthly.read(tables.FACT_ATTENDANCE).count() == 150
