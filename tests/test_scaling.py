"""Test the query plans and skew handling that jobs need for hot keys and large tables."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shiftlake.audits import buddy_punching
from shiftlake.audits.buddy_punching import buddy_punch_pairs
from shiftlake.models.timesheets import stg_timesheets
from shiftlake.operators import joins
from shiftlake.operators.paging import Page
from shiftlake.plain_sql import plain_sql
from shiftlake.runtime import checkpoint
from shiftlake.schemas import LIST_REQUESTS, LOOKUP_REQUESTS, STG_TIMESHEETS
from shiftlake.service import summaries
from shiftlake.service.listings import get_timesheet_pages, list_timesheets
from shiftlake.sources import tables
from shiftlake.sources.layers import DerivedLayers, StoredLayers, repartition_if_small
from tests.building import TINY_PARTITIONS_CONF, settings, table
from tests.comparing import assert_matches_sql

# Adaptive query execution (AQE) skew thresholds, scaled down for a few thousand rows.
LOW_SKEW_THRESHOLD_CONF = TINY_PARTITIONS_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def executed_plan(capsys):
    def execute_and_explain(df) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return execute_and_explain


def test_skew_join_splits_hot_key_when_employees_cannot_be_broadcast(
    spark, awkward_dir, executed_plan
):
    layers = DerivedLayers(spark, awkward_dir)
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        punches = checkpoint(layers.bronze_timesheets().repartition(8))
        assert "skew=true" in executed_plan(
            stg_timesheets(punches, layers.bronze_employees())
        )


def test_fact_plan_parses_once_pre_aggregates_and_avoids_python_udfs(
    spark, small_dir, executed_plan
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = executed_plan(DerivedLayers(spark, small_dir).fact_attendance())
    assert plan.count("as decimal(5,2))") == 1
    assert "partial_max" in plan and "partial_count" in plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_parser_codegen_stays_below_jit_method_size_limit(spark, small_dir, capsys):
    """The JVM does not JIT-compile methods over 8000 bytes, making parsing three times slower."""
    layers = DerivedLayers(spark, small_dir)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for model in ("stg_timesheets", "dim_employees", "fact_attendance"):
            layers[model].explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_listing_prunes_partitions_and_avoids_full_sort(
    spark, awkward_dir, warehouse, executed_plan
):
    punches = DerivedLayers(spark, awkward_dir).stg_timesheets()
    warehouse.replace_periods(tables.STG_TIMESHEETS, punches)
    march_punches = warehouse.read_days(
        tables.STG_TIMESHEETS, date(2025, 3, 2), date(2025, 3, 9)
    )
    plan = executed_plan(
        list_timesheets(march_punches, Page(2, 10), employee_id="007").rows
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "EqualTo(client_employee_id,007)" in plan
    assert ">= 2025-03-02" in plan.partition("PartitionFilters")[2].splitlines()[0]


def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, executed_plan, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    for row_count, strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        joined = joins.join_on(
            spark.range(99), joins.measured(spark.range(row_count)), ["id"]
        )
        assert strategy in executed_plan(joined)


def test_input_with_many_splits_is_not_repartitioned(spark, small_dir):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        bronze = DerivedLayers(spark, small_dir).bronze_timesheets()
        assert repartition_if_small(bronze) is bronze


@pytest.mark.parametrize(
    ("data", "crowded_above"), [("awkward_dir", 2), ("small_dir", 1)]
)
def test_isolating_skewed_days_preserves_all_buddy_pairs(
    request, spark, data, crowded_above
):
    data_dir = request.getfixturevalue(data)
    punches = DerivedLayers(spark, data_dir).stg_timesheets()
    pairs = buddy_punch_pairs(punches, crowded_above=crowded_above)
    assert not pairs.isEmpty()
    assert_matches_sql(pairs, plain_sql("buddy_punch_pairs"), data_dir)


def test_pagination_reads_only_requested_days_and_ids(
    spark, awkward_dir, warehouse, executed_plan
):
    warehouse.replace_periods(
        tables.STG_TIMESHEETS, DerivedLayers(spark, awkward_dir).stg_timesheets()
    )
    layers, days_read = StoredLayers(warehouse), []
    requests_df = table(
        spark,
        LIST_REQUESTS,
        [{"request_id": 1, "client_employee_id": "007", "page_size": 1}],
    )

    def spy_punches_on(days):
        days_read.extend(days)
        return layers.punches_on(days)

    [page_row] = get_timesheet_pages(
        layers.stg_timesheets(), requests_df, spy_punches_on
    ).collect()
    assert days_read == [page_row.punch_apply_date]
    [input_file] = layers.punches_on(days_read).inputFiles()
    assert f"work_day={page_row.punch_apply_date}" in input_file
    plan = executed_plan(layers.punches_of(requests_df))
    assert "BroadcastHashJoin LeftSemi" in plan and "ENSURE_REQUIREMENTS" not in plan


@pytest.fixture
def largest_shares(monkeypatch, tiny_partitions):
    """Record the largest partition's share of rows for each salted join in the patched modules."""
    shares = []

    def spy_salted_join(*args):
        joined = joins.salted_join(*args)
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
        shares.append(max(partition_sizes) / sum(partition_sizes))
        return joined

    for module in (summaries, buddy_punching):
        monkeypatch.setattr(module, "salted_join", spy_salted_join)
    return shares


def test_salting_distributes_two_hot_keys_across_partitions(spark, largest_shares):
    def make_punch(employee_id: str, day: int, minute: int) -> dict:
        punch_time = datetime(2025, 3, 1) + timedelta(days=day, minutes=minute)
        time_fields = dict.fromkeys(
            ["punch_in_datetime", "punch_out_datetime"], punch_time
        )
        return {
            "client_employee_id": employee_id,
            "department_id": "1",
            "punch_apply_date": punch_time.date(),
            **time_fields,
        }

    rows = [
        make_punch(employee_id, day, minute)
        for employee_id in "ab"
        for day in range(30)
        for minute in range(20)
    ]
    punches = table(spark, STG_TIMESHEETS, rows)
    start_dates = [date(2024, 6, 1) + timedelta(days) for days in range(300)]
    requests_df = table(
        spark,
        LOOKUP_REQUESTS,
        [
            {"client_employee_id": employee_id, "start_date": start}
            for employee_id in "ab"
            for start in start_dates
        ],
    )
    assert (
        summaries.get_requested_summaries(punches, requests_df)
        .filter("is_found")
        .count()
        == 600
    )
    assert buddy_punch_pairs(punches, crowded_above=1).first().shared_days == 30
    assert len(largest_shares) == 3 and max(largest_shares) < 0.3
