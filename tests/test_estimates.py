"""Tests that compare approximate aggregations with exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest

from shiftlake.attendance import queries as attendance
from shiftlake.plain_sql import plain_sql
from shiftlake.quality import queries as quality
from tests.comparing import connect_duckdb


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, statement_name: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(
            f"WITH given AS ({plain_sql(statement_name)}) {query}"
        ).fetchall()


def test_rolling_workers(spark, data_dir):
    query = """
        SELECT d.department_name, d.work_date, count(*) FILTER (f.work_date = d.work_date),
            count(DISTINCT client_employee_id)
        FROM (SELECT DISTINCT department_name, work_date FROM given) d
        JOIN given f ON f.department_name IS NOT DISTINCT FROM d.department_name
            AND d.work_date - f.work_date BETWEEN 0 AND 27
        GROUP BY d.department_name, d.work_date"""
    exact = {
        row[:2]: row[2:] for row in run_exact_query(data_dir, "dated_attendance", query)
    }
    estimated = attendance.approx_rolling_workers(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for department, day, daily_workers, rolling_workers in estimated:
        assert daily_workers == exact[department, day][0]
        assert rolling_workers == pytest.approx(exact[department, day][1], rel=0.03)


def test_arrival_quantiles(spark, data_dir):
    query = """
        SELECT department_name,
            list_sort(list(epoch_us(punch_in_datetime - scheduled_start_datetime) / 1e6))
        FROM given WHERE scheduled_start_datetime IS NOT NULL GROUP BY ALL"""
    exact = dict(run_exact_query(data_dir, "stg_timesheets", query))
    estimated = attendance.approx_arrival_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for department, punch_count, late_count, *quantiles in estimated:
        offsets = exact[department]
        assert (punch_count, late_count) == (
            len(offsets),
            sum(offset > 300 for offset in offsets),
        )
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(offsets, value) + 1
            max_rank = bisect_right(offsets, value)
            tol = 0.005 * punch_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= prob * punch_count <= max_rank + tol
            )


def test_column_profiles(spark, data_dir):
    profiles = quality.profile_bronze_columns(spark, data_dir).collect()
    assert len(profiles) == 48
    with connect_duckdb(data_dir) as conn:
        for table, column, *counts, approx_distinct in profiles:
            *exact_counts, exact_distinct = conn.sql(
                f"""SELECT count(*), count(*) - count(v), count(*) FILTER (v = ''),
                    count(*) FILTER (v = '[NULL]'), max(length(v)), count(DISTINCT v)
                FROM (SELECT {column} AS v FROM {table})"""
            ).fetchall()[0]
            assert counts == exact_counts
            assert approx_distinct == pytest.approx(exact_distinct, rel=0.04)
