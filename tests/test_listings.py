"""Tests for single listing requests. Batch requests are checked against reference SQL elsewhere."""

from datetime import date

import pytest

from shiftlake.models.timesheets import parse_timesheets
from shiftlake.operators.paging import Page
from shiftlake.plain_sql import plain_sql
from shiftlake.schemas import LIST_REQUESTS
from shiftlake.service import listings, queries
from tests.building import bronze_timesheets, punch, table
from tests.comparing import assert_matches_sql


@pytest.fixture
def punches(spark):
    rows = [
        punch(emp_id, f"2025-03-0{day}")
        for day in range(1, 6)
        for emp_id in ("002", "001")
    ]
    return parse_timesheets(bronze_timesheets(spark, *rows))


@pytest.mark.parametrize(("number", "size"), [(0, 50), (1, 0), (1, 101)])
def test_pages_out_of_bounds_are_rejected(number, size):
    with pytest.raises(ValueError):
        Page(number, size)


def test_pages_are_sorted_by_date_descending_then_employee_id(punches):
    listing = listings.list_timesheets(
        punches, Page(2, 3), end=date(2025, 3, 4), department=""
    )
    actual = [
        (row.punch_apply_date.day, row.client_employee_id)
        for row in listing.rows.collect()
    ]
    assert (listing.total, actual) == (8, [(3, "002"), (2, "001"), (2, "002")])


def test_empty_date_range_returns_no_rows_but_employee_without_punches_raises(punches):
    assert (
        listings.list_employee_timesheets(punches, "001", start=date(2025, 4, 1)).total
        == 0
    )
    with pytest.raises(listings.NoTimesheets):
        listings.list_employee_timesheets(punches, "1")


def test_empty_request_table_returns_no_rows(spark, punches):
    result = listings.get_timesheet_pages(punches, table(spark, LIST_REQUESTS, []))
    assert result.columns == ["request_id", "row_no", "total", *punches.columns]
    assert result.isEmpty()


def test_requests_split_across_passes_match_reference_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(listings, "LISTINGS_PER_PASS", 12)
    result = queries.list_employees(spark, awkward_dir)
    assert_matches_sql(result, plain_sql("list_employees"), awkward_dir)
