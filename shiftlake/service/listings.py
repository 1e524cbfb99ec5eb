"""Filtered, paginated listings of employees and punches.

Filters set to None or '' are ignored. Text filters are case-insensitive substring matches and
support wildcards.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shiftlake.functions.text import matches_search
from shiftlake.operators.merge import union_all
from shiftlake.operators.paging import (
    Page,
    get_page,
    get_requested_pages,
    with_page_defaults,
)
from shiftlake.operators.running import CHUNK, split_into_counted_chunks
from shiftlake.schemas import EMPLOYEE_ID

SEARCHED_COLUMNS = ("fullname", "work_email", EMPLOYEE_ID, "job_title")

# Maximum listing requests per table scan. Each request adds a predicate to the query plan.
LISTINGS_PER_PASS = 100


class NoTimesheets(LookupError):
    """Raised when an employee has no punches at all, not just none in the requested range."""


@dataclass(frozen=True)
class Listing:
    """One page of matching rows and the total count across all pages."""

    total: int
    page: Page
    rows: DataFrame


def employee_filter(
    department: str | None = None,
    is_active: bool | None = None,
    search: str | None = None,
) -> Column:
    """Combine employee filters into one predicate. A null status is neither active nor inactive."""
    predicate = _department_filter(department)
    if is_active is not None:
        predicate &= F.col("is_active") == is_active
    if search:
        search_predicate = F.lit(False)
        for name in SEARCHED_COLUMNS:
            search_predicate |= matches_search(F.col(name), search)
        predicate &= search_predicate
    return predicate


def timesheet_filter(
    employee_id: str | None = None,
    start: date | None = None,
    end: date | None = None,
    department: str | None = None,
) -> Column:
    """Combine punch filters into one predicate. Both work date bounds are inclusive."""
    predicate = F.lit(True)
    if employee_id:
        predicate &= F.col(EMPLOYEE_ID) == employee_id
    if start:
        predicate &= F.col("punch_apply_date") >= start
    if end:
        predicate &= F.col("punch_apply_date") <= end
    return predicate & _department_filter(department)


def list_employees(employees: DataFrame, page: Page = Page(), **filters) -> Listing:
    """Return one page of employees matching ``employee_filter(**filters)``, ordered by id."""
    return _build_listing(
        employees.filter(employee_filter(**filters)), _order_by_id(), page
    )


def list_timesheets(punches: DataFrame, page: Page = Page(), **filters) -> Listing:
    """Return one page of punches matching ``timesheet_filter(**filters)``, newest first."""
    return _build_listing(
        punches.filter(timesheet_filter(**filters)), _newest_first(), page
    )


def list_employee_timesheets(
    punches: DataFrame,
    employee_id: str,
    page: Page = Page(),
    start: date | None = None,
    end: date | None = None,
) -> Listing:
    """Return one page of an employee's punches. Raise ``NoTimesheets`` if they have none at all."""
    employee_punches = punches.filter(F.col(EMPLOYEE_ID) == employee_id)
    listing = list_timesheets(employee_punches, page, start=start, end=end)
    if listing.total == 0 and employee_punches.isEmpty():
        raise NoTimesheets(employee_id)
    return listing


def get_employee_pages(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a page per employee listing request; see ``get_requested_pages`` for the columns."""
    return _get_listing_pages(
        split_into_counted_chunks(employees, [], _order_by_id()).rows,
        CHUNK,
        _order_by_id(),
        requests,
        lambda request: employee_filter(
            request.department_text, request.is_active, request.search_text
        ),
    )


def get_timesheet_pages(
    punches: DataFrame,
    requests: DataFrame,
    read_by_dates: Callable[[list], DataFrame] | None = None,
) -> DataFrame:
    """Return a page per punch listing request; see ``get_requested_pages`` for the columns.

    Pass ``read_by_dates`` if the punches for given work dates can be read more efficiently than
    by filtering ``punches``.
    """
    return _get_listing_pages(
        punches,
        "punch_apply_date",
        _newest_first(),
        requests,
        lambda request: timesheet_filter(
            request.client_employee_id,
            request.start_date,
            request.end_date,
            request.department_text,
        ),
        descending=True,
        read_sections=read_by_dates,
    )


def _get_listing_pages(
    rows: DataFrame,
    partition_column: str,
    order: Sequence[Column],
    requests: DataFrame,
    build_filter: Callable[[Row], Column],
    **paging_options,
) -> DataFrame:
    """Fetch the requested pages in batches. Requests with invalid page parameters yield no rows."""
    valid_requests = (
        with_page_defaults(requests).filter("is_valid_page").toLocalIterator()
    )
    results = []
    for batch in batched(valid_requests, LISTINGS_PER_PASS):
        pages = {
            row.request_id: (build_filter(row), Page(row.page_no, row.page_size))
            for row in batch
        }
        results.append(
            get_requested_pages(rows, partition_column, order, pages, **paging_options)
        )
    return union_all(
        results or [get_requested_pages(rows.limit(0), partition_column, order, {})]
    )


def _build_listing(matches: DataFrame, order: Sequence[Column], page: Page) -> Listing:
    return Listing(matches.count(), page, get_page(matches, order, page))


def _department_filter(department: str | None) -> Column:
    return (
        matches_search(F.col("department_name"), department)
        if department
        else F.lit(True)
    )


def _order_by_id() -> list[Column]:
    return [F.asc_nulls_last(EMPLOYEE_ID)]


def _newest_first() -> list[Column]:
    return [F.desc("punch_apply_date"), F.desc("punch_in_datetime"), *_order_by_id()]
