"""Run the warehouse's jobs and queries from a shell or a scheduler."""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.catalog import named_queries
from shiftlake.filesystem import Folder
from shiftlake.operators.paging import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE, Page
from shiftlake.plans import daily, edits, gold, recovery, redelivery
from shiftlake.quality.suite import ERROR, PASS, worst_status
from shiftlake.schemas import EMPLOYEE_CHANGES, EMPLOYEE_ID
from shiftlake.service import listings, lookups, summaries
from shiftlake.session import build_session
from shiftlake.settings import Policy
from shiftlake.sources import tables
from shiftlake.sources.progress import read_progress
from shiftlake.sources.warehouse import PERIODS, PolicyConflict, Warehouse
from shiftlake.streaming.ingest import stream_ingest


def main(arguments: Sequence[str] | None = None) -> int:
    """The exit code is 1 if a file or a data test failed, or if what was asked for is not found."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shiftlake").setLevel(logging.INFO)
    if options.scratch:
        build_session({"spark.checkpoint.dir": options.scratch})
    return int(options.command(options) is False)


def refresh(options: Namespace) -> bool:
    """Load new files, update the models and test them."""
    job = daily.full_reload if options.full_reload else daily.refresh_warehouse
    warehouse = _resolve_warehouse(options, may_be_new=True)
    report = job(options.folder, warehouse, options.run_time or datetime.now())
    report.files.groupBy("status").count().show()
    _show(warehouse.read(tables.BAD_FILES))
    _show(report.quality.filter(F.col("status") != PASS))
    print(f"punches outside the calendar: {report.waiting_punches}")
    print(f"status: {report.status}")
    return report.status != ERROR


def rebuild(options: Namespace) -> None:
    """Derive silver and gold anew from bronze, keeping edits. Only this may change any rule."""
    warehouse = _open_warehouse(options)
    daily.rebuild_models(
        warehouse, options.as_of, _build_requested_policy(options, warehouse)
    )


def redeliver(options: Namespace) -> bool:
    """Replace the rows of loaded files that have changed since they were loaded."""
    run_time = options.run_time or datetime.now()
    report = redelivery.replace_redelivered_files(
        options.folder, _resolve_warehouse(options), run_time
    )
    _show(report)
    return report.filter(F.col("status") == "failed").isEmpty()


def recover(options: Namespace) -> None:
    """Relax the reading rules for good, and bring in the rejected punches that now pass."""
    recovery.recover_rejected_punches(
        _resolve_warehouse(options), options.separators, options.leading_zeros
    )


def check(options: Namespace) -> bool:
    """Run the data tests on the stored tables."""
    report = daily.check_warehouse(_resolve_warehouse(options))
    _show(report)
    return worst_status(report) != ERROR


def status(options: Namespace) -> None:
    """Show each table's control totals, and how far each model has got."""
    warehouse = _resolve_warehouse(options)
    _show(daily.table_totals(warehouse))
    for model in reversed(daily.MARKED_MODELS):
        for source, mark in read_progress(warehouse, model).marks.items():
            print(f"{model.name} has read {source} up to {mark.loaded_at}")


def extend_calendar(options: Namespace) -> None:
    """Add days to the calendar, and count the punches that were waiting for them."""
    warehouse = _resolve_warehouse(options)
    warehouse.finish_interrupted_writes()
    gold.refresh_dim_date(warehouse, options.start, options.end)
    gold.refresh_fact_attendance(warehouse)


def watch(options: Namespace) -> None:
    """Load files into bronze as they arrive."""
    warehouse = _resolve_warehouse(options, may_be_new=True)
    stream_ingest(options.folder, warehouse, every=options.every).awaitTermination()


def apply_changes(options: Namespace) -> None:
    """Apply a table of create, patch and delete requests, and show those that were refused."""
    warehouse = _resolve_warehouse(options)
    reader = warehouse.spark.read.schema(EMPLOYEE_CHANGES).option("mode", "FAILFAST")
    requests = reader.load(options.requests, options.format)
    edits.apply_employee_changes(warehouse, requests)
    refused = edits.rejected_changes(warehouse).join(
        requests, "request_id", "left_semi"
    )
    _show(refused.select("request_id", "outcome", "reasons"))


def employee(options: Namespace) -> bool:
    """Show one employee."""
    found = lookups.find_employee(
        _resolve_warehouse(options).read(tables.DIM_EMPLOYEES), options.id
    )
    found.show(vertical=True, truncate=False)
    return not found.isEmpty()


def employees(options: Namespace) -> None:
    """Search and page the employees."""
    listing = listings.list_employees(
        _resolve_warehouse(options).read(tables.DIM_EMPLOYEES),
        _parse_page(options),
        department=options.department,
        is_active=options.active,
        search=options.search,
    )
    _show_listing(listing)


def timesheets(options: Namespace) -> bool:
    """Filter and page the clean punches, newest first."""
    listing = listings.list_timesheets(
        _read_punches_in_range(options),
        _parse_page(options),
        employee_id=options.id,
        department=options.department,
    )
    if options.id and not listing.total:
        punches = _resolve_warehouse(options).read(tables.STG_TIMESHEETS)
        if punches.filter(F.col(EMPLOYEE_ID) == options.id).isEmpty():
            print(f"{options.id} has no punches on any date")
            return False
    _show_listing(listing)
    return True


def summary(options: Namespace) -> bool:
    """Summarise one employee's punches."""
    found = summaries.timesheet_summary(_read_punches_in_range(options), options.id)
    _show(found)
    return not found.isEmpty()


def query(options: Namespace) -> None:
    """Run a named query over a warehouse or a folder of raw tables."""
    function = named_queries()[options.name]
    accepted = inspect.signature(function).parameters
    dates = {"as_of": options.as_of, "cutoff": options.cutoff}
    given = {name: day for name, day in dates.items() if day and name in accepted}
    result = function(build_session(), options.warehouse, **given)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _open_warehouse(options: Namespace, may_be_new: bool = False) -> Warehouse:
    """A mistyped path is refused, since it would otherwise pass for an empty warehouse."""
    if not (may_be_new or Folder(build_session(), options.warehouse).exists()):
        raise SystemExit(f"there is no warehouse at {options.warehouse}")
    return Warehouse(build_session(), options.warehouse, options.period)


def _resolve_warehouse(options: Namespace, may_be_new: bool = False) -> Warehouse:
    """Rules on the command line set up a new warehouse, and must agree with an old one's."""
    warehouse = _open_warehouse(options, may_be_new)
    try:
        return replace(warehouse, policy=_build_requested_policy(options, warehouse))
    except PolicyConflict as error:
        raise SystemExit(f"{error}; run rebuild to change that") from error


def _build_requested_policy(options: Namespace, warehouse: Warehouse) -> Policy:
    asked = {"time_separators": options.time_separators, "grace": options.grace_seconds}
    return replace(
        warehouse.policy, **{rule: v for rule, v in asked.items() if v is not None}
    )


def _parse_page(options: Namespace) -> Page:
    try:
        return Page(options.page, options.page_size)
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _read_punches_in_range(options: Namespace) -> DataFrame:
    return _resolve_warehouse(options).read_days(
        tables.STG_TIMESHEETS, options.start, options.end
    )


def _show(rows: DataFrame) -> None:
    rows.show(MAX_PAGE_SIZE, truncate=False)


def _show_listing(listing: listings.Listing) -> None:
    _show(listing.rows)
    print(f"page {listing.page.number} of {listing.total} matches")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shiftlake", description=__doc__)
    parser.add_argument(
        "--scratch", help="a shared folder; default: spark.checkpoint.dir"
    )
    parser.add_argument(
        "--period", choices=PERIODS, default="day", help="of new partitions"
    )
    parser.add_argument(
        "--grace-seconds", type=lambda text: timedelta(seconds=float(text))
    )
    parser.add_argument("--time-separators", help="accepted after a punch's date")
    commands = parser.add_subparsers(required=True, metavar="command")
    day = date.fromisoformat

    def add(command: Callable[[Namespace], bool | None]) -> ArgumentParser:
        own = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        own.add_argument("warehouse")
        own.set_defaults(command=command)
        return own

    def add_range(own: ArgumentParser, required: bool = False) -> None:
        own.add_argument("--start", type=day, required=required)
        own.add_argument("--end", type=day, required=required)

    def add_listing(own: ArgumentParser) -> None:
        own.add_argument("--department")
        own.add_argument("--page", type=int, default=1)
        own.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)

    own = add(refresh)
    own.add_argument("folder", help="the drop folder")
    own.add_argument("--run-time", type=datetime.fromisoformat, help="default: now")
    own.add_argument(
        "--full-reload", action="store_true", help="first empty every layer"
    )

    own = add(redeliver)
    own.add_argument("folder", help="the drop folder")
    own.add_argument("--run-time", type=datetime.fromisoformat, help="default: now")

    own = add(recover)
    own.add_argument("--separators", default="", help="more time separators, such as T")
    own.add_argument(
        "--leading-zeros", action="store_true", help="restore them in badge ids"
    )

    add(rebuild).add_argument("--as-of", type=day, default=date.today())
    add(check)
    add(status)
    add_range(add(extend_calendar), required=True)

    own = add(watch)
    own.add_argument("folder", help="the drop folder")
    own.add_argument("--every", help="such as '1 minute'; default: catch up and stop")

    own = add(apply_changes)
    own.add_argument("requests")
    own.add_argument("--format", choices=("parquet", "json"), default="parquet")

    add(employee).add_argument("id")

    own = add(employees)
    add_listing(own)
    own.add_argument("--search")
    own.add_argument("--active", action=BooleanOptionalAction)

    own = add(timesheets)
    add_listing(own)
    add_range(own)
    own.add_argument("--id")

    own = add(summary)
    own.add_argument("id")
    add_range(own)

    own = add(query)
    own.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of: %(choices)s"
    )
    own.add_argument("--as-of", type=day, default=date.today())
    own.add_argument(
        "--cutoff", type=day, help="where a learned model's training data ends"
    )
    own.add_argument(
        "--output", help="a new folder for the result as Parquet; default: show it"
    )
    return parser
