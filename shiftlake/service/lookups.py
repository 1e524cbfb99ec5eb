"""Per-employee lookups, implemented as joins to handle any number of requests."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.operators.joins import join_on, large, measured
from shiftlake.operators.merge import union_all
from shiftlake.operators.paging import with_page_defaults
from shiftlake.operators.running import split_into_counted_chunks, running_count
from shiftlake.runtime import checkpoint
from shiftlake.schemas import BIGINT, EMPLOYEE_ID, PUNCH_KEY


def find_employee(employees: DataFrame, employee_id: str) -> DataFrame:
    """Return the employee with this exact id, active or not, or no rows if there is no match."""
    return employees.filter(F.col(EMPLOYEE_ID) == employee_id)


def lookup_employees(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``is_found`` and the employee's columns (null if not found) for each request."""
    employees_by_id = employees.select(EMPLOYEE_ID, F.struct("*").alias("employee"))
    return join_on(requests, employees_by_id, [EMPLOYEE_ID], "left").select(
        "request_id", F.col("employee").isNotNull().alias("is_found"), "employee.*"
    )


def employee_timesheets(punches: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, return a page of the employee's punches in a date range, newest first.

    ``status`` is 'invalid' for invalid page parameters, 'not_found' if the employee has no punches
    on any date, and 'ok' otherwise. A request with no results gets a single row with ``row_no`` 0.

    Each employee's punch keys are numbered once. Date ranges and pages then map to ranges of row
    numbers, so a request joins only to the punches it returns. Joining on the id alone would fan
    out each request for a hot key, such as a shared badge, to all of its punches. Full rows are
    fetched last, only for the keys on the requested pages. ``punches`` only needs to cover the
    requested employees.
    """
    chunked_keys = split_into_counted_chunks(
        punches.select(*PUNCH_KEY), [EMPLOYEE_ID], PUNCH_KEY[1:]
    )
    numbered_keys = chunked_keys.scan(number=running_count()).result()
    counts = _counts_at_bounds(chunked_keys.rows, requests)

    status = (
        F.when(~F.col("is_valid_page"), "invalid")
        .when(F.col("through_end").isNull(), "not_found")
        .otherwise("ok")
    )
    total = F.greatest(F.col("through_end") - F.col("before_start"), F.lit(0))
    offset = (F.col("page_no").cast(BIGINT) - 1) * F.col("page_size")
    row_numbers = F.sequence(offset + 1, F.least("total", offset + F.col("page_size")))
    requested_rows = (
        join_on(with_page_defaults(requests), counts, ["request_id"], "left")
        .withColumn("status", status)
        .withColumn("total", F.when(F.col("status") == "ok", total))
        .withColumn(
            "row_no", F.explode_outer(F.when(offset < F.col("total"), row_numbers))
        )
        .withColumn("number", F.col("through_end") + 1 - F.col("row_no"))
    )
    page_keys = checkpoint(
        join_on(requested_rows, large(numbered_keys), [EMPLOYEE_ID, "number"], "left")
    )
    page_punches = join_on(
        punches, measured(page_keys.select(*PUNCH_KEY)), PUNCH_KEY, "left_semi"
    )
    punches_by_key = page_punches.select(*PUNCH_KEY, F.struct("*").alias("punch"))
    return join_on(page_keys, large(punches_by_key), PUNCH_KEY, "left").select(
        "request_id",
        F.zeroifnull("row_no").alias("row_no"),
        "status",
        "total",
        "punch.*",
    )


def _counts_at_bounds(punches: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the employee's punches before each request's start date and through its end date.

    Requests for employees with no punches are omitted.
    """
    # Include the max date as a bound so a range that ends before the first punch still gets a row.
    max_date = F.lit(date.max.isoformat()).cast("date")
    bounds = requests.select(
        "request_id",
        EMPLOYEE_ID,
        F.date_sub("start_date", 1).alias("before_start"),
        F.coalesce("end_date", max_date).alias("through_end"),
        max_date.alias("ever"),
    ).unpivot(["request_id", EMPLOYEE_ID], None, "bound", "punch_apply_date")
    # Aggregate to one row per employee and date to limit the size of each window partition.
    daily_key = PUNCH_KEY[:2]
    running_window = Window.partitionBy(EMPLOYEE_ID).orderBy("punch_apply_date")
    cumulative_counts = (
        union_all([punches, bounds])
        .groupBy(*daily_key)
        .agg(F.sum(F.count("punch_in_datetime")).over(running_window).alias("punches"))
    )
    request_counts = (
        join_on(bounds, large(cumulative_counts), daily_key, nulls_match=True)
        .groupBy("request_id")
        .agg(
            *(
                F.max(F.when(F.col("bound") == name, F.col("punches"))).alias(name)
                for name in ("before_start", "through_end", "ever")
            )
        )
    )
    return request_counts.filter(F.col("ever") > 0).drop("ever")
