"""Paginate an ordered table, for a single request or a batch of requests with different filters."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.operators.joins import join_on
from shiftlake.operators.running import CHUNK, split_into_counted_chunks, running_count
from shiftlake.runtime import checkpoint, local_table
from shiftlake.schemas import BIGINT, columns

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 100


@dataclass(frozen=True)
class Page:
    """A 1-based page number and a page size."""

    number: int = 1
    size: int = DEFAULT_PAGE_SIZE

    def __post_init__(self):
        if self.number < 1:
            raise ValueError(f"pages are counted from 1, not {self.number}")
        if not 1 <= self.size <= MAX_PAGE_SIZE:
            raise ValueError(f"a page holds 1 to {MAX_PAGE_SIZE} rows, not {self.size}")

    @property
    def offset(self) -> int:
        return (self.number - 1) * self.size


def with_page_defaults(requests: DataFrame) -> DataFrame:
    """Fill in default ``page_no`` and ``page_size``, and add an ``is_valid_page`` bounds check."""
    is_valid = (F.col("page_no") >= 1) & F.col("page_size").between(1, MAX_PAGE_SIZE)
    filled = requests.fillna({"page_no": 1, "page_size": DEFAULT_PAGE_SIZE})
    return filled.withColumn("is_valid_page", is_valid)


def get_page(rows: DataFrame, order: Sequence[Column], page: Page) -> DataFrame:
    """Return one page. Spark runs this as a top-k query, avoiding a full sort."""
    return rows.orderBy(*order).offset(page.offset).limit(page.size)


def get_requested_pages(
    rows: DataFrame,
    section: str,
    order: Sequence[Column],
    requests: Mapping[int, tuple[Column, Page]],
    descending: bool = False,
    read_sections: Callable[[list], DataFrame] | None = None,
) -> DataFrame:
    """For each request id, return the requested page of the rows that match its filter.

    The result has ``request_id``, ``row_no`` (position among the matches), ``total`` (match count)
    and the input columns. An empty page is a single row with ``row_no`` 0.

    ``section`` names a column that is monotonic in ``order``, ascending unless ``descending`` is
    set. Match counts per section determine which sections overlap a page. Only those sections are
    re-read (with ``read_sections``, if given) and sorted, regardless of the page offset.
    """
    bounds = local_table(
        rows.sparkSession,
        [
            (request_id, page.offset + 1, page.offset + page.size)
            for request_id, (_, page) in requests.items()
        ],
        columns(request_id=BIGINT, _first=BIGINT, _last=BIGINT),
    )
    matched_request_ids = F.array(
        *(
            F.when(predicate, request_id)
            for request_id, (predicate, _) in requests.items()
        )
    )
    is_match = F.coalesce(
        *(F.when(predicate, True) for predicate, _ in requests.values()), F.lit(False)
    )

    def match_requests(df: DataFrame) -> DataFrame:
        exploded = df.filter(is_match).withColumn(
            "request_id", F.explode(matched_request_ids.cast("array<bigint>"))
        )
        return exploded.dropna(subset="request_id")

    counts = checkpoint(match_requests(rows).groupBy("request_id", section).count())
    request_window = Window.partitionBy("request_id").orderBy(
        F.desc(section) if descending else section
    )
    section_offset = F.sum("count").over(request_window) - F.col("count")
    page_sections = (
        join_on(counts.withColumn("_before", section_offset), bounds, ["request_id"])
        .filter("_before < _last AND _before + count >= _first")
        .drop("count")
    )
    # A page spans at most one section per row, which bounds the size of this collect and broadcast.
    section_rows = page_sections.collect()
    sections = sorted({row[section] for row in section_rows})
    pruned = (
        read_sections(sections)
        if read_sections
        else rows.filter(F.col(section).isin(sections))
    )
    section_lookup = F.broadcast(
        local_table(rows.sparkSession, section_rows, page_sections.schema)
    )
    candidates = join_on(
        match_requests(pruned), section_lookup, ["request_id", section]
    )
    page_rows = (
        _with_section_position(candidates, section, order)
        .withColumn("row_no", F.col("_before") + F.col("_place"))
        .filter("row_no BETWEEN _first AND _last")
    )
    totals = counts.groupBy("request_id").agg(F.sum("count").alias("total"))
    request_totals = join_on(
        bounds.select("request_id"), totals, ["request_id"], "left"
    )
    return join_on(request_totals, page_rows, ["request_id"], "left").select(
        "request_id",
        F.zeroifnull("row_no").alias("row_no"),
        F.zeroifnull("total").alias("total"),
        *rows.drop(CHUNK).columns,
    )


def _with_section_position(
    matches: DataFrame, section: str, order: Sequence[Column]
) -> DataFrame:
    """Add ``_place``, the row number within each request and section.

    Only a chunk is guaranteed to fit in one task, so other sections use a chunked scan.
    """
    keys = ["request_id", section]
    if section == CHUNK:
        chunk_window = Window.partitionBy(*keys).orderBy(*order)
        return matches.withColumn("_place", F.row_number().over(chunk_window))
    return (
        split_into_counted_chunks(checkpoint(matches), keys, order)
        .scan(_place=running_count())
        .result()
    )
