"""File discovery, layout detection and validation for the sites' CSV export drop folder."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cache
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.filesystem import Folder
from shiftlake.functions.delimited import COMMA, split_fields
from shiftlake.functions.text import text_array
from shiftlake.operators.joins import join_on
from shiftlake.operators.merge import union_all
from shiftlake.runtime import Store, checkpoint, local_table
from shiftlake.schemas import (
    BIGINT,
    EMPLOYEE_FIELDS,
    TEXT,
    TEXT_LIST,
    TIMESHEET_FIELDS,
    TIMESTAMP_NTZ,
    columns,
)
from shiftlake.sources import tables
from shiftlake.sources.csv_files import LargeFiles, SmallFiles, read_failure

# Files above this size are split across tasks; smaller files are parsed whole.
SPLIT_ABOVE_BYTES = 8 * 2**20
# Number of file names handled at a time on the driver and passed to a single read.
FILES_PER_BATCH = 50_000

_LISTING = columns(
    file_name=TEXT, table_name=TEXT, size=BIGINT, delivered_at=TIMESTAMP_NTZ
)


@dataclass(frozen=True)
class Feed:
    """An export type: its name in ``processed_files``, file glob, columns and target table."""

    name: str
    pattern: str
    fields: tuple[str, ...]
    table: tables.BatchLogTable


FEEDS = (
    Feed(
        "bronze.employees", "employee_*.csv", EMPLOYEE_FIELDS, tables.BRONZE_EMPLOYEES
    ),
    Feed(
        "bronze.timesheets",
        "timesheet_*.csv",
        TIMESHEET_FIELDS,
        tables.BRONZE_TIMESHEETS,
    ),
)


class DroppedFile(NamedTuple):
    """An input file. ``table_name`` is the name of its feed."""

    file_name: str
    table_name: str
    size: int


def batch_files(
    files: DataFrame, size: int = FILES_PER_BATCH
) -> Iterator[Sequence[DroppedFile]]:
    """Yield batches of files sorted by name. An empty listing yields one empty batch."""
    listing = files.select(*DroppedFile._fields)
    if len(first_rows := listing.take(size + 1)) <= size:
        yield sorted(map(DroppedFile._make, first_rows))
    else:
        sorted_listing = checkpoint(listing.orderBy("file_name"))
        yield from batched(
            map(DroppedFile._make, sorted_listing.toLocalIterator()), size
        )


@dataclass(frozen=True)
class InspectionResult:
    """Validation results and parsed records from a full read of a batch of files.

    ``verdicts`` has one row per file with ``record_count``, ``bad_records``, an error message in
    ``cause``, and an error code in ``fault``: 'missing' (removed after listing), 'unreadable',
    'bad_encoding' (not UTF-8), 'no_header', 'bad_header' (an unknown or duplicate column name),
    'bad_row' (a record whose field count differs from the header's), or null for a valid file.
    """

    verdicts: DataFrame
    records: DataFrame

    def sound_files(self) -> DataFrame:
        return self.verdicts.filter(F.col("fault").isNull())

    def bad_files(self) -> DataFrame:
        return self.verdicts.dropna(subset="fault").select(
            *tables.BAD_FILES.schema.names
        )

    def rows_of(self, feed: Feed) -> DataFrame:
        """Return the records of the feed's valid files in its schema, plus ``source_file``.

        Fields are mapped by header name. An empty field is '' and a missing column is null.
        """
        field_indexes = F.transform(
            text_array(feed.fields),
            lambda name: F.array_position("header", name).cast("int") - 1,
        )
        feed_files = self.sound_files().filter(F.col("table_name") == feed.name)
        # Safe to broadcast: one row per file in a bounded batch, regardless of the record count.
        mappings = F.broadcast(
            feed_files.select("file_name", field_indexes.alias("places"))
        )
        return join_on(self.records, mappings, ["file_name"]).selectExpr(
            *(
                f"get(fields, places[{i}]) AS {name}"
                for i, name in enumerate(feed.fields)
            ),
            "file_name AS source_file",
        )


@dataclass(frozen=True)
class DropFolder:
    """A landing folder. Files must be delivered atomically and not modified during a load."""

    spark: SparkSession
    path: str
    split_above: int = SPLIT_ABOVE_BYTES

    def files(self, with_subfolders: bool = True) -> DataFrame:
        """List the current files: ``file_name``, ``size``, ``delivered_at`` and ``table_name``.

        ``table_name`` is the feed name, or null if the file is in a subfolder or matches no feed.
        Large listings are checkpointed to the shared folder one page at a time.
        """
        pages = batched(self._walk("", with_subfolders), FILES_PER_BATCH)
        first_page = local_table(self.spark, next(pages, ()), _LISTING)
        return union_all(
            [
                first_page,
                *(
                    checkpoint(local_table(self.spark, page, _LISTING))
                    for page in pages
                ),
            ]
        )

    def input_files(self) -> DataFrame:
        return self.files(with_subfolders=False).dropna(subset="table_name")

    def layouts(self, files: DataFrame) -> DataFrame:
        """Return each input file's delimiter, header, and missing and unknown column counts."""

        def detect_layouts(batch: Sequence[DroppedFile]) -> DataFrame:
            first_lines = union_all(
                reader.first_lines() for reader in self._readers(batch)
            )
            headers = first_lines.withColumnRenamed("first_line", "record")
            return self._described(batch, headers.select("*", _fields()))

        return union_all(
            checkpoint(detect_layouts(batch)) for batch in batch_files(files)
        ).select(
            "file_name",
            "table_name",
            "delimiter",
            "header",
            "missing_columns",
            "unknown_columns",
        )

    def inspect(self, files: Sequence[DroppedFile], store: Store) -> InspectionResult:
        """Read and validate each file as a whole. ``store`` materializes reused DataFrames."""
        readers = list(self._readers(files))
        raw_records = union_all(reader.records(store) for reader in readers)
        parsed = store(raw_records.select("*", _fields()).drop("record"))
        records = parsed.filter("NOT is_header").select("file_name", "fields")
        width_counts = records.groupBy(
            "file_name", F.array_size("fields").alias("width")
        ).count()

        layouts = self._described(files, parsed.filter("is_header"))
        results = store(
            _validate_files(join_on(layouts, width_counts, ["file_name"], "left"))
        )
        missing = set().union(*(reader.gone for reader in readers))
        return InspectionResult(
            self._with_read_failures(results, missing, store), records
        )

    def _with_read_failures(
        self, results: DataFrame, missing: set[str], store: Store
    ) -> DataFrame:
        """Add read errors for files that yielded no header. Files in ``missing`` are not opened."""

        def get_read_error(name: str, size: int) -> OSError | None:
            if name not in missing:
                return read_failure(self.spark, self.path, name, size)
            # Match the error message for a file that is removed later, during the read.
            return FileNotFoundError(
                f"java.io.FileNotFoundException: File {self.path}/{name} does not exist"
            )

        headerless_files = (
            results.filter("is_utf8 IS NULL").select("file_name", "size").collect()
        )
        failures = [
            (
                name,
                "missing" if isinstance(error, FileNotFoundError) else "unreadable",
                str(error),
            )
            for name, size in headerless_files
            if (error := get_read_error(name, size))
        ]
        if not failures:
            return results
        failed = local_table(
            self.spark, failures, columns(file_name=TEXT, fault=TEXT, cause=TEXT)
        )
        return store(union_all([results.join(failed, "file_name", "anti"), failed]))

    def _walk(self, prefix: str, with_subfolders: bool) -> Iterator[tuple]:
        for entry in Folder(self.spark, f"{self.path}/{prefix}").entries():
            if not entry.is_folder:
                matches = (
                    feed.name for feed in FEEDS if fnmatchcase(entry.name, feed.pattern)
                )
                feed_name = None if prefix else next(matches, None)
                yield prefix + entry.name, feed_name, entry.size, entry.modified_at
            elif with_subfolders:
                yield from self._walk(f"{prefix}{entry.name}/", with_subfolders)

    def _readers(
        self, files: Sequence[DroppedFile]
    ) -> Iterator[SmallFiles | LargeFiles]:
        small_files = [
            file.file_name for file in files if file.size <= self.split_above
        ]
        large_files = [file.file_name for file in files if file.size > self.split_above]
        yield SmallFiles(self.spark, self.path, small_files)
        if large_files:
            yield LargeFiles(self.spark, self.path, large_files)

    def _described(self, files: Sequence[DroppedFile], headers: DataFrame) -> DataFrame:
        """Derive each file's layout from its header fields. An empty file has an empty header."""
        names = F.transform("fields", lambda name: F.lower(F.trim(name)))
        expected_columns = F.create_map(
            *(
                part
                for feed in FEEDS
                for part in (F.lit(feed.name), text_array(feed.fields))
            )
        )[F.col("table_name")]
        unknown_columns = F.filter(
            "header", lambda name: ~F.array_contains(expected_columns, name)
        )
        listing = local_table(self.spark, files, _LISTING[: len(DroppedFile._fields)])
        return (
            join_on(listing, headers, ["file_name"], "left")
            .withColumn("header", F.coalesce(names, F.array().cast(TEXT_LIST)))
            .withColumn(
                "missing_columns", F.size(F.array_except(expected_columns, "header"))
            )
            .withColumn("unknown_columns", F.size(unknown_columns))
            .fillna({"delimiter": COMMA})
        )


def _validate_files(width_counts: DataFrame) -> DataFrame:
    """Validate each file using its layout and its record ``count`` per ``width`` (field count)."""
    header = F.col("header")
    bad_row_count = F.sum(
        F.when(~F.col("width").eqNullSafe(F.size(header)), F.col("count"))
    )
    has_bad_header = (F.col("unknown_columns") > 0) | (
        F.array_distinct(header) != header
    )

    def build_error(code: str, template: str, *args: Column) -> Column:
        return F.array(F.lit(code), F.format_string(template, *args))

    error = (
        F.when(
            ~F.col("is_utf8"),
            build_error("bad_encoding", "the bytes are not valid UTF-8"),
        )
        .when(F.size(header) == 0, build_error("no_header", "the first line is empty"))
        .when(
            has_bad_header,
            build_error(
                "bad_header", "an unknown or repeated name among %s", header.cast(TEXT)
            ),
        )
        .when(
            bad_row_count > 0,
            build_error(
                "bad_row",
                "%d records do not have %d fields",
                bad_row_count,
                F.size(header),
            ),
        )
    )
    return width_counts.groupBy(
        *DroppedFile._fields, "is_utf8", "header", "unknown_columns"
    ).agg(
        F.zeroifnull(F.sum("count")).alias("record_count"),
        F.when(error[0] == "bad_row", bad_row_count).alias("bad_records"),
        error[0].alias("fault"),
        error[1].alias("cause"),
    )


@cache
def _fields() -> Column:
    """Split ``record`` into fields, returning null for an empty first line."""
    record = F.col("record")
    return F.when(record != "", split_fields(record, F.col("delimiter"))).alias(
        "fields"
    )
