"""Readers for CSV files whose delimiter and column order are detected at read time.

Spark's CSV reader would need one scan per layout. It also cannot distinguish an empty field from a
missing one, and supports multiline records only by assigning each file to a single task. Files are
therefore read as text and parsed with column expressions: small files whole, without a shuffle,
and large files line by line across tasks. Both readers return the same two DataFrames:

- ``first_lines``: (file_name, first_line, delimiter)
- ``records``: (file_name, delimiter, is_header, record). The header row is the first line, and
  also carries the ``is_utf8`` flag for the whole file.

In both readers, a file that cannot be read completely yields no header row and does not affect
other files.

CRLF is normalized to LF, and a byte order mark is preserved in the first line.
"""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.filesystem import Folder, as_os_errors
from shiftlake.functions.delimited import sniff_delimiter, split_fields, split_records
from shiftlake.operators.joins import join_on
from shiftlake.operators.merge import union_all
from shiftlake.runtime import Store, bounded_scans, local_table
from shiftlake.schemas import TEXT, columns
from shiftlake.sources.split_csv import assemble_records

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_MAX_OPEN_FILES = 16
_WILDCARD = re.compile(r"[][{}*?\\]")
_IGNORE_BAD_FILES_OPTIONS = {"ignoreMissingFiles": True, "ignoreCorruptFiles": True}


def source_file_name() -> Column:
    """Return the decoded name of a row's source file. Spark reports it percent-encoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def read_failure(
    spark: SparkSession, folder: str, name: str, size: int
) -> OSError | None:
    """Return the read error for a file that yielded no header, or None if the file is empty.

    ``size`` is the file size in bytes at listing time.
    """
    try:
        Folder(spark, folder).read_first_line(name)
        if not size:
            return None
        with as_os_errors():
            _read_text(spark, [f"{folder}/{name}"]).count()
    except OSError as error:
        return error
    return OSError("the file changed or failed while it was read, but can be read now")


def _read_text(spark: SparkSession, paths: list[str], **options) -> DataFrame:
    """Read the paths as text, escaping glob characters so that they match literally."""
    escaped_paths = [_WILDCARD.sub(r"\\\g<0>", path) for path in paths]
    with bounded_scans(spark):
        return spark.read.load(escaped_paths, "text", **options)


@dataclass(frozen=True)
class _FileBatch:
    """A bounded batch of files from the top level of a folder.

    ``gone`` collects the names of files that were missing at read time.
    """

    spark: SparkSession
    folder: str
    names: Sequence[str]
    gone: set[str] = field(default_factory=set)

    def _scan(self, **options) -> DataFrame:
        # Hadoop cannot address a file that has a colon in its name and needs escaping, so skip it.
        names = {
            n
            for n in self.names
            if not (":" in n and _WILDCARD.search(self.folder + n))
        }
        while True:
            names -= self.gone
            try:
                paths = [f"{self.folder}/{name}" for name in sorted(names)]
                scan = _read_text(
                    self.spark, paths, **options, **_IGNORE_BAD_FILES_OPTIONS
                )
                return scan.withColumn("file_name", source_file_name())
            except AnalysisException:
                # Spark fails on a missing path, so retry with the files that still exist.
                missing_names = names.difference(
                    Folder(self.spark, self.folder).names()
                )
                if not missing_names:
                    raise
                self.gone.update(missing_names)


class SmallFiles(_FileBatch):
    """Reader for files small enough to load as a single row each."""

    def first_lines(self) -> DataFrame:
        return self._texts().select("file_name", "first_line", "delimiter")

    def records(self, store: Store) -> DataFrame:
        body = F.substr("text", F.length("first_line") + 2)
        records = F.array_prepend(
            split_records(body, F.col("delimiter")), F.col("first_line")
        )
        return (
            self._texts()
            .select("*", F.posexplode(records).alias("place", "record"))
            .selectExpr(
                "file_name", "delimiter", "is_utf8", "place = 0 AS is_header", "record"
            )
        )

    def _texts(self) -> DataFrame:
        text = _strip_trailing_cr(F.replace(F.col("value"), F.lit("\r\n"), F.lit("\n")))
        return (
            self._scan(wholetext=True)
            .select(
                "file_name",
                text.alias("text"),
                F.is_valid_utf8("value").alias("is_utf8"),
            )
            .withColumn("first_line", F.substring_index("text", "\n", 1))
            .withColumn("delimiter", sniff_delimiter(F.col("first_line")))
        )


class LargeFiles(_FileBatch):
    """Reader that splits each file across tasks. Files must be larger than a byte order mark."""

    def first_lines(self) -> DataFrame:
        """Read each file's first line on the driver, since Spark cannot skip the later splits."""
        folder = Folder(self.spark, self.folder)

        def read_header(name: str) -> str:
            with suppress(OSError):
                return (
                    folder.read_first_line(name)
                    .decode(errors="replace")
                    .removesuffix("\r")
                )
            return ""

        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            rows = list(zip(self.names, pool.map(read_header, self.names)))
        headers = local_table(
            self.spark, rows, columns(file_name=TEXT, first_line=TEXT)
        )
        return headers.withColumn("delimiter", sniff_delimiter(F.col("first_line")))

    def records(self, store: Store) -> DataFrame:
        metadata = store(self._ends())
        num_fields = F.size(split_fields(F.col("first_line"), F.col("delimiter")))
        dialects = metadata.select(
            "file_name", "delimiter", "ends_in_line_break", num_fields.alias("width")
        )
        lines = join_on(self._lines().drop("bytes", "size"), dialects, ["file_name"])
        headers = metadata.selectExpr(
            "file_name",
            "delimiter",
            "is_utf8",
            "true AS is_header",
            "first_line AS record",
        )
        data_records = assemble_records(lines, store).withColumn(
            "is_header", F.lit(False)
        )
        return union_all([headers, data_records])

    def _lines(self) -> DataFrame:
        return self._scan(lineSep="\n").select(
            "file_name",
            F.col("_metadata.file_block_start").alias("block"),
            # Directly after a file scan, this id follows line order, even if the task is retried.
            F.monotonically_increasing_id().alias("line_no"),
            _strip_trailing_cr(F.col("value")).alias("line"),
            (F.octet_length("value") + 1).alias("bytes"),
            F.col("_metadata.file_size").alias("size"),
        )

    def _ends(self) -> DataFrame:
        """Return each fully read file's first line, delimiter, and UTF-8 and final newline flags.

        The line reader hides a byte order mark and a missing final newline. Both are inferred from
        the file size minus the total line bytes, to which they contribute +3 and -1 respectively.
        Any other difference indicates a partial read.
        """
        lines = self._lines().withColumns(
            {
                "is_utf8": F.is_valid_utf8("line"),
                "line": F.when(F.col("block") == 0, F.col("line")),
            }
        )
        size_diff = F.max("size") - F.sum("bytes")
        header = F.min_by("line", F.struct("block", "line_no"))
        return (
            lines.groupBy("file_name")
            .agg(
                F.concat_ws("", F.when(size_diff > 0, BYTE_ORDER_MARK), header).alias(
                    "first_line"
                ),
                (size_diff % 3 == 0).alias("ends_in_line_break"),
                F.every("is_utf8").alias("is_utf8"),
                size_diff.isin(-1, 0, 2, 3).alias("is_whole"),
            )
            .filter(F.col("is_whole"))
            .withColumn("delimiter", sniff_delimiter(F.col("first_line")))
        )


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
