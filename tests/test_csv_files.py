"""Test both CSV readers against Python's csv module, using synthetic and malformed files."""

import csv
import io
from collections import Counter
from itertools import product
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from shiftlake.filesystem import Folder
from shiftlake.functions.delimited import split_fields
from shiftlake.runtime import scratch_tables
from shiftlake.sources import split_csv
from shiftlake.sources.drop_folder import (
    FEEDS,
    SPLIT_ABOVE_BYTES,
    DropFolder,
    batch_files,
)
from tests.building import drop, settings, table

HEADER = "client_employee_id,pay_code\n"
TIMESHEETS = FEEDS[1]


@pytest.fixture(params=["whole", "split"])
def open_folder(request, spark, tmp_path):
    """Yield a factory that writes files to a DropFolder, which reads them whole or in tiny splits."""
    split_above = SPLIT_ABOVE_BYTES if request.param == "whole" else 3
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "40",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, split_conf if request.param == "split" else {}):
        yield lambda files: DropFolder(
            spark, drop(tmp_path / "drop 100%", files), split_above
        )


def inspect(folder, store):
    [files] = batch_files(folder.input_files())
    return folder.inspect(files, store)


def test_parsing_random_text_matches_csv_module(spark, open_folder):
    rng = Random(3)
    fragments = ['"', '"', '""', ",", ",", "|", "\n", "\r\n", "a", " ", "\\", "é😀"]
    files, expected = {}, Counter()
    for i in range(60):
        name, delimiter = f"timesheet_{i}.csv", ",|"[i % 2]
        body = "".join(rng.choices(fragments, k=rng.randrange(150)))
        files[name] = HEADER.replace(",", delimiter) + body
        records = csv.reader(
            io.StringIO(body.replace("\r\n", "\n")), delimiter=delimiter
        )
        expected.update((name, tuple(fields)) for fields in records if fields)

    folder = open_folder(files)
    with scratch_tables(spark) as store:
        records = inspect(folder, store).records.collect()
    assert Counter((name, tuple(fields)) for name, fields in records) == expected


def test_split_fields_matches_csv_module_for_all_short_records(spark):
    records = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('a|"', repeat=length)
    ]
    records_df = table(spark, "record string", [(record,) for record in records])
    actual = dict(
        records_df.select("record", split_fields(F.col("record"), F.lit("|"))).collect()
    )
    assert actual == {
        record: next(csv.reader([record], delimiter="|")) for record in records
    }


def test_quoted_field_can_span_multiple_splits(spark, open_folder):
    comment = 'line, with "quotes"\n\n' * 40 + "x" * 300
    escaped = comment.replace('"', '""')
    folder = open_folder({"timesheet_1.csv": f'{HEADER}1,"{escaped}"\n2,after'})
    with scratch_tables(spark) as store:
        timesheets_df = inspect(folder, store).rows_of(TIMESHEETS)
        assert dict(
            timesheets_df.select("client_employee_id", "pay_code").collect()
        ) == {
            "1": comment,
            "2": "after",
        }


def test_reports_first_validation_error_per_file(spark, open_folder):
    cases = {
        "sound": (HEADER + '1,"a,b"\n\n2,\n', (2, None, None)),
        "header_only": (HEADER, (0, None, None)),
        "zero_bytes": ("", (0, None, "no_header")),
        "blank_first_line": ("\r\n" + HEADER, (1, None, "no_header")),
        "unknown_name": ("client_employee_id,shoe_size\n1\n", (1, None, "bad_header")),
        "repeated_name": ("pay_code,PAY_CODE\n1,2\n", (1, None, "bad_header")),
        "semicolons": (HEADER.replace(",", ";"), (0, None, "bad_header")),
        "byte_order_mark": ("\N{BYTE ORDER MARK}" + HEADER, (0, None, "bad_header")),
        "short_and_long": (HEADER + "1\n1,2\n1,2,\n \n", (4, 3, "bad_row")),
        "cut_off_in_quote": (HEADER + '1,2\n"3,4\n5,6', (2, 1, "bad_row")),
    }
    folder = open_folder(
        {f"timesheet_{name}.csv": text for name, (text, _) in cases.items()}
    )
    with scratch_tables(spark) as store:
        results = inspect(folder, store).verdicts.collect()
    assert {
        row.file_name: (row.record_count, row.bad_records, row.fault) for row in results
    } == {f"timesheet_{name}.csv": expected for name, (_, expected) in cases.items()}


def test_rejects_non_utf8_file(spark, open_folder):
    folder = open_folder({"timesheet_1.csv": HEADER + "1,café\n"})
    Path(folder.path, "timesheet_2.csv").write_bytes(
        (HEADER + "1,café\n" * 9).encode("latin-1")
    )
    with scratch_tables(spark) as store:
        bad_files = inspect(folder, store).bad_files().collect()
    assert [row[:3] for row in bad_files] == [("timesheet_2.csv", "bad_encoding", None)]


def test_read_failures_are_isolated_per_file_and_report_cause(spark, open_folder):
    """Hadoop's local file system rejects colons in names and verifies checksums of files it wrote."""
    text = HEADER + "1,a\n" * 150
    names = ("sound", "10:00", "gone", "rotten")
    folder = open_folder(
        {f"timesheet_{name}.csv": text for name in names} | {"timesheet_0.csv": ""}
    )
    Folder(spark, folder.path).write_text("timesheet_rotten.csv", text)
    Path(folder.path, "timesheet_rotten.csv").write_text(text[:-2] + "b\n")
    [files] = batch_files(folder.input_files())
    for name in ("gone", "0"):
        Path(folder.path, f"timesheet_{name}.csv").unlink()
    with scratch_tables(spark) as store:
        inspection = folder.inspect(files, store)
        errors = {
            row.file_name: f"{row.fault} {row.cause}"
            for row in inspection.bad_files().collect()
        }
        assert inspection.rows_of(TIMESHEETS).count() == 150
    assert {name: error.partition(":")[0] for name, error in errors.items()} == {
        "timesheet_10:00.csv": "unreadable java.net.URISyntaxException",
        "timesheet_rotten.csv": "unreadable org.apache.hadoop.fs.ChecksumException",
        "timesheet_gone.csv": "missing java.io.FileNotFoundException",
        "timesheet_0.csv": "missing java.io.FileNotFoundException",
    }


def test_header_sniffing_does_not_read_entire_large_file(spark, tmp_path):
    text = HEADER + "1,a\n" * 100_000
    Folder(spark, str(tmp_path)).write_text("timesheet_1.csv", text)
    (tmp_path / "timesheet_1.csv").write_text(text[:-2] + "b\n")
    folder = DropFolder(spark, str(tmp_path), split_above=1000)
    assert folder.layouts(folder.input_files()).first().header == HEADER.strip().split(
        ","
    )


def test_detects_layouts_only_for_matching_input_files(open_folder):
    folder = open_folder(
        {
            "employee_a+b 100% [1] it's.csv": '"DOB"| Zip |x,y\r\n1|2|3',
            "timesheet_.csv": "\N{BYTE ORDER MARK}pay_code",
            "timesheet_empty.csv": "",
            "timesheet_1.CSV": HEADER,
            "Timesheet_1.csv": HEADER,
            "day=1/timesheet_.csv": HEADER,
        }
    )
    assert sorted(map(tuple, folder.layouts(folder.input_files()).collect())) == [
        (
            "employee_a+b 100% [1] it's.csv",
            "bronze.employees",
            "|",
            ["dob", "zip", "x,y"],
            32,
            1,
        ),
        (
            "timesheet_.csv",
            "bronze.timesheets",
            ",",
            ["\N{BYTE ORDER MARK}pay_code"],
            14,
            1,
        ),
        ("timesheet_empty.csv", "bronze.timesheets", ",", [], 14, 0),
    ]


def test_large_record_loads_unless_field_count_is_wrong(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(split_csv, "COUNT_FIELDS_ABOVE_BYTES", 100)
    comment = "a,\n" * 99
    files = {
        "timesheet_1.csv": f'{HEADER}"{comment}",x',
        "timesheet_2.csv": f'{HEADER}"{comment}',
    }
    with scratch_tables(spark) as store:
        inspection = inspect(
            DropFolder(spark, drop(tmp_path, files), split_above=3), store
        )
        assert [row[:3] for row in inspection.bad_files().collect()] == [
            ("timesheet_2.csv", "bad_row", 1)
        ]
        assert dict(inspection.records.collect()) == {
            "timesheet_1.csv": [comment, "x"],
            "timesheet_2.csv": None,
        }


def test_long_field_is_not_truncated(spark, tmp_path):
    escaped = 'say ""a"", ' * 100_000
    folder = DropFolder(
        spark, drop(tmp_path, {"timesheet_1.csv": f'{HEADER}1,"{escaped}"\n'})
    )
    with scratch_tables(spark) as store:
        timesheets_df = inspect(folder, store).rows_of(TIMESHEETS)
        assert timesheets_df.first().pay_code == escaped.replace('""', '"')
