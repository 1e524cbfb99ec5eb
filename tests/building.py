"""Test data builders and helpers. All names, addresses and numbers are synthetic."""

import csv
import io
import shutil
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftlake import schemas
from shiftlake.runtime import local_table
from shiftlake.sources.warehouse import Warehouse

FIRST_LOAD = datetime(2025, 4, 1)
NEXT_LOAD = datetime(2025, 4, 2)

TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, changed: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def table(spark, schema: StructType | str, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = [
        tuple(map(row.get, schema.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return local_table(spark, tuples, schema)


def write_table(path: Path, schema: StructType, rows: list[dict]) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def employee(employee_id="001", **values) -> dict:
    """Build a valid raw employee row, with ``values`` overriding the defaults."""
    defaults = {
        "client_employee_id": employee_id,
        "first_name": "Ann",
        "last_name": "Lee",
        "job_title": "Nurse",
        "department_id": "100",
        "department_name": "100-Lab",
        "dob": "1990-05-05",
        "job_start_date": "2020-02-29",
        "hire_date": "2020-02-29",
        "recent_hire_date": "2020-02-29",
        "work_email": f"{employee_id}@example.test",
        "active_status": "1",
        "loaded_at": FIRST_LOAD,
        "source_file": "employee_1.csv",
    }
    return dict.fromkeys(schemas.EMPLOYEE_FIELDS, "") | defaults | values


def punch(
    employee_id="001", day="2025-03-03", start="08:00:00", end="16:00:00", **values
) -> dict:
    """Build a valid raw punch row for a shift scheduled from 08:00 to 16:00."""
    defaults = {
        "client_employee_id": employee_id,
        "department_id": "100",
        "department_name": "Lab",
        "hours_worked": "8",
        "punch_apply_date": day,
        "punch_in_datetime": f"{day} {start}",
        "punch_out_datetime": f"{day} {end}",
        "scheduled_start_datetime": f"{day} 08:00:00",
        "scheduled_end_datetime": f"{day} 16:00:00",
        "loaded_at": FIRST_LOAD,
        "source_file": "timesheet_1.csv",
    }
    return dict.fromkeys(schemas.TIMESHEET_FIELDS, "") | defaults | values


def make_change_request(
    request_id: int, kind: str, employee_id="001", **payload
) -> dict:
    """Build a change request. Request 1 is dated 2026-02-02, and each later ID adds one day."""
    return {
        "request_id": request_id,
        "requested_at": datetime(2026, 2, 1, 9) + timedelta(days=request_id),
        "change_kind": kind,
        "client_employee_id": employee_id,
        "set_fields": list(payload) if kind == "patch" else None,
        **payload,
    }


def bronze_employees(spark, *rows):
    return table(spark, schemas.BRONZE_EMPLOYEES, rows)


def bronze_timesheets(spark, *rows):
    return table(spark, schemas.BRONZE_TIMESHEETS, rows)


def to_csv(*rows: dict, delimiter: str = ",") -> str:
    """Serialize raw rows in the source CSV format, without lineage columns."""
    buffer = io.StringIO()
    columns = [name for name in rows[0] if name not in schemas.LINEAGE]
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", delimiter=delimiter)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def drop(landing_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(text.encode())
    return str(landing_dir)


class Crash(Exception):
    pass


@dataclass(frozen=True)
class CrashAfterWriteWarehouse(Warehouse):
    """Warehouse that raises ``Crash`` after its first write to each table in ``doomed``."""

    doomed: set[str] = field(default_factory=set)

    def _write(self, name, path, partition_column, df, mode):
        super()._write(name, path, partition_column, df, mode)
        if name in self.doomed:
            self.doomed.remove(name)
            raise Crash(name)


class CrashMidWriteWarehouse(CrashAfterWriteWarehouse):
    """Warehouse that raises ``Crash`` during its first overwrite of each table in ``doomed``,
    after deleting the old partitions but before writing the new ones."""

    def _write(self, name, path, partition_column, df, mode):
        if mode == "overwrite" and name in self.doomed:
            self.doomed.remove(name)
            for [value] in df.select(partition_column).distinct().collect():
                shutil.rmtree(Path(path, f"{partition_column}={value}"))
            raise Crash(name)
        Warehouse._write(self, name, path, partition_column, df, mode)


def retry_until_success(job) -> int:
    """Retry ``job`` on ``Crash`` until it succeeds, and return the number of crashes."""
    crashes = 0
    while True:
        try:
            job()
            return crashes
        except Crash:
            crashes += 1
