"""Warehouse table definitions: layer, schema and partitioning."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftlake import schemas
from shiftlake.functions.dates import date_from_key
from shiftlake.schemas import (
    BIGINT,
    DATE,
    FLAG,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    columns,
    extend_schema,
)


@dataclass(frozen=True)
class Table:
    layer: str
    name: str
    schema: StructType


@dataclass(frozen=True)
class SnapshotTable(Table):
    """A table that is overwritten in full."""


@dataclass(frozen=True)
class BatchLogTable(Table):
    """A log table partitioned by batch ID. Writing an existing ID overwrites that batch."""


@dataclass(frozen=True)
class DatePartitionedTable(Table):
    """A table partitioned by ``day``, which is derived from its key, so rows never change partition."""

    day: Callable[[], Column]


_PUNCH_KEY = columns(
    client_employee_id=TEXT, punch_apply_date=DATE, punch_in_datetime=TIMESTAMP_NTZ
)

BRONZE_EMPLOYEES = BatchLogTable("bronze", "bronze_employees", schemas.BRONZE_EMPLOYEES)
BRONZE_TIMESHEETS = BatchLogTable(
    "bronze", "bronze_timesheets", schemas.BRONZE_TIMESHEETS
)
PROCESSED_FILES = BatchLogTable("bronze", "processed_files", schemas.PROCESSED_FILES)
STG_EMPLOYEES = SnapshotTable("silver", "stg_employees", schemas.STG_EMPLOYEES)
STG_TIMESHEETS = DatePartitionedTable(
    "silver",
    "stg_timesheets",
    schemas.STG_TIMESHEETS,
    lambda: F.col("punch_apply_date"),
)
DIM_EMPLOYEES = SnapshotTable("gold", "dim_employees", schemas.DIM_EMPLOYEES)
DIM_DATE = SnapshotTable("gold", "dim_date", schemas.DIM_DATE)
FACT_ATTENDANCE = DatePartitionedTable(
    "gold",
    "fact_attendance",
    schemas.FACT_ATTENDANCE,
    lambda: date_from_key(F.col("date_key")),
)
CORE_TABLES = (
    BRONZE_EMPLOYEES,
    BRONZE_TIMESHEETS,
    PROCESSED_FILES,
    STG_EMPLOYEES,
    STG_TIMESHEETS,
    DIM_EMPLOYEES,
    DIM_DATE,
    FACT_ATTENDANCE,
)

# Raw streamed rows, stored as one batch per micro-batch. Rebuilds read them like batch-loaded rows.
STREAMED_EMPLOYEES = BatchLogTable(
    "bronze", "streamed_employees", schemas.BRONZE_EMPLOYEES
)
STREAMED_TIMESHEETS = BatchLogTable(
    "bronze", "streamed_timesheets", schemas.BRONZE_TIMESHEETS
)

# Files and rows that the daily job rejected or excluded, with the reasons.
BAD_FILES = SnapshotTable(
    "audit",
    "bad_files",
    columns(file_name=TEXT, fault=TEXT, bad_records=BIGINT, cause=TEXT),
)
EMPLOYEE_REJECTS = BatchLogTable(
    "audit",
    "employee_rejects",
    extend_schema(schemas.BRONZE_EMPLOYEES, bad_columns=TEXT),
)
TIMESHEET_REJECTS = BatchLogTable(
    "audit", "timesheet_rejects", extend_schema(schemas.BRONZE_TIMESHEETS, reason=TEXT)
)
UNCOUNTED_PUNCHES = SnapshotTable(
    "audit", "uncounted_punches", extend_schema(_PUNCH_KEY, reason=TEXT)
)
QUALITY_REPORT = SnapshotTable(
    "audit",
    "quality_report",
    columns(
        table_name=TEXT, check_name=TEXT, subject=TEXT, failures=BIGINT, status=TEXT
    ),
)
# Punch keys upserted or deleted by each silver run, and the days recomputed by the last fact run.
CHANGED_PUNCH_KEYS = BatchLogTable(
    "state", "touched_punches", extend_schema(_PUNCH_KEY, is_withdrawn=FLAG)
)
REFRESHED_DAYS = SnapshotTable(
    "state", "refreshed_days", columns(client_employee_id=TEXT, date_key=INT)
)
DAILY_AUXILIARY_TABLES = (
    BAD_FILES,
    EMPLOYEE_REJECTS,
    TIMESHEET_REJECTS,
    UNCOUNTED_PUNCHES,
    QUALITY_REPORT,
    CHANGED_PUNCH_KEYS,
    REFRESHED_DAYS,
)

# Every change request with its outcome, and the employee rows that each change set produced.
# ``file_loaded_at`` identifies the source row of an edit, so that a rebuild can preserve the edit.
CHANGE_OUTCOMES = BatchLogTable(
    "audit",
    "change_outcomes",
    extend_schema(schemas.EMPLOYEE_CHANGES, reasons=TEXT, outcome=TEXT),
)
CHANGED_EMPLOYEES = BatchLogTable(
    "audit",
    "changed_employees",
    extend_schema(schemas.DIM_EMPLOYEES, file_loaded_at=TIMESTAMP_NTZ),
)

EMPLOYEE_HISTORY = SnapshotTable(
    "gold",
    "employee_history",
    columns(
        client_employee_id=TEXT,
        version_no=INT,
        valid_from=TIMESTAMP_NTZ,
        valid_to=TIMESTAMP_NTZ,
        job_title=TEXT,
        department_id=TEXT,
        manager_employee_id=TEXT,
        scheduled_weekly_hour=INT,
        active_status=FLAG,
    ),
)

# Output and state tables of the punch stream monitors.
HOURLY_ARRIVALS = DatePartitionedTable(
    "gold",
    "hourly_arrivals",
    columns(
        department_name=TEXT,
        hour_start=TIMESTAMP_NTZ,
        arrivals=BIGINT,
        late_arrivals=BIGINT,
    ),
    lambda: F.col("hour_start").cast(DATE),
)
SEEN_ARRIVALS = DatePartitionedTable(
    "state",
    "seen_arrivals",
    columns(
        department_name=TEXT,
        hour_start=TIMESTAMP_NTZ,
        client_employee_id=TEXT,
        punch_in_datetime=TIMESTAMP_NTZ,
        is_late=FLAG,
    ),
    HOURLY_ARRIVALS.day,
)
OPEN_PUNCHES = SnapshotTable(
    "gold",
    "open_punches",
    extend_schema(
        _PUNCH_KEY,
        times_sent=BIGINT,
        first_loaded_at=TIMESTAMP_NTZ,
        last_loaded_at=TIMESTAMP_NTZ,
    ),
)
CLOSED_PUNCHES = DatePartitionedTable(
    "state", "closed_punches", _PUNCH_KEY, STG_TIMESHEETS.day
)
