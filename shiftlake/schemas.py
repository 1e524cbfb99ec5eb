"""Explicit schemas for the input feeds and models. Schemas are never inferred."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
FLAG = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
EXPERIENCE = DecimalType(4, 1)
HOURS = DecimalType(5, 2)
TOTAL_HOURS = DecimalType(15, 2)


def schema_of(names: Iterable[str], **types: DataType) -> StructType:
    """Build a schema from column names. Columns not listed in ``types`` default to string."""
    return StructType([StructField(name, types.get(name, TEXT)) for name in names])


def columns(**types: DataType) -> StructType:
    """Build a schema from column names and types, in argument order."""
    return schema_of(types, **types)


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *columns(**types)])


EMPLOYEE_ID = "client_employee_id"
LINEAGE = ("loaded_at", "source_file")
PUNCH_KEY = (EMPLOYEE_ID, "punch_apply_date", "punch_in_datetime")
PUNCH_LISTS = ("pay_code", "punch_in_comment", "punch_out_comment")
FACT_KEY = (EMPLOYEE_ID, "date_key", "department_name")

# Employee export headers, in table order. The "is_per_deim" misspelling comes from the feed.
EMPLOYEE_FIELDS = (
    "client_employee_id",
    "first_name",
    "middle_name",
    "last_name",
    "preferred_name",
    "job_code",
    "job_title",
    "job_start_date",
    "organization_id",
    "organization_name",
    "department_id",
    "department_name",
    "dob",
    "hire_date",
    "recent_hire_date",
    "anniversary_date",
    "term_date",
    "years_of_experience",
    "work_email",
    "address",
    "city",
    "state",
    "zip",
    "country",
    "manager_employee_id",
    "manager_employee_name",
    "fte_status",
    "is_per_deim",
    "cell_phone",
    "work_phone",
    "scheduled_weekly_hour",
    "active_status",
    "termination_reason",
    "clinical_level",
)

# Timesheet export headers, in table order.
TIMESHEET_FIELDS = (
    "client_employee_id",
    "department_id",
    "department_name",
    "home_department_id",
    "home_department_name",
    "pay_code",
    "punch_in_comment",
    "punch_out_comment",
    "hours_worked",
    "punch_apply_date",
    "punch_in_datetime",
    "punch_out_datetime",
    "scheduled_start_datetime",
    "scheduled_end_datetime",
)

BRONZE_EMPLOYEES = schema_of(EMPLOYEE_FIELDS + LINEAGE, loaded_at=TIMESTAMP_NTZ)
BRONZE_TIMESHEETS = schema_of(TIMESHEET_FIELDS + LINEAGE, loaded_at=TIMESTAMP_NTZ)
PROCESSED_FILES = columns(
    file_name=TEXT, table_name=TEXT, processed_at=TIMESTAMP_NTZ, record_count=INT
)

STG_EMPLOYEES = schema_of(
    EMPLOYEE_FIELDS + LINEAGE,
    job_start_date=DATE,
    dob=DATE,
    hire_date=DATE,
    recent_hire_date=DATE,
    anniversary_date=DATE,
    term_date=DATE,
    years_of_experience=EXPERIENCE,
    is_per_deim=FLAG,
    scheduled_weekly_hour=INT,
    active_status=FLAG,
    loaded_at=TIMESTAMP_NTZ,
)

STG_TIMESHEETS = schema_of(
    TIMESHEET_FIELDS + LINEAGE,
    pay_code=TEXT_LIST,
    punch_in_comment=TEXT_LIST,
    punch_out_comment=TEXT_LIST,
    hours_worked=HOURS,
    punch_apply_date=DATE,
    punch_in_datetime=TIMESTAMP_NTZ,
    punch_out_datetime=TIMESTAMP_NTZ,
    scheduled_start_datetime=TIMESTAMP_NTZ,
    scheduled_end_datetime=TIMESTAMP_NTZ,
    loaded_at=TIMESTAMP_NTZ,
)

DIM_EMPLOYEES = columns(
    client_employee_id=TEXT,
    fullname=TEXT,
    work_email=TEXT,
    dob=DATE,
    years_of_experience=EXPERIENCE,
    job_code=TEXT,
    job_title=TEXT,
    organization_name=TEXT,
    department_name=TEXT,
    manager_employee_id=TEXT,
    job_start_date=DATE,
    hire_date=DATE,
    recent_hire_date=DATE,
    anniversary_date=DATE,
    scheduled_weekly_hour=INT,
    term_date=DATE,
    tenure=INT,
    is_active=FLAG,
    is_rehired=FLAG,
    is_early_attrition=FLAG,
    loaded_at=TIMESTAMP_NTZ,
    source_file=TEXT,
)

DIM_DATE = columns(
    date_key=INT,
    date_actual=DATE,
    day_name=TEXT,
    day_of_week=INT,
    day_of_month=INT,
    month_actual=INT,
    month_name=TEXT,
    quarter=INT,
    year=INT,
    is_weekend=FLAG,
    is_holiday=FLAG,
    is_last_day_of_month=FLAG,
)

FACT_ATTENDANCE = columns(
    client_employee_id=TEXT,
    date_key=INT,
    department_name=TEXT,
    home_department_name=TEXT,
    total_punches=BIGINT,
    total_hours_worked=TOTAL_HOURS,
    first_punch_in=TIMESTAMP_NTZ,
    last_punch_out=TIMESTAMP_NTZ,
    late_arrival_count=BIGINT,
    early_departure_count=BIGINT,
    overtime_count=BIGINT,
    loaded_at=TIMESTAMP_NTZ,
    source_file=TEXT,
)

# The columns of the employee dimension that a change request may set.
EDITABLE_FIELDS = (
    "fullname",
    "work_email",
    "dob",
    "years_of_experience",
    "job_code",
    "job_title",
    "organization_name",
    "department_name",
    "manager_employee_id",
    "job_start_date",
    "hire_date",
    "recent_hire_date",
    "anniversary_date",
    "scheduled_weekly_hour",
    "term_date",
    "is_active",
)

EMPLOYEE_CHANGES = columns(
    request_id=BIGINT,
    requested_at=TIMESTAMP_NTZ,
    change_kind=TEXT,
    client_employee_id=TEXT,
    set_fields=TEXT_LIST,
    **{name: DIM_EMPLOYEES[name].dataType for name in EDITABLE_FIELDS},
)

LOOKUP_REQUESTS = columns(
    request_id=BIGINT,
    requested_at=TIMESTAMP_NTZ,
    endpoint=TEXT,
    client_employee_id=TEXT,
    start_date=DATE,
    end_date=DATE,
    page_no=INT,
    page_size=INT,
)

LIST_REQUESTS = columns(
    request_id=BIGINT,
    endpoint=TEXT,
    client_employee_id=TEXT,
    start_date=DATE,
    end_date=DATE,
    department_text=TEXT,
    search_text=TEXT,
    is_active=FLAG,
    page_no=INT,
    page_size=INT,
)
