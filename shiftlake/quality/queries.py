"""Data quality queries over a warehouse or a folder of raw tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.functions.dates import date_from_key
from shiftlake.operators.merge import union_all
from shiftlake.quality import checks, suite
from shiftlake.quality.profile import profile_columns
from shiftlake.quality.rules import FEED_RULES, WAREHOUSE_RULES
from shiftlake.schemas import (
    EMPLOYEE_FIELDS,
    EMPLOYEE_ID,
    FACT_KEY,
    PUNCH_KEY,
    TIMESHEET_FIELDS,
)
from shiftlake.sources import tables
from shiftlake.sources.layers import open_layers, repartition_if_small
from shiftlake.sources.warehouse import Warehouse


def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every warehouse rule as pass, warn or error, then write and return the report."""
    layers = open_layers(spark, data_dir)
    warehouse = Warehouse.in_shared_folder(spark)
    report = suite.run_suite(layers.reusable_models(), WAREHOUSE_RULES)
    warehouse.overwrite(tables.QUALITY_REPORT, report)
    return warehouse.read(tables.QUALITY_REPORT)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null in a required column."""

    def get_id_columns(table: str) -> list[Column | str]:
        if table == tables.STG_TIMESHEETS.name:
            work_date = F.col("punch_apply_date").alias("work_date")
            return [EMPLOYEE_ID, work_date, "punch_in_datetime", "department_name"]
        if table == tables.FACT_ATTENDANCE.name:
            work_date = date_from_key(F.col("date_key")).alias("work_date")
            return [EMPLOYEE_ID, work_date, "department_name"]
        return [EMPLOYEE_ID]

    return suite.failing_rows(
        open_layers(spark, data_dir), _rules_for_check("not_null"), get_id_columns
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate employee ids and work emails."""
    return suite.failing_values(
        open_layers(spark, data_dir), _rules_for_check("unique"), "repeated_value"
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return punches with hours outside the range 0 to 24, reported as warnings."""
    report_columns = [
        F.lit(suite.WARN).alias("severity"),
        *PUNCH_KEY,
        "hours_worked",
        "source_file",
    ]
    rules = _rules_for_check("accepted_range")
    return suite.failing_rows(
        open_layers(spark, data_dir), rules, lambda _: report_columns
    )


def check_column_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows with an out-of-range number, along with the failing value."""
    rules = _rules_for_check("column_expression")
    violations = suite.failing_rows(
        open_layers(spark, data_dir), rules, _gold_key, "decimal(15,2)"
    )
    return violations.select("table_name", "subject", *FACT_KEY, "bad_value")


def check_row_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows that fail a cross-column consistency check."""
    return suite.failing_rows(
        open_layers(spark, data_dir), _rules_for_check("row_expression"), _gold_key
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate punch keys in bronze, with the number of source files for each."""
    file_count = F.count_distinct("source_file").alias("file_count")
    bronze = open_layers(spark, data_dir).bronze_timesheets()
    return checks.check_unique_combination(bronze, PUNCH_KEY, file_count)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unexpected codes in the raw employee feed."""
    rules = _rules_for_check("accepted_values", FEED_RULES)
    return suite.failing_values(open_layers(spark, data_dir), rules, "bad_value").drop(
        "table_name"
    )


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids in punches or manager references that match no employee."""
    rules = _rules_for_check("relationship", FEED_RULES)
    return suite.failing_values(open_layers(spark, data_dir), rules, "missing_id")


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column: nulls, blanks, null markers, max length and distinct values."""
    layers = open_layers(spark, data_dir)
    return union_all(
        profile_columns(repartition_if_small(layers[table]), columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, columns in (
            ("bronze_employees", EMPLOYEE_FIELDS),
            ("bronze_timesheets", TIMESHEET_FIELDS),
        )
    )


def _rules_for_check(
    check_name: str, rules: Sequence[checks.Rule] = WAREHOUSE_RULES
) -> list[checks.Rule]:
    return [rule for rule in rules if rule.check == check_name]


def _gold_key(table: str) -> tuple[str, ...]:
    return FACT_KEY if table == tables.FACT_ATTENDANCE.name else (EMPLOYEE_ID,)
