"""Audit for badge ids that match no employee because of formatting differences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.text import blank_to_null
from shiftlake.operators.joins import join_on
from shiftlake.quality.checks import check_relationship
from shiftlake.schemas import EMPLOYEE_ID


def unknown_badge_matches(punches: DataFrame, employees: DataFrame) -> DataFrame:
    """Match each unknown badge id in the raw punches to employees, ignoring padding.

    Spreadsheets strip leading zeros, which causes punches to be rejected and go unpaid.
    ``candidates`` counts the matches; ``likely_employee_id`` is set only for a unique match.
    """
    employee_ids = employees.select(EMPLOYEE_ID).distinct()
    candidates = employee_ids.groupBy(_strip_leading_zeros(EMPLOYEE_ID)).agg(
        F.count("*").alias("candidates"), F.min(EMPLOYEE_ID).alias("owner")
    )
    unmatched = check_relationship(punches, EMPLOYEE_ID, employee_ids, EMPLOYEE_ID)
    return join_on(
        unmatched.select("*", _strip_leading_zeros("value")),
        candidates,
        ["unpadded"],
        "left",
    ).select(
        F.col("value").alias("badge_id"),
        F.col("row_count").alias("punches"),
        F.zeroifnull("candidates").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("owner")).alias("likely_employee_id"),
    )


def _strip_leading_zeros(column: str) -> Column:
    return blank_to_null(F.regexp_replace(F.trim(column), "^0+(?=.)", "")).alias(
        "unpadded"
    )
