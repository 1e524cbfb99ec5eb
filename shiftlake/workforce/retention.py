"""Employee tenure, attrition and retention metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.settings import EARLY_ATTRITION_DAYS


def tenure_by_department(employees: DataFrame) -> DataFrame:
    """Return headcounts and the mean and exact median tenure of active employees per department.

    The exact median is cheap here: Spark keeps one counter per distinct value, and tenure is a
    low-cardinality integer.
    """
    active_tenure = F.when(F.col("is_active"), F.col("tenure"))
    return employees.groupBy("organization_name", "department_name").agg(
        F.count("*").alias("employees"),
        F.count_if("is_active").alias("active_employees"),
        F.count_if("is_rehired").alias("rehired_employees"),
        F.avg(active_tenure).alias("mean_tenure"),
        F.median(active_tenure).alias("median_tenure"),
    )


def early_attrition_by_cohort(
    employees: DataFrame, as_of: date, days: int = EARLY_ATTRITION_DAYS
) -> DataFrame:
    """Return the early attrition rate by job and hire quarter. Only employees hired at least
    ``days`` days before ``as_of`` are included, so that every outcome is known."""
    return (
        employees.filter(F.col("recent_hire_date") <= as_of - timedelta(days=days))
        .groupBy(
            "job_title", F.trunc("recent_hire_date", "quarter").alias("hire_quarter")
        )
        .agg(
            F.count("*").alias("hires"),
            F.count_if("is_early_attrition").alias("early_leavers"),
        )
        .withColumn("early_attrition_rate", F.col("early_leavers") / F.col("hires"))
    )


def retention_curve(stg_employees: DataFrame, as_of: date) -> DataFrame:
    """Return the Kaplan-Meier retention curve by length of service for each ``fte_status``.

    Current employees are right-censored at ``as_of``. The window functions run on pre-aggregated
    data, with one row per length of service in days.
    """
    hire_date = F.col("recent_hire_date")
    term_date = F.col("term_date")
    as_of_date = F.lit(as_of)
    service_days = F.datediff(F.least(term_date, as_of_date), hire_date)
    service_counts = (
        stg_employees.filter(service_days >= 0)
        .groupBy("fte_status", service_days.alias("service_days"))
        .agg(
            F.count("*").alias("observed"),
            F.count_if(term_date <= as_of_date).alias("leavers"),
        )
    )
    status_window = Window.partitionBy("fte_status")
    at_risk = F.sum("observed").over(status_window.orderBy(F.desc("service_days")))
    survival = F.product(1 - F.col("leavers") / F.col("at_risk"))
    return (
        service_counts.select(
            "fte_status", "service_days", at_risk.alias("at_risk"), "leavers"
        )
        .filter(F.col("leavers") > 0)
        .withColumn(
            "retained_share", survival.over(status_window.orderBy("service_days"))
        )
    )
