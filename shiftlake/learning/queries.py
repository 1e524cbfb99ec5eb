"""Entry points for running the ML models on a warehouse or a directory of raw tables.

Models that take a ``cutoff`` train on data before it and score the data that follows. The default
cutoffs are early enough for predictions to be compared with actual outcomes.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shiftlake.learning import anomalies, attrition, forecast, lateness, patterns
from shiftlake.sources.layers import open_layers

HIRE_CUTOFF = date(2024, 7, 1)
PUNCH_CUTOFF = date(2025, 11, 1)
# Outcomes are reported for employees hired within this period after the cutoff.
HIRE_REVIEW_SPAN = timedelta(days=365)


def predict_early_attrition(
    spark: SparkSession, data_dir: str, cutoff: date = HIRE_CUTOFF
) -> DataFrame:
    """Predict each post-cutoff hire's risk of leaving within 180 days."""
    layers = open_layers(spark, data_dir)
    employees = layers.stg_employees()
    attrition_days = layers.policy.early_attrition_days
    return attrition.predict_early_attrition(
        employees, cutoff, cutoff + HIRE_REVIEW_SPAN, attrition_days
    )


def predict_late_arrival(
    spark: SparkSession, data_dir: str, cutoff: date = PUNCH_CUTOFF
) -> DataFrame:
    """Predict the risk of late arrival for each scheduled shift on or after ``cutoff``."""
    layers = open_layers(spark, data_dir)
    return lateness.predict_late_arrival(
        layers.stg_timesheets(), cutoff, layers.policy.grace
    )


def forecast_department_hours(
    spark: SparkSession, data_dir: str, cutoff: date = PUNCH_CUTOFF
) -> DataFrame:
    """Forecast each department's daily hours over a four-week horizon."""
    attendance = open_layers(spark, data_dir).fact_attendance()
    return forecast.forecast_department_hours(attendance, cutoff)


def cluster_work_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign employees to five clusters by night, weekend, long and non-home-department shifts."""
    shares = patterns.work_pattern_shares(open_layers(spark, data_dir).stg_timesheets())
    return patterns.cluster_work_patterns(shares)


def score_unusual_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every punch for payroll review by its deviation from learned patterns."""
    return anomalies.score_unusual_punches(
        open_layers(spark, data_dir).stg_timesheets()
    )
