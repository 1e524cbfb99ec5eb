"""Tests for the ML models on holdout data and with little or no training data."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlake.learning import (
    anomalies,
    attrition,
    forecast,
    lateness,
    patterns,
    queries,
)
from shiftlake.models.employees import stg_employees
from shiftlake.models.timesheets import parse_timesheets
from shiftlake.plain_sql import plain_sql
from shiftlake.schemas import PUNCH_KEY
from shiftlake.sources.layers import DerivedLayers
from tests.building import bronze_employees, bronze_timesheets, employee, punch
from tests.comparing import assert_matches_sql, assert_same_rows

MARCH = date(2025, 3, 5)


def area_under_roc(labels, scores) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_attrition_model_meets_holdout_auc_threshold(spark, medium_dir):
    hires = queries.predict_early_attrition(spark, medium_dir).toPandas()
    assert hires.risk.between(0, 1).all() and hires.client_employee_id.is_unique
    labeled = hires.dropna(subset="left_early")
    assert (
        labeled.recent_hire_date.max()
        < date(2025, 7, 1)
        <= hires.recent_hire_date.max()
    )
    assert area_under_roc(labeled.left_early.astype(bool), labeled.risk) >= 0.62


def test_lateness_model_meets_holdout_auc_threshold_and_is_calibrated(
    spark, medium_dir
):
    shifts = queries.predict_late_arrival(spark, medium_dir).toPandas()
    assert shifts.risk.between(0, 1).all()
    assert area_under_roc(shifts.is_late, shifts.risk) >= 0.7
    assert shifts.risk.mean() == pytest.approx(shifts.is_late.mean(), abs=0.02)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    fact = DerivedLayers(spark, medium_dir).fact_attendance()
    cutoff = queries.PUNCH_CUTOFF
    last_week = {
        (row.department_name, row.work_date.weekday()): row.actual_hours
        for row in forecast.forecast_department_hours(
            fact, cutoff - timedelta(7), 7
        ).collect()
    }
    error = naive_error = 0.0
    forecasts = queries.forecast_department_hours(spark, medium_dir)
    for department, day, actual, predicted in forecasts.collect():
        assert predicted >= 0
        error += abs(float(actual) - predicted)
        naive_error += abs(
            float(actual - last_week.get((department, day.weekday()), 0))
        )
    assert error < 0.95 * naive_error


def test_clusters_are_compact_and_non_empty(spark, medium_dir):
    employees = queries.cluster_work_patterns(spark, medium_dir).toPandas()
    shares = employees[list(patterns.SHARE_COLUMNS)]
    centroids = shares.groupby(employees.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == employees.cluster_id).mean() >= 0.98
    inertia = distances[np.arange(len(employees)), employees.cluster_id].sum()
    assert inertia <= 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_work_pattern_shares(spark, awkward_dir):
    clustered = queries.cluster_work_patterns(spark, awkward_dir)
    assert_matches_sql(
        clustered.drop("cluster_id"), plain_sql("work_pattern_shares"), awkward_dir
    )


def test_future_outcomes_do_not_leak_into_predictions(spark, awkward_dir):
    layers = DerivedLayers(spark, awkward_dir)

    def set_where(df, condition, column, value):
        return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))

    employees = layers.stg_employees()
    terminated = set_where(
        employees, F.col("recent_hire_date") >= MARCH, "term_date", MARCH
    )
    assert_same_rows(
        *(
            attrition.predict_early_attrition(df, MARCH, MARCH)
            for df in (employees, terminated)
        )
    )

    punches = layers.stg_timesheets()
    delay = F.expr("punch_in_datetime + INTERVAL 1 HOUR")
    delayed = set_where(
        punches, F.col("punch_apply_date") >= MARCH, "punch_in_datetime", delay
    )
    predictions = (
        lateness.predict_late_arrival(df, MARCH) for df in (punches, delayed)
    )
    assert_same_rows(*(df.drop("is_late", "punch_in_datetime") for df in predictions))

    fact = layers.fact_attendance()
    forecasts = (
        forecast.forecast_department_hours(df, MARCH).drop("actual_hours")
        for df in (fact, fact.where("date_key < 20250305"))
    )
    assert_same_rows(*forecasts)


def test_models_handle_insufficient_training_data(spark):
    employees = stg_employees(
        bronze_employees(spark, employee(dob=None, job_title=None))
    )
    cutoff = date(2000, 1, 1)
    assert (
        attrition.predict_early_attrition(employees, cutoff, cutoff).first().risk == 0.5
    )
    punches = parse_timesheets(
        bronze_timesheets(spark, punch(), punch("002", "2025-03-06"))
    )
    assert lateness.predict_late_arrival(punches, MARCH).first().risk == pytest.approx(
        1 / 3
    )
    assert patterns.cluster_work_patterns(
        patterns.work_pattern_shares(punches)
    ).isEmpty()


@pytest.mark.usefixtures("tiny_partitions")
def test_anomaly_scores_use_per_employee_baseline(spark):
    days = [f"2025-03-{day:02}" for day in range(1, 29)]
    nights = {"start": "00:00:00", "end": "08:00:00", "scheduled_start_datetime": ""}
    rows = [punch("days", day) for day in days] + [
        punch("nights", day, **nights) for day in days
    ]
    rows += [
        punch("days", "2025-03-29", **nights),
        punch("days", "2025-03-30", hours_worked="14"),
    ]
    scored = anomalies.score_unusual_punches(
        parse_timesheets(bronze_timesheets(spark, *rows))
    )
    ranked = sorted(scored.collect(), key=lambda row: row.review_rank)
    assert [row.review_rank for row in ranked] == list(range(1, len(rows) + 1))
    assert [(row.punch_apply_date.day, row.main_reason) for row in ranked[:2]] == [
        (30, "reported_hours"),
        (29, "start_time"),
    ]
    assert ranked[1].unusual_score > 5 * ranked[2].unusual_score


@pytest.mark.usefixtures("tiny_partitions")
def test_anomaly_scores_match_reference_implementation(spark, awkward_dir):
    def hours(start, end) -> float:
        return (end - start) / timedelta(hours=1)

    def discretize_features(row) -> list[int]:
        start = row.punch_in_datetime
        due = row.scheduled_start_datetime or start
        duration = hours(start, row.punch_out_datetime)
        excess = 0 if row.hours_worked is None else float(row.hours_worked) - duration
        scaled = ((2 * excess, 6), (duration / 2, 1), (2 * hours(due, start), 4))
        return [math.floor(value + 0.5) + offset for value, offset in scaled] + [
            due.hour // 2
        ]

    punches = DerivedLayers(spark, awkward_dir).stg_timesheets().collect()
    features = np.array([discretize_features(row) for row in punches])
    bins = features.clip(0, anomalies.BINS - 1)
    departments = [row.department_name for row in punches]
    employee_ids = [row.client_employee_id for row in punches]
    expected = []
    for idx, row in enumerate(punches):
        probs = 1 / anomalies.BINS
        for groups, weight in (
            (departments, 1),
            (employee_ids, anomalies.DEPARTMENT_WEIGHT),
        ):
            peers = [
                i for i, group in enumerate(groups) if group == groups[idx] and i != idx
            ]
            same_bin_counts = (bins[peers] == bins[idx]).sum(axis=0)
            probs = (same_bin_counts + probs * weight) / (len(peers) + weight)
        bits = anomalies.TAIL_PENALTY_BITS * np.log2(
            1 + abs(features[idx] - bins[idx])
        ) - np.log2(probs)
        expected.append((*(row[name] for name in PUNCH_KEY), float(bits.sum())))
    scored = queries.score_unusual_punches(spark, awkward_dir)
    assert_same_rows(scored.select(*PUNCH_KEY, "unusual_score"), expected)
