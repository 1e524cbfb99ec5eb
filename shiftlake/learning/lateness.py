"""Predict which scheduled shifts are likely to start late.

Past behavior carries most of the signal, so employee and department are target-encoded using their
historical late rates. The encodings are joined in as lookup tables, which keeps the model small
regardless of headcount. Training rows use out-of-fold encodings, with folds assigned by week, to
prevent target leakage.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.punches import is_late_arrival
from shiftlake.learning.logistic import fit_risk_model
from shiftlake.operators.joins import join_on, measured
from shiftlake.runtime import checkpoint
from shiftlake.schemas import EMPLOYEE_ID, PUNCH_KEY
from shiftlake.settings import GRACE

FOLDS = 5
PRIOR_STRENGTH = 20.0

# Feature name -> (grouping key, smoothing weight as a number of punches at the global late rate).
_TARGET_ENCODINGS = {
    "own_habit": (EMPLOYEE_ID, 6),
    "department_habit": ("department_name", 200),
}
_SHIFT_FEATURES = ("weekday", "part_of_day", "is_away")


def predict_late_arrival(
    punches: DataFrame, train_before: date, grace: timedelta = GRACE
) -> DataFrame:
    """Train on scheduled punches before ``train_before`` and return the rest with a ``risk``."""
    punch_date = F.col("punch_apply_date")
    shifts = checkpoint(
        punches.filter(F.col("scheduled_start_datetime").isNotNull()).select(
            *PUNCH_KEY,
            "department_name",
            is_late_arrival(grace).alias("is_late"),
            F.when(
                punch_date < train_before,
                F.pmod(F.floor(F.unix_date(punch_date) / 7), FOLDS),
            ).alias("fold"),
            F.weekday(punch_date).cast("string").alias("weekday"),
            F.floor(F.hour("scheduled_start_datetime") / 6)
            .cast("string")
            .alias("part_of_day"),
            (F.col("department_id") != F.col("home_department_id")).alias("is_away"),
        )
    )
    train_df = shifts.filter(punch_date < train_before)
    test_df = shifts.filter(punch_date >= train_before)
    global_rate = train_df.agg(
        (F.count_if("is_late") + 1) / (F.count("*") + 2)
    ).first()[0]
    encodings = {
        name: measured(_fit_target_encoding(train_df, key, smoothing, global_rate))
        for name, (key, smoothing) in _TARGET_ENCODINGS.items()
    }

    examples = _with_target_encodings(train_df, encodings)
    model = fit_risk_model(
        examples, "is_late", [*_TARGET_ENCODINGS, *_SHIFT_FEATURES], PRIOR_STRENGTH
    )
    return model.score(_with_target_encodings(test_df, encodings)).select(
        *PUNCH_KEY, "is_late", "risk"
    )


def _fit_target_encoding(
    train_df: DataFrame, key: str, smoothing: int, global_rate: float
) -> DataFrame:
    """Compute each key's smoothed log odds of lateness relative to the global rate.

    ``by_fold`` holds one out-of-fold value per fold, followed by the value over all folds.
    """

    def log_odds(is_included: Column) -> Column:
        late = F.count_if(is_included & F.col("is_late")) / global_rate + smoothing
        on_time = (
            F.count_if(is_included & ~F.col("is_late")) / (1 - global_rate) + smoothing
        )
        # Round so that the training rows aggregate into a small set of weighted examples.
        return F.round(F.log(late / on_time), 1)

    by_fold = F.array(*(log_odds(F.col("fold") != fold) for fold in range(FOLDS + 1)))
    return train_df.groupBy(key).agg(by_fold.alias("by_fold"))


def _with_target_encodings(
    shifts: DataFrame, encodings: dict[str, DataFrame]
) -> DataFrame:
    encoded_value = F.get("by_fold", F.coalesce("fold", F.lit(FOLDS)).cast("int"))
    for name, (key, _) in _TARGET_ENCODINGS.items():
        joined = join_on(shifts, encodings[name], [key], "left")
        shifts = joined.withColumn(name, encoded_value).drop("by_fold")
    return shifts
