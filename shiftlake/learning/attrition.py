"""Predict early attrition risk for new hires."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.employment import is_early_attrition, is_rehired
from shiftlake.learning.logistic import fit_risk_model
from shiftlake.runtime import checkpoint
from shiftlake.schemas import EMPLOYEE_ID
from shiftlake.settings import EARLY_ATTRITION_DAYS

PRIOR_STRENGTH = 5.0


def predict_early_attrition(
    employees: DataFrame,
    train_before: date,
    label_cutoff: date,
    days: int = EARLY_ATTRITION_DAYS,
) -> DataFrame:
    """Train on employees hired before ``train_before`` and predict ``risk`` for the rest.

    Features exclude termination data to avoid target leakage. ``left_early`` is the ground-truth
    label for evaluation, populated only for hires before ``label_cutoff``.
    """
    hire_date = F.col("recent_hire_date")
    features = _build_features()
    hires = checkpoint(
        employees.dropna(subset=[EMPLOYEE_ID, "recent_hire_date"]).select(
            EMPLOYEE_ID,
            hire_date,
            is_early_attrition(hire_date, F.col("term_date"), days).alias("left_early"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    training_set = hires.filter(hire_date < train_before)
    scoring_set = hires.filter(hire_date >= train_before)
    model = fit_risk_model(training_set, "left_early", list(features), PRIOR_STRENGTH)
    label = F.when(hire_date < label_cutoff, F.col("left_early"))
    return model.score(scoring_set).select(
        EMPLOYEE_ID, hire_date, label.alias("left_early"), "risk"
    )


def _build_features() -> dict[str, Column]:
    """Build the model features. Numeric features are centred on a typical value, which is also
    imputed for missing or out-of-range values.

    Department is excluded: the samples are too small and it reduced cross-validation accuracy.
    Age is log-transformed because a year of age has more effect among younger employees.
    """

    def round_if_in_range(value: Column, low: int, high: int) -> Column:
        return F.when(value.between(low, high), F.round(value).cast("double"))

    age = round_if_in_range(F.datediff("recent_hire_date", "dob") / 365.25, 14, 80)
    return {
        "job": F.col("job_title"),
        "organization": F.col("organization_id"),
        "terms": F.col("fte_status"),
        "rehire": is_rehired(F.col("hire_date"), F.col("recent_hire_date")),
        "age": F.log((age - 13) / 19),
        "experience": (round_if_in_range(F.col("years_of_experience"), 0, 60) - 8) / 10,
        "weekly_hours": (round_if_in_range(F.col("scheduled_weekly_hour"), 0, 80) - 32)
        / 10,
    }
