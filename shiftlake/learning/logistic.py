"""Logistic regression risk model that handles unseen categories and insufficient training data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.runtime import checkpoint

# Feature hashing avoids collecting a vocabulary and keeps the model size fixed.
NUM_HASHED_FEATURES = 2**14
MAX_ITERATIONS = 50
TOLERANCE = 1e-4


@dataclass(frozen=True)
class RiskModel:
    """Fitted risk model that falls back to ``base_rate`` when ``regression`` is None."""

    hasher: FeatureHasher
    regression: LogisticRegressionModel | None
    base_rate: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk``, the predicted probability of the positive class."""
        if self.regression is None:
            return df.withColumn("risk", F.lit(self.base_rate))
        scored = self.regression.transform(self.hasher.transform(df))
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("risk")
        )


def fit_risk_model(
    examples: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    prior_strength: float,
) -> RiskModel:
    """Fit a logistic regression, or only a base rate if either class is missing.

    String and boolean features are categorical, and numeric features should be roughly unit scale.
    Null feature values are ignored.

    ``prior_strength`` sets the L2 regularization, which weakens as the training set grows.
    Duplicate examples are aggregated first, so the optimizer iterates over weighted distinct rows.
    """
    grouped = examples.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    weighted_examples = checkpoint(grouped.agg(F.count("*").alias("weight")))
    total_count, positive_count = weighted_examples.agg(
        F.zeroifnull(F.sum("weight")),
        F.zeroifnull(F.sum(F.col("weight") * F.col("label"))),
    ).first()
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(feature_cols),
        outputCol="features",
    )
    regression = None
    if 0 < positive_count < total_count:
        regression = LogisticRegression(
            weightCol="weight",
            regParam=prior_strength / total_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(hasher.transform(weighted_examples))
    return RiskModel(hasher, regression, (positive_count + 1) / (total_count + 2))
