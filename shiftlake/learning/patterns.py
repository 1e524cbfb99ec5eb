"""Cluster employees by work pattern."""

from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.clock import interval
from shiftlake.functions.dates import is_weekend
from shiftlake.functions.punches import punch_duration
from shiftlake.runtime import checkpoint
from shiftlake.schemas import EMPLOYEE_ID

NIGHT_FROM_HOUR, NIGHT_UNTIL_HOUR = 18, 5
LONG_PUNCH_THRESHOLD = timedelta(hours=10)
SHARE_COLUMNS = ("night_share", "weekend_share", "long_share", "away_share")


def work_pattern_shares(punches: DataFrame, min_punches: int = 20) -> DataFrame:
    """Compute the share of night, weekend, long and non-home-department punches for each
    employee with at least ``min_punches`` punches."""
    hour = F.hour("punch_in_datetime")
    conditions = (
        (hour >= NIGHT_FROM_HOUR) | (hour < NIGHT_UNTIL_HOUR),
        is_weekend(F.col("punch_apply_date")),
        punch_duration() >= interval(LONG_PUNCH_THRESHOLD),
        F.col("department_id") != F.col("home_department_id"),
    )
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions)
    ]
    return (
        punches.groupBy(EMPLOYEE_ID)
        .agg(F.count("*").alias("punches"), *shares)
        .filter(F.col("punches") >= min_punches)
        .drop("punches")
    )


def cluster_work_patterns(
    shares: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Add ``cluster_id`` using k-means. The shares are all in [0, 1], so no scaling is needed."""
    features_df = checkpoint(
        shares.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    )
    if features_df.isEmpty():
        return features_df.withColumn("cluster_id", F.lit(0)).drop("features")
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
