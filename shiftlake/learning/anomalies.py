"""Detect anomalous punches relative to employee and department baselines.

Baselines are histograms of a few binned features, so both early and night shifts are normal for an
employee who works both. Employee histograms are smoothed toward the department's, most strongly
when history is short. Scoring is leave-one-out: each punch is excluded from its own baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.clock import hours_between
from shiftlake.functions.text import text_array
from shiftlake.operators.joins import join_on, measured
from shiftlake.operators.projection import with_column_once
from shiftlake.operators.running import split_into_counted_chunks, running_count
from shiftlake.runtime import checkpoint
from shiftlake.schemas import EMPLOYEE_ID, INT, PUNCH_KEY

BINS = 12
# Weight of the department prior, as an equivalent number of the employee's own punches.
DEPARTMENT_WEIGHT = 5
# Surprisal added for each doubling of the distance beyond the outermost bins.
TAIL_PENALTY_BITS = 4


def score_unusual_punches(punches: DataFrame) -> DataFrame:
    """Return each punch with its ``unusual_score`` (total surprisal in bits), ``main_reason``
    (top contributing feature) and ``review_rank`` within the work month."""
    features = _build_features()
    output_columns = [
        *PUNCH_KEY,
        "punch_out_datetime",
        "department_name",
        "hours_worked",
    ]
    with_features = checkpoint(
        punches.withColumns(features).select(*output_columns, *features)
    )
    binned = with_features.withColumns(
        {f"{name}_bin": _nearest_bin(name) for name in features}
    )
    with_baselines = binned
    for baseline, key in (("own", EMPLOYEE_ID), ("shared", "department_name")):
        histograms = measured(
            binned.groupBy(key).agg(_build_histogram(list(features)).alias(baseline))
        )
        with_baselines = join_on(with_baselines, histograms, [key], nulls_match=True)

    bits = F.col("bits")
    surprisals = F.array(
        *(_surprisal(index, feature) for index, feature in enumerate(features))
    )
    top_feature_position = F.array_position(bits, F.array_max(bits)).cast(INT)
    scored = with_column_once(with_baselines, "bits", surprisals).select(
        *output_columns,
        F.trunc("punch_apply_date", "month").alias("work_month"),
        sum(bits[index] for index in range(len(features))).alias("unusual_score"),
        F.element_at(text_array(features), top_feature_position).alias("main_reason"),
    )
    ordered = split_into_counted_chunks(
        scored, ["work_month"], [F.desc("unusual_score"), *PUNCH_KEY]
    )
    return ordered.scan(review_rank=running_count()).result()


def _build_features() -> dict[str, Column]:
    """Return each feature as an unclamped bin index. Null differences are treated as zero."""

    def to_bin_index(hours: Column, bin_width: float, zero_bin: int) -> Column:
        return F.floor(F.zeroifnull(hours) / bin_width + 0.5) + zero_bin

    punch_in = F.col("punch_in_datetime")
    scheduled_start = F.col("scheduled_start_datetime")
    clocked_hours = hours_between(punch_in, F.col("punch_out_datetime"))
    return {
        "reported_hours": to_bin_index(
            F.col("hours_worked").cast("double") - clocked_hours, 0.5, zero_bin=6
        ),
        "length": to_bin_index(clocked_hours, 2, zero_bin=1),
        "arrival": to_bin_index(
            hours_between(scheduled_start, punch_in), 0.5, zero_bin=4
        ),
        # Use the scheduled start when available to avoid double-counting a late arrival.
        "start_time": F.floor(
            F.hour(F.coalesce(scheduled_start, punch_in)) * BINS / 24
        ),
    }


def _nearest_bin(feature: str) -> Column:
    return F.least(F.greatest(feature, F.lit(0)), F.lit(BINS - 1)).cast(INT)


def _build_histogram(features: list[str]) -> Column:
    """Aggregate into a struct of total ``punches`` and bin ``counts``, flattened by feature."""
    counts = (
        f"count_if({feature}_bin = {index})"
        for feature in features
        for index in range(BINS)
    )
    return F.expr(f"struct(count(*) AS punches, array({', '.join(counts)}) AS counts)")


def _surprisal(feature_index: int, feature: str) -> Column:
    bin_index = F.col(f"{feature}_bin")

    def leave_one_out_probability(
        baseline: str, prior: Column, prior_weight: int
    ) -> Column:
        bin_count = F.get(f"{baseline}.counts", bin_index + feature_index * BINS) - 1
        return (bin_count + prior * prior_weight) / (
            F.col(f"{baseline}.punches") - 1 + prior_weight
        )

    department_prior = leave_one_out_probability("shared", F.lit(1 / BINS), 1)
    probability = leave_one_out_probability("own", department_prior, DEPARTMENT_WEIGHT)
    return TAIL_PENALTY_BITS * F.log2(1 + F.abs(F.col(feature) - bin_index)) - F.log2(
        probability
    )
