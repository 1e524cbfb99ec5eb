"""Buddy punching detection: pairs of badges that repeatedly clock in and out together.

Punches are bucketed into a grid of punch-in by punch-out time within each department and date, and
only neighbouring cells are compared. Two optimizations limit the cost of the self-join on a skewed
cell, such as a whole site sharing one timestamp after a clock failure. Both keep the result exact:

- Prefix filtering: a pair needs ``min_days`` shared dates, so it must match on some date other
  than an employee's ``min_days - 1`` most skewed ones. Those dates are deferred, and checked only
  for candidate pairs that can still reach the threshold.
- Salting: the remaining rows of a skewed cell are spread across many tasks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.functions.clock import to_micros, micros_between, start_of_day
from shiftlake.operators.joins import (
    find_skewed_keys,
    join_on,
    large,
    measured,
    salted_join,
)
from shiftlake.runtime import checkpoint
from shiftlake.schemas import EMPLOYEE_ID

PUNCH_TIME_TOLERANCE = timedelta(seconds=10)
MIN_SHARED_DAYS = 10
SKEWED_CELL_THRESHOLD = 200

_PUNCH_DIRECTIONS = ("in", "out")
_CELL_KEYS = ["department_id", "day", "in_cell", "out_cell"]


def buddy_punch_pairs(
    punches: DataFrame,
    tolerance: timedelta = PUNCH_TIME_TOLERANCE,
    min_days: int = MIN_SHARED_DAYS,
    crowded_above: int = SKEWED_CELL_THRESHOLD,
) -> DataFrame:
    """Find employee pairs whose punch-ins and punch-outs in the same department are within
    ``tolerance`` of each other on at least ``min_days`` work dates."""
    grid = _TimeGrid(to_micros(tolerance))
    bucketed = checkpoint(
        grid.place(punches.filter(F.col("department_id").isNotNull()))
    )
    skewed_cells = find_skewed_keys(bucketed, _CELL_KEYS, crowded_above)
    if skewed_cells is None:
        badge_punches = bucketed.withColumn("badge", F.struct(EMPLOYEE_ID))
        matches = grid.shared_days(
            join_on(
                grid.searchers(badge_punches), grid.targets(badge_punches), _CELL_KEYS
            )
        )
    else:
        matches = _shared_days_with_skew_handling(
            grid, bucketed, skewed_cells, min_days, crowded_above
        )

    ids = (f"searcher.{EMPLOYEE_ID}", f"target.{EMPLOYEE_ID}")
    return (
        matches.groupBy(
            F.least(*ids).alias("employee_a"), F.greatest(*ids).alias("employee_b")
        )
        .agg(
            F.count("*").alias("shared_days"),
            F.min("day").alias("first_work_date"),
            F.max("day").alias("last_work_date"),
        )
        .filter(F.col("shared_days") >= min_days)
    )


class _TimeGrid:
    """Time grid with cells three times as wide as the tolerance, so a punch probes at most four."""

    def __init__(self, tolerance: int):
        self._tolerance = tolerance

    def place(self, punches: DataFrame) -> DataFrame:
        midnight = start_of_day(F.col("punch_apply_date"))
        offsets = punches.select(
            EMPLOYEE_ID,
            "department_id",
            F.col("punch_apply_date").alias("day"),
            *(
                micros_between(midnight, F.col(f"punch_{direction}_datetime")).alias(
                    direction
                )
                for direction in _PUNCH_DIRECTIONS
            ),
        )
        return offsets.withColumns(
            {
                f"{direction}_cell": self._cell(F.col(direction))
                for direction in _PUNCH_DIRECTIONS
            }
        )

    def targets(self, punches: DataFrame) -> DataFrame:
        """Return the target side of the join, with each punch in its own cell."""
        times = (
            F.col(direction).alias(f"target_{direction}")
            for direction in _PUNCH_DIRECTIONS
        )
        return large(
            punches.select(*_CELL_KEYS, F.col("badge").alias("target"), *times)
        )

    def searchers(self, punches: DataFrame) -> DataFrame:
        """Return the probe side, with each punch exploded to every cell that could hold a match."""
        for direction in _PUNCH_DIRECTIONS:
            bounds = (
                self._cell(F.col(direction) + sign * self._tolerance)
                for sign in (-1, 1)
            )
            punches = punches.withColumn(
                f"{direction}_cell", F.explode(F.sequence(*bounds))
            )
        return punches.withColumnRenamed("badge", "searcher")

    def shared_days(self, punch_pairs: DataFrame) -> DataFrame:
        """Return distinct (searcher, target, day) matches, where searcher < target."""
        gaps = (
            F.abs(F.col(direction) - F.col(f"target_{direction}"))
            for direction in _PUNCH_DIRECTIONS
        )
        is_match = (F.col("searcher") < F.col("target")) & (
            F.greatest(*gaps) <= self._tolerance
        )
        return (
            punch_pairs.filter(is_match).select("searcher", "target", "day").distinct()
        )

    def _cell(self, micros: Column) -> Column:
        return F.floor(micros / max(3 * self._tolerance, 1))


def _shared_days_with_skew_handling(
    grid: _TimeGrid,
    bucketed: DataFrame,
    skewed_cells: DataFrame,
    min_days: int,
    rows_per_salt: int,
) -> DataFrame:
    """Return the shared days of every pair that could reach ``min_days``."""
    # Badges are ordered by punch count first, so the one with fewer punches is the probe side.
    # The top badge never needs to probe, which avoids joining it with itself.
    badge = F.struct(F.count("*").alias("punches"), EMPLOYEE_ID).alias("badge")
    badge_counts = measured(bucketed.groupBy(EMPLOYEE_ID).agg(badge))
    top_badge_id = badge_counts.agg(F.max_by(EMPLOYEE_ID, "badge")).first()[0]
    punches = checkpoint(join_on(bucketed, badge_counts, [EMPLOYEE_ID]))
    probes = punches.filter(F.col(EMPLOYEE_ID) != top_badge_id)
    targets = grid.targets(punches)
    deferred_days = measured(_most_skewed_days(probes, skewed_cells, min_days - 1))

    initial_probes = grid.searchers(
        join_on(probes, deferred_days, ["badge", "day"], "left_anti")
    )
    salt = F.struct("target", "target_in")
    punch_pairs = salted_join(
        initial_probes, targets, _CELL_KEYS, skewed_cells, salt, rows_per_salt
    )
    matches = checkpoint(grid.shared_days(punch_pairs))

    deferred_counts = deferred_days.groupBy(F.col("badge").alias("searcher")).agg(
        F.count("*").alias("open")
    )
    candidates = (
        join_on(
            matches.groupBy("searcher", "target").count(), deferred_counts, ["searcher"]
        )
        .filter(F.col("count") + F.col("open") >= min_days)
        .select("searcher", "target")
    )
    deferred_probes = grid.searchers(
        join_on(probes, deferred_days, ["badge", "day"], "left_semi")
    )
    skewed_badges = find_skewed_keys(deferred_probes, ["searcher"], rows_per_salt)
    candidate_probes = salted_join(
        candidates,
        deferred_probes,
        ["searcher"],
        skewed_badges,
        F.struct(*_CELL_KEYS, *_PUNCH_DIRECTIONS),
        rows_per_salt,
    )
    return matches.unionByName(
        grid.shared_days(join_on(candidate_probes, targets, [*_CELL_KEYS, "target"]))
    )


def _most_skewed_days(
    punches: DataFrame, skewed_cells: DataFrame, max_days: int
) -> DataFrame:
    rank_window = Window.partitionBy("badge").orderBy(F.desc("crowd"), "day")
    return (
        join_on(punches, skewed_cells, _CELL_KEYS)
        .groupBy("badge", "day")
        .agg(F.sum("crowd").alias("crowd"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_days)
    )
