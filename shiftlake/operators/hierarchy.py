"""Compute roots, depths and subtree totals of a parent-pointer forest by pointer doubling.

Each iteration doubles the distance an ancestor pointer spans, so a chain of depth d takes log2(d)
iterations. The state is always one row per node; ancestor-descendant pairs are never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.operators.joins import join_on
from shiftlake.runtime import checkpoint


def roll_up_hierarchy(nodes: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Add ``root`` and ``depth`` to each node, and sum ``measures`` over its subtree.

    ``nodes`` has a unique ``node`` and a ``parent`` that is another node, or null for a root.
    A subtree includes the node itself. Nodes in a cycle, or leading into one, get a null root and
    depth, and their totals are undefined. Other columns pass through.
    """
    is_root = F.col("parent").isNull()
    state = checkpoint(
        nodes.withColumns(
            {
                "_ancestor": F.col("parent"),
                "root": F.when(is_root, F.col("node")),
                "depth": F.when(is_root, 0),
            }
        )
    )
    stride = 1
    unresolved_count = _count_unresolved(state)
    while unresolved_count:
        state = checkpoint(
            _jump_pointers(_propagate_totals(state, measures), state, stride)
        )
        stride *= 2
        previous_count = unresolved_count
        unresolved_count = _count_unresolved(state)
        # Depths are contiguous, so if an iteration resolves no nodes, only cycles remain.
        if unresolved_count == previous_count:
            break
    return state.drop("_ancestor")


def _count_unresolved(state: DataFrame) -> int:
    return state.filter(F.col("_ancestor").isNotNull()).count()


def _propagate_totals(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add to each node the totals of its descendants exactly one stride below it."""
    if not measures:
        return state
    descendant_totals = state.groupBy(F.col("_ancestor").alias("node")).agg(
        F.struct(*(F.sum(name).alias(name) for name in measures)).alias("_below")
    )
    totals = {
        name: (F.col(name) + F.zeroifnull(f"_below.{name}")).cast(
            state.schema[name].dataType
        )
        for name in measures
    }
    return (
        join_on(state, descendant_totals, ["node"], "left")
        .withColumns(totals)
        .drop("_below")
    )


def _jump_pointers(nodes: DataFrame, state: DataFrame, stride: int) -> DataFrame:
    """Point each node at its ancestor's ancestor. Resolved nodes join to themselves."""
    targets = state.select(
        F.col("node").alias("_target"),
        F.struct("_ancestor", "root", "depth").alias("_found"),
    )
    depth_increment = F.when(F.col("_ancestor").isNull(), 0).otherwise(stride)
    sources = nodes.withColumn("_target", F.coalesce("_ancestor", "node"))
    updates = {
        "_ancestor": F.col("_found._ancestor"),
        "root": F.col("_found.root"),
        "depth": F.col("_found.depth") + depth_increment,
    }
    return (
        join_on(sources, targets, ["_target"])
        .withColumns(updates)
        .drop("_target", "_found")
    )
