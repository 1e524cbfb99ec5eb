"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Linked documents start evenly distributed. Each pass uses joins to count neighbours per shard and
proposes moves that reduce the edge cut. Moves are approved, highest gain first, up to each shard's
capacity. Unlinked documents do not affect the edge cut, so they skip propagation and are assigned
last to balance the shards.

Everything uses DataFrame expressions. The driver collects only aggregates, whose number depends on
the shard count and not on the data.
"""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.rows import hash_to_unit_interval
from shiftlake.operators.joins import join_on, large
from shiftlake.operators.running import split_into_chunks, running_count, running_sum
from shiftlake.runtime import checkpoint

MAX_SHARDS = 256

_GAIN_CLASSES = 8
_MOVE_GROUPS = 8192
_MOVE_GROUP_KEY = ("shard", "target", "gain", "lot")


class MoveGroup(NamedTuple):
    """Proposed moves of similar gain between two shards, approved or rejected together."""

    shard: int
    target: int
    gain: int
    lot: int
    size: int


def links_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Link each ``doc_id`` to the smallest id with the same non-null ``key``, as ``neighbour``."""
    keyed = docs.select("doc_id", F.col(key).alias("key"))
    groups = keyed.groupBy("key").agg(
        F.min("doc_id").alias("neighbour"), F.count("*").alias("n")
    )
    linked = join_on(keyed, large(groups.filter(F.col("n") > 1)), ["key"])
    return linked.filter(F.col("doc_id") != F.col("neighbour")).select(
        "doc_id", "neighbour"
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    passes: int = 12,
    slack: float = 0.01,
) -> DataFrame:
    """Assign each document (``doc_id``, ``size``) a ``shard`` and a consecutive 0-based ``slot``.

    ``links`` are undirected pairs of ``doc_id`` and ``neighbour``. No move takes a shard more than
    ``slack`` above the mean size, so a group larger than a shard is split. Unlinked documents then
    balance the other shards to within about one small document.

    A null size counts as 0. Rows with a null id are dropped, and rows with the same id are merged
    by summing their sizes. Links are deduplicated; self-links and links to null or unknown ids are
    ignored. On a tie a document stays in its current shard. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    directions = F.array(
        F.struct("doc_id", "neighbour"),
        F.struct(
            F.col("neighbour").alias("doc_id"), F.col("doc_id").alias("neighbour")
        ),
    )
    edges = checkpoint(
        links.filter(F.col("doc_id") != F.col("neighbour"))
        .select(F.inline(directions))
        .distinct()
    )
    nodes = checkpoint(_with_degrees(docs, edges))
    total_size, mean_size = (
        value or 0 for value in nodes.agg(F.sum("size"), F.avg("size")).first()
    )
    ordered_nodes = checkpoint(_order_by_size_class(nodes, mean_size))

    assignments, loads = _fill_shards(
        ordered_nodes.filter(F.col("is_linked")), [0] * shards
    )
    capacity = (1 + slack) * total_size / shards
    for pass_index in range(passes):
        proposals = checkpoint(
            _propose_moves(
                assignments, edges, pass_index, lots=max(1, _MOVE_GROUPS // shards**2)
            )
        )
        groups = (
            proposals.groupBy("is_awake", *_MOVE_GROUP_KEY).agg(F.sum("size")).collect()
        )
        if not approve_moves([MoveGroup(*row[1:]) for row in groups], loads, capacity)[
            0
        ]:
            break
        approved, loads = approve_moves(
            [MoveGroup(*row[1:]) for row in groups if row.is_awake], loads, capacity
        )
        assignments = checkpoint(
            _apply_moves(assignments, proposals.filter(F.col("is_awake")), approved)
        )
    unlinked_assignments, _ = _fill_shards(
        ordered_nodes.filter(~F.col("is_linked")), loads
    )

    all_assignments = assignments.unionByName(unlinked_assignments).select(
        "doc_id", "size", "shard"
    )
    numbered = (
        split_into_chunks(all_assignments, ["shard"], ["doc_id"])
        .scan(slot=running_count())
        .result()
    )
    return numbered.withColumn("slot", F.col("slot") - 1)


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write the documents as Parquet to a new directory, partitioned by shard and sorted by slot.

    Any ``shard`` or ``slot`` column in ``docs`` is replaced by the one from ``assignments``.
    """
    slots = assignments.select("doc_id", "shard", "slot")
    sharded = docs.drop("shard", "slot").join(large(slots), "doc_id")
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def approve_moves(
    lots: Sequence[MoveGroup], loads: Sequence[int], capacity: float
) -> tuple[list[MoveGroup], list[int]]:
    """Return the approved move groups and the resulting shard loads.

    All groups start out approved so that full shards can swap documents. Each shard over capacity
    then rejects its lowest-gain incoming groups until it fits.
    """
    limits, loads = [max(load, capacity) for load in loads], list(loads)
    incoming: list[list[MoveGroup]] = [[] for _ in loads]
    for group in sorted(lots, key=lambda group: (-group.gain, group.size, group)):
        incoming[group.target].append(group)
        loads[group.target] += group.size
        loads[group.shard] -= group.size
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        while loads[shard] > limits[shard]:
            group = incoming[shard].pop()
            loads[shard] -= group.size
            loads[group.shard] += group.size
            pending_shards.append(group.shard)
    return [group for approved in incoming for group in approved], loads


def _with_degrees(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each document's total size with ``is_linked`` and ``is_follower`` flags.

    A follower's only edge is to a smaller id, such as a duplicate linked to its original.
    """
    sizes = docs.select(
        "doc_id", F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size")
    )
    degree = F.count("neighbour")
    nodes = (
        sizes.unionByName(edges, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.sum("size").alias("size"),
            (degree > 0).alias("is_linked"),
            ((degree == 1) & (F.min("neighbour") < F.col("doc_id"))).alias(
                "is_follower"
            ),
        )
    )
    return nodes.dropna(subset=["doc_id", "size"])


def _order_by_size_class(nodes: DataFrame, mean_size: float) -> DataFrame:
    """Order documents pseudorandomly within size classes, adding their byte offset as ``ahead``."""
    size = F.col("size")
    size_class = (
        F.when(size > 2 * mean_size, 0).when(size > mean_size / 2, 1).otherwise(2)
    )
    classified = nodes.withColumns(
        {"grade": size_class, "ticket": hash_to_unit_interval("doc_id")}
    )
    ordered = split_into_chunks(
        classified, ["is_linked", "grade"], ["ticket", "doc_id"]
    )
    return ordered.scan(ahead=running_sum(F.col("size"), inclusive=False)).result()


def _fill_shards(
    ordered_nodes: DataFrame, loads: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Assign documents to the least loaded shards, largest size class first to limit skew."""
    loads, shard = list(loads), F.lit(0)
    for size_class, total_size in sorted(
        ordered_nodes.groupBy("grade").agg(F.sum("size")).collect()
    ):
        target = _range_index(
            F.col("ahead") + F.col("size") / 2, _compute_fill_amounts(loads, total_size)
        )
        assigned = ordered_nodes.filter(F.col("grade") == size_class).select(
            target.alias("shard"), "size"
        )
        for shard_id, size in assigned.groupBy("shard").agg(F.sum("size")).collect():
            loads[shard_id] += size
        shard = F.when(F.col("grade") == size_class, target).otherwise(shard)
    return (
        ordered_nodes.select("doc_id", "size", "is_follower", shard.alias("shard")),
        loads,
    )


def _compute_fill_amounts(loads: Sequence[int], total_size: int) -> list[float]:
    """Split ``total_size`` across shards to equalize the lowest loads (water-filling)."""
    target_load = min(
        (total_size + load_sum) / n
        for n, load_sum in enumerate(accumulate(sorted(loads)), start=1)
    )
    return [max(0.0, target_load - load) for load in loads]


def _range_index(position: Column, lengths: Sequence[float]) -> Column:
    ends = F.lit(list(accumulate(lengths))[:-1]).cast("array<double>")
    return F.size(F.filter(ends, lambda end: end <= position))


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, pass_index: int, lots: int
) -> DataFrame:
    """Propose the best target for documents with more neighbours in another shard than their own.

    Neighbours that move simultaneously could oscillate forever. The first pass therefore activates
    only followers, which co-locates groups of duplicates, and later passes activate a random half.
    """
    targets = assignments.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    neighbour_counts = (
        join_on(edges, large(targets), ["neighbour"])
        .groupBy("doc_id", "target")
        .count()
    )
    tie_break = hash_to_unit_interval("doc_id", "target", F.lit(pass_index)) / 2
    local_count = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    is_active = (
        hash_to_unit_interval("doc_id", F.lit(-pass_index)) < 0.5
        if pass_index
        else F.col("is_follower")
    )
    return (
        neighbour_counts.join(large(assignments), "doc_id")
        .groupBy("doc_id", "size", "shard", is_active.alias("is_awake"))
        .agg(
            F.max_by("target", F.col("count") + tie_break).alias("target"),
            F.least(F.max("count") - local_count, F.lit(_GAIN_CLASSES))
            .cast("int")
            .alias("gain"),
        )
        .filter(F.col("gain") > 0)
        .withColumn(
            "lot",
            (hash_to_unit_interval("doc_id", F.lit(pass_index)) * lots).cast("int"),
        )
    )


def _apply_moves(
    assignments: DataFrame, proposals: DataFrame, approved: Sequence[MoveGroup]
) -> DataFrame:
    """Reassign the documents in approved move groups to their target shards.

    There are at most ``_GAIN_CLASSES * MAX_SHARDS ** 2`` groups, so they can be broadcast.
    """
    groups_json = F.lit(
        json.dumps([group[: len(_MOVE_GROUP_KEY)] for group in approved])
    )
    groups = assignments.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.from_json(groups_json, "array<array<int>>")).alias("granted")
    )
    is_approved = F.array(*_MOVE_GROUP_KEY) == F.col("granted")
    moves = proposals.join(F.broadcast(groups), is_approved, "semi").select(
        "doc_id", "target"
    )
    with_targets = assignments.join(large(moves), "doc_id", "left")
    return with_targets.withColumn("shard", F.coalesce("target", "shard")).drop(
        "target"
    )
