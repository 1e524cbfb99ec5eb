"""Exact Jaccard similarity self-join on word shingle sets, using the size-aware heavy-light method.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018).
Two sets are linked if their Jaccard similarity meets the threshold.

1. Filter out documents that share too few shingles to link to any other, which is most of a corpus.
   Collapse duplicates, and sets that differ only in shingles unique to them, into a single node.
2. Sort shingles by ascending frequency. Linked nodes must then share two shingles within short
   prefixes, which reduces the problem to an overlap join.
3. Partition nodes with similar prefixes into cells of bounded size and join the cells, so a large
   group of near-duplicates never expands into one row per pair.
4. Light (small) sets enumerate the two-element subsets of their prefixes and join on those subsets.
   Heavy sets scan the posting lists of their prefix shingles and count matches. The size threshold
   between the two is chosen to minimize the cost estimated from the data.
5. Verify each candidate cell pair exactly with one matrix multiplication.

For a group of sets that are all similar but each differ in shingles shared with other sets, exact
link counts need a number of multiplications quadratic in the group's cell count. When only clusters
are needed, the group is first linked along a spanning tree of its cells, and the join then skips
pairs already known to be in the same cluster.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.llm import arrays
from shiftlake.llm.rows import select_id_and_text, deduplicate_by_id, releasing_shuffles
from shiftlake.llm.shingles import DIGEST, compute_shingle_stats, shingle_sets
from shiftlake.operators.components import components_by_shared_token
from shiftlake.operators.joins import (
    ROWS_PER_SALT,
    find_skewed_keys,
    join_on,
    large,
    measured,
    salted_join,
)
from shiftlake.runtime import Store, checkpoint, scratch_tables

NODES_PER_CELL = 512
SHINGLES_PER_CELL = 1 << 18
_SUBSET_SIZE = 2
_MATMUL_BLOCK_COLUMNS = 4096


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    heavy_threshold: int | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their ``width``-word shingle sets.

    Documents with a similarity of at least ``percent`` percent are linked. Returns one row per
    document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in its connected
    component, including its own) and ``n_links`` (the number of other documents directly linked
    to it). Text is split on ASCII whitespace, and A to Z are lowercased. ``heavy_threshold``
    overrides the minimum set size for posting list scans; it affects performance, not results.
    If ``count_links`` is false, ``n_links`` is omitted and large groups of near-duplicates are
    much cheaper to process.

    Null, empty or blank text has no shingles and no links. Text with fewer than ``width`` words
    forms one shingle, and long text is never truncated. Rows with a null ID are dropped, and rows
    with the same ID are deduplicated by keeping the maximum text value. Other columns are
    ignored. Empty input produces empty output.
    """
    if not 50 < percent <= 100 or width < 1:
        raise ValueError(
            "percent must be above 50 and at most 100, and width at least 1"
        )
    spark = docs.sparkSession
    docs = deduplicate_by_id(select_id_and_text(docs))
    with releasing_shuffles(spark), scratch_tables(spark) as store:
        doc_stats, sets = compute_shingle_stats(docs, width, store)
        is_candidate = _meets_threshold("n_shared", "size", percent)
        sets = store(
            sets.filter((F.col("size") > 0) & (is_candidate | (F.col("copies") > 1)))
        )
        candidate_sets = store(
            _find_shared_shingles(
                docs, sets.filter(is_candidate), width, percent, store
            )
        )
        set_clusters = _cluster_sets(
            candidate_sets, percent, heavy_threshold, count_links, store
        )
        by_digest = join_on(sets, large(set_clusters), ["set_id"], "left")
        clusters = join_on(doc_stats, large(by_digest), DIGEST, "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "set_id", "doc_id").alias("component_id"),
            (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias(
                "n_links"
            ),
        )
        return checkpoint(clusters if count_links else clusters.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the lowest-ID document in each ``cluster_by_jaccard`` cluster, preserving all columns.

    Documents with no words are never treated as near-duplicates. Rows with a null ID are dropped,
    and rows with the same ID are deduplicated.
    """
    docs = deduplicate_by_id(docs)
    clusters = cluster_by_jaccard(docs, width, percent, count_links=False)
    duplicates = measured(
        clusters.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def choose_heavy_threshold(costs: Sequence[tuple[int, float, float]]) -> int:
    """Return the minimum size for heavy sets that gives the lowest total cost.

    ``costs`` holds one (size, subset cost, scan cost) tuple per size class.
    """
    sizes = sorted(size for size, _, _ in costs)

    def total_cost(threshold: int) -> float:
        return sum(
            scan_cost if size >= threshold else subset_cost
            for size, subset_cost, scan_cost in costs
        )

    return min([*sizes, 2 * max(sizes, default=1)], key=total_cost)


def _meets_threshold(part: str | Column, total: str | Column, percent: int) -> Column:
    part, total = (
        F.col(value) if isinstance(value, str) else value for value in (part, total)
    )
    return 100 * part.cast("long") >= percent * total


def _cluster_sets(
    candidate_sets: DataFrame,
    percent: int,
    heavy_threshold: int | None,
    count_links: bool,
    store: Store,
) -> DataFrame:
    """Return the ``component`` and linked document count of each ``set_id`` linked to other sets."""
    nodes = store(
        candidate_sets.groupBy("size", "likeness").agg(
            F.min("set_id").alias("node"), F.sum("copies").alias("weight")
        )
    )
    representatives = nodes.select(F.col("node").alias("set_id"), "weight")
    members = store(
        _assign_anchor_groups(
            join_on(candidate_sets, large(representatives), ["set_id"]), percent
        )
    )
    edges = _find_links(members, percent, heavy_threshold, count_links, store)

    components = _connected_components(edges)
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    node_clusters = nodes.join(large(link_counts), "node", "left").join(
        large(components), "node", "left"
    )
    n_shared = F.size("shared")
    is_intra_node_match = _meets_threshold(
        n_shared, 2 * F.col("size") - n_shared, percent
    )
    intra_node_links = F.when(
        is_intra_node_match, F.col("weight") - F.col("copies")
    ).otherwise(0)
    set_clusters = join_on(
        candidate_sets, large(node_clusters), ["size", "likeness"]
    ).select(
        "set_id",
        F.coalesce("component", "node").alias("component"),
        (F.zeroifnull("links") + intra_node_links).alias("links"),
    )
    return set_clusters.filter(F.col("links") > 0)


def _find_links(
    members: DataFrame,
    percent: int,
    heavy_threshold: int | None,
    count_links: bool,
    store: Store,
) -> DataFrame:
    """Find every link once or, if ``count_links`` is false, enough to give the same components."""
    cells = store(_partition_into_cells(members))
    threshold = (
        _estimate_heavy_threshold(cells) if heavy_threshold is None else heavy_threshold
    )
    split_cells = cells.filter(F.col("hands") > 1)
    if count_links or split_cells.isEmpty():
        return store(
            _verified(
                _find_candidate_pairs(
                    *_build_probes_and_index(cells, threshold), percent
                ),
                cells,
                percent,
            )
        )

    is_root = F.col("cell") == F.col("parent")
    root_pairs = _find_candidate_pairs(
        *_build_probes_and_index(split_cells.filter(is_root), threshold), percent
    )
    tree_pairs = root_pairs.union(split_cells.filter(~is_root).select("parent", "cell"))
    spanning_edges = store(_verified(tree_pairs, split_cells, percent))
    cells = store(
        _partition_into_cells(
            _split_by_known_cluster(members, _connected_components(spanning_edges))
        )
    )
    remaining_pairs = _find_candidate_pairs(
        *_prune_same_cluster_probes(*_build_probes_and_index(cells, threshold)), percent
    )
    return spanning_edges.union(store(_verified(remaining_pairs, cells, percent)))


def _connected_components(edges: DataFrame) -> DataFrame:
    return components_by_shared_token(
        edges.select("node", F.col("root").alias("token"))
    )


def _find_shared_shingles(
    docs: DataFrame, sets: DataFrame, width: int, percent: int, store: Store
) -> DataFrame:
    """Return each set's shared shingles, rarest first, dropping sets that share too few to link.

    Sets with the same size and ``likeness`` hash have identical shared shingles, so they are
    equally similar to any other set.
    """
    candidate_ids = measured(sets.select(F.col("set_id").alias("doc_id")))
    doc_shingles = store(
        shingle_sets(docs.join(candidate_ids, "doc_id", "semi"), width)
    )
    postings = doc_shingles.select(
        F.col("doc_id").alias("set_id"), F.explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    shared = (
        join_on(
            postings, large(frequencies.filter(F.col("frequency") > 1)), ["shingle"]
        )
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias(
                "shared"
            )
        )
    )
    fingerprint = F.array(
        *(F.xxhash64(F.lit(seed), "shared.shingle") for seed in (1, 2))
    )
    return (
        shared.join(large(sets), "set_id")
        .filter(_meets_threshold(F.size("shared"), "size", percent))
        .select("set_id", "size", "copies", "shared", fingerprint.alias("likeness"))
    )


def _assign_anchor_groups(nodes: DataFrame, percent: int) -> DataFrame:
    """Assign each node a group key (``crowd``) from its size class and anchor shingle.

    The anchor is the rarest of the frequent shingles in the prefix, and near-duplicates usually
    share it. The grouping only affects performance; any grouping produces the same links.
    """
    min_overlap = F.floor((percent * F.col("size") + 99) / 100)
    prefix_length = (F.size("shared") - min_overlap + _SUBSET_SIZE).cast("int")
    max_frequency = F.element_at("prefix", -1)["frequency"]
    anchor = F.filter("prefix", lambda entry: 2 * entry["frequency"] >= max_frequency)[
        0
    ]
    size_class = F.pow(2, F.floor(F.log2("size"))).cast("long")
    return nodes.withColumn("prefix", F.slice("shared", 1, prefix_length)).select(
        "set_id",
        "size",
        "weight",
        size_class.alias("size_class"),
        F.xxhash64(anchor["shingle"], size_class).alias("crowd"),
        F.lit(None).cast("long").alias("known_class"),
        F.col("shared.shingle").alias("shingles"),
        F.col("prefix.shingle").alias("prefix"),
    )


def _cell_capacity() -> Column:
    """Return the target number of nodes per cell for a size class."""
    return F.least(
        F.lit(NODES_PER_CELL), F.ceil(SHINGLES_PER_CELL / (2 * F.col("size_class")))
    )


def _partition_into_cells(members: DataFrame) -> DataFrame:
    """Hash-partition each anchor group into as many cells as it needs (``hands``).

    A group's cells form a binary tree through the ``parent`` column.
    """
    cell_counts = members.groupBy("crowd").agg(
        F.ceil(F.count("*") / F.max(_cell_capacity())).alias("hands")
    )
    with_cell_counts = join_on(
        members, measured(cell_counts.filter(F.col("hands") > 1)), ["crowd"], "left"
    )
    bucket = F.pmod(F.xxhash64("set_id"), F.col("hands"))
    return (
        with_cell_counts.fillna({"hands": 1})
        .groupBy(F.xxhash64("crowd", bucket).alias("cell"))
        .agg(
            F.max(F.xxhash64("crowd", F.shiftright(bucket, 1))).alias("parent"),
            *(
                F.max(name).alias(name)
                for name in ("size_class", "known_class", "hands")
            ),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.count("*").alias("n_members"),
            F.collect_list("prefix").alias("prefixes"),
            F.collect_list(F.struct("set_id", "size", "weight", "shingles")).alias(
                "members"
            ),
        )
    )


def _split_by_known_cluster(members: DataFrame, components: DataFrame) -> DataFrame:
    """Give each component large enough to fill a cell its own groups and ``known_class`` label."""
    sizes = components.groupBy("component").count()
    node_components = join_on(components, large(sizes), ["component"]).unionByName(
        sizes.withColumn("node", F.col("component"))
    )
    with_components = members.join(
        large(node_components), F.col("set_id") == F.col("node"), "left"
    )
    known_cluster = F.when(F.col("count") >= _cell_capacity(), F.col("component"))
    return with_components.withColumns(
        {"known_class": known_cluster, "crowd": F.xxhash64("crowd", known_cluster)}
    )


def _explode_prefix_shingles() -> Column:
    return F.explode(F.array_distinct(F.flatten("prefixes"))).alias("signature")


def _estimate_heavy_threshold(cells: DataFrame) -> int:
    """Choose the heavy threshold by comparing subset enumeration and posting list scan costs.

    Costs are collected per size class, of which there are few. A subset is enumerated once per
    member and then matches the same subset in the other cells of its anchor group.
    """
    n_subsets = F.aggregate(
        "prefixes", F.lit(0.0), lambda acc, p: acc + F.size(p) / 2 * (F.size(p) - 1)
    )
    subset_costs = cells.groupBy("size_class").agg(
        F.sum(n_subsets * (1 + F.col("hands") / F.col("n_members")))
    )
    postings = cells.select("size_class", _explode_prefix_shingles()).groupBy(
        "signature", "size_class"
    )
    posting_stats = (
        postings.count()
        .groupBy("signature")
        .agg(
            F.sum("count").cast("double").alias("length"),
            F.collect_list(F.struct("size_class", "count")).alias("readers"),
        )
    )
    scans = posting_stats.select("length", F.inline("readers")).groupBy("size_class")
    scan_costs = dict(scans.agg(F.sum(F.col("length") * F.col("count"))).collect())
    return choose_heavy_threshold(
        [(size, cost, scan_costs[size]) for size, cost in subset_costs.collect()]
    )


def _build_probes_and_index(
    cells: DataFrame, heavy_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Build each cell's subset or shingle probes and the inverted index to join them against.

    A subset match counts as two shared shingles; a posting list match counts as one.
    """
    cells = cells.withColumn("is_heavy", F.col("size_class") >= heavy_threshold)
    cell_info = F.struct(
        "cell", "least", "most", "n_members", "is_heavy", "known_class"
    ).alias("this")
    prefix_tail = F.slice("prefix", F.col("place") + 2, F.size("prefix"))
    subsets = (
        cells.filter(~F.col("is_heavy"))
        .select(cell_info, F.explode(F.array_distinct("prefixes")).alias("prefix"))
        .select("this", "prefix", F.posexplode("prefix").alias("place", "first"))
        .select("this", "first", F.explode(prefix_tail).alias("second"))
        .select("this", F.xxhash64("first", "second").alias("signature"))
        .distinct()
    )
    postings = cells.select(cell_info, _explode_prefix_shingles())
    heavy_probes = postings.filter(F.col("this.is_heavy")).withColumn("votes", F.lit(1))
    probes = subsets.withColumn("votes", F.lit(_SUBSET_SIZE)).union(heavy_probes)
    return probes, subsets.union(postings).withColumnRenamed("this", "other")


def _prune_same_cluster_probes(
    probes: DataFrame, index: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prevent cells in a signature's most frequent known cluster from joining with each other.

    These cells probe an alternate join key, under which only cells outside the cluster are indexed.
    """
    counts = index.groupBy("signature", F.col("other.known_class")).count().dropna()
    most_frequent = F.max(F.struct("count", "known_class"))["known_class"]
    top_clusters = measured(
        counts.groupBy("signature").agg(most_frequent.alias("ruling"))
    )
    probes, index = (
        join_on(df, top_clusters, ["signature"], "left") for df in (probes, index)
    )
    key = F.col("signature")
    alt_key = F.xxhash64("signature", "ruling")
    top_cluster = F.col("ruling")
    probe_key = F.when(F.col("this.known_class") == top_cluster, alt_key).otherwise(key)
    is_outside_cluster = top_cluster.isNotNull() & ~top_cluster.eqNullSafe(
        F.col("other.known_class")
    )
    index_keys = F.when(is_outside_cluster, F.array(key, alt_key)).otherwise(
        F.array(key)
    )
    return (
        probes.select("this", "votes", probe_key.alias("signature")),
        index.select("other", F.explode(index_keys).alias("signature")),
    )


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, percent: int
) -> DataFrame:
    """Return distinct cell pairs that share at least two prefix shingles but no known cluster."""
    skewed_keys = find_skewed_keys(index, ["signature"], ROWS_PER_SALT)
    matches = salted_join(
        probes, index, ["signature"], skewed_keys, F.col("other.cell")
    )

    left_cell = F.col("this.cell")
    right_cell = F.col("other.cell")
    is_canonical_pair = (left_cell < right_cell) | (
        (left_cell == right_cell) & (F.col("this.n_members") > 1)
    )
    return (
        matches.filter(
            is_canonical_pair | (F.col("this.is_heavy") & ~F.col("other.is_heavy"))
        )
        .filter(
            F.coalesce(
                F.col("this.known_class") != F.col("other.known_class"), F.lit(True)
            )
        )
        .filter(_meets_threshold("this.most", "other.least", percent))
        .filter(_meets_threshold("other.most", "this.least", percent))
        .groupBy(left_cell.alias("left_cell"), right_cell.alias("right_cell"))
        .agg(F.sum("votes").alias("votes"))
        .filter(F.col("votes") >= _SUBSET_SIZE)
        .drop("votes")
    )


def _verified(candidates: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """Verify candidate cell pairs using exact Jaccard similarity.

    Returns each linked node's weighted link count and minimum reachable node ID, per cell pair.
    """
    tiles = candidates
    for side in ("left", "right"):
        members = cells.select(
            F.col("cell").alias(f"{side}_cell"), F.col("members").alias(side)
        )
        tiles = join_on(tiles, large(members), [f"{side}_cell"])

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["left"], batch["right"])
            results = [
                _verify_tile(left.values, right.values, percent)
                for left, right in pairs
            ]
            yield pa.record_batch(
                list(np.hstack(results)), names=["node", "root", "links"]
            )

    return tiles.select("left", "right").mapInArrow(
        verify_batches, "node long, root long, links long"
    )


def _verify_tile(
    left: pa.StructArray, right: pa.StructArray, percent: int
) -> np.ndarray:
    (left_ids, right_ids), (left_sizes, right_sizes), (left_weights, right_weights) = (
        (left.field(name).to_numpy(), right.field(name).to_numpy())
        for name in ("set_id", "size", "weight")
    )
    overlaps = _intersection_sizes(left.field("shingles"), right.field("shingles"))
    is_link = 100 * overlaps >= percent * (left_sizes[:, None] + right_sizes - overlaps)
    if left_ids[0] == right_ids[0]:
        is_link &= left_ids[:, None] < right_ids
    nodes = np.concatenate([left_ids, right_ids])
    link_counts = np.concatenate([is_link @ right_weights, left_weights @ is_link])
    rows, columns = np.nonzero(is_link)
    return np.stack(
        [
            nodes,
            _min_node_per_component(nodes, rows, columns + len(left_ids)),
            link_counts,
        ]
    )[:, link_counts > 0]


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices in column blocks."""
    combined = pa.concat_arrays([left, right])
    shingles, columns = arrays.distinct(combined.flatten().to_numpy().view(np.uint64))
    rows = arrays.lengths_to_segment_ids(combined.value_lengths().to_numpy())
    block_ids, columns = np.divmod(columns, _MATMUL_BLOCK_COLUMNS)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    order = np.argsort(block_ids, kind="stable")
    for block in np.split(order, arrays.find_run_offsets(block_ids[order])[1:-1]):
        incidence = np.zeros(
            (len(combined), min(len(shingles), _MATMUL_BLOCK_COLUMNS)), np.float32
        )
        incidence[rows[block], columns[block]] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps


def _min_node_per_component(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node ID in each node's component. Edges are indices into ``nodes``."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    src = inverse[src]
    dst = inverse[dst]
    while (roots[src] != roots[dst]).any():
        low, high = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return unique_nodes[roots[inverse]]
