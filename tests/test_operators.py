"""Test the table operators against brute-force results, with a hot key and tiny partitions."""

from collections import Counter
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from shiftlake.operators.asof import as_of_join
from shiftlake.operators.components import components_by_shared_token
from shiftlake.operators.hierarchy import roll_up_hierarchy
from shiftlake.operators.joins import find_skewed_keys, join_on, salted_join
from shiftlake.operators.merge import find_new_rows, upsert, with_merge_action
from shiftlake.operators.running import (
    CHUNK,
    split_into_counted_chunks,
    running_max,
    running_min,
    running_sum,
)
from shiftlake.operators.similarity import similar_pairs
from tests.building import FIRST_LOAD, NEXT_LOAD, table
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("tiny_partitions")


def test_null_join_keys_match_only_when_enabled(spark):
    df = table(spark, "key string", [("a",), ("",), (None,)])
    assert_same_rows(join_on(df, df, ["key"]), [("a",), ("",)])
    assert_same_rows(join_on(df, df, ["key"], "left_anti"), [(None,)])
    assert_same_rows(join_on(df, df, ["key"], nulls_match=True), df)


def test_upsert_inserts_new_keys_and_replaces_existing_keys(spark):
    schema = "key string, loaded_at timestamp_ntz, source_file string"
    target_df = table(spark, schema, [("a", FIRST_LOAD, "1"), (None, FIRST_LOAD, "1")])
    batch_df = table(spark, schema, [("b", NEXT_LOAD, "2"), (None, NEXT_LOAD, "2")])
    assert_same_rows(
        find_new_rows(target_df, batch_df, ["key"]).select("key"), [("b",)]
    )
    assert_same_rows(
        with_merge_action(
            target_df, upsert(target_df, batch_df, ["key"]), ["key"]
        ).drop("loaded_at"),
        [("a", "1", "kept"), ("b", "2", "inserted"), (None, "2", "replaced")],
    )


def test_salted_join_does_not_drop_or_duplicate_rows(spark):
    rows = [("hot" if i % 2 else str(i % 10), i) for i in range(60)]
    left = table(spark, "key string, a int", rows)
    right = table(spark, "key string, b int", rows)
    skewed_keys = find_skewed_keys(right, ["key"], above=7)
    assert_same_rows(skewed_keys, [("hot", 30)])
    assert find_skewed_keys(right, ["key"], above=30) is None
    assert_same_rows(
        salted_join(left, right, ["key"], skewed_keys, F.col("b"), rows_per_salt=7),
        [
            (left_key, a, b)
            for left_key, a in rows
            for right_key, b in rows
            if left_key == right_key
        ],
    )


def test_running_aggregates_carry_across_hot_key_chunks(spark):
    rng = Random(1)
    keys = ["hot", "hot", None, None, "a", "z"]
    values = [None, *range(99)]
    rows = [(rng.choice(keys), position, rng.choice(values)) for position in range(600)]
    value_col = F.col("value")
    chunked = split_into_counted_chunks(
        table(spark, "key string, turn int, value int", rows), ["key"], ["turn"]
    )
    max_chunk_size = (
        chunked.rows.groupBy("key", CHUNK).count().agg(F.max("count")).first()[0]
    )
    assert max_chunk_size < len(rows) / 6

    forward_scan = chunked.scan(
        total=running_sum(value_col), best=running_max(value_col, inclusive=False)
    )
    bidirectional_scan = forward_scan.reversed().scan(
        least_later=running_min(value_col, inclusive=False)
    )
    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        aggregates = (
            sum(preceding) + (value or 0),
            max(preceding, default=None),
            min(following, default=None),
        )
        expected.append((key, position, value, *aggregates))
    assert_same_rows(bidirectional_scan.result(), expected)


def test_as_of_join(spark):
    rng = Random(2)
    events = [(rng.choice("hhhhabc"), rng.randrange(60)) for _ in range(300)]
    versions = [("h", start, rng.choice([None, "x", "y"])) for start in range(5, 60, 7)]
    versions += [("a", None, "always"), ("a", 30, "later"), ("b", 59, "last")]
    expected = []
    for key, event_time in events:
        candidate_labels = [
            label
            for k, start, label in versions
            if k == key and (start or 0) <= event_time
        ]
        expected += [(key, event_time, label) for label in candidate_labels[-1:]]
    joined = as_of_join(
        table(spark, "key string, time int", events),
        table(spark, "key string, start int, label string", versions),
        ["key"],
        "time",
        "start",
    )
    assert_same_rows(joined, expected)


def test_hierarchy_rollup_handles_deep_chains_high_fanout_and_cycles(spark):
    rng = Random(3)
    parents = {0: None, 300: 300, 301: 302, 302: 303, 303: 301, 304: None}
    parents |= {node: node - 1 for node in range(1, 130)}
    parents |= {node: 64 for node in range(130, 300)}
    parents |= {node: rng.randrange(250, node) for node in range(305, 400)}

    def get_path_to_root(node):
        visited = []
        while node is not None and node not in visited:
            visited.append(node)
            node = parents[node]
        return visited if node is None else []

    paths = {node: get_path_to_root(node) for node in parents}
    subtree_sizes = Counter(ancestor for path in paths.values() for ancestor in path)
    nodes = table(
        spark,
        "node int, parent int, size long",
        [(n, p, 1) for n, p in parents.items()],
    )
    size_col = F.when(F.col("root").isNotNull(), F.col("size"))
    assert_same_rows(
        roll_up_hierarchy(nodes, ["size"]).select("node", "root", "depth", size_col),
        [
            (
                (node, path[-1], len(path) - 1, subtree_sizes[node])
                if path
                else (node, None, None, None)
            )
            for node, path in paths.items()
        ],
    )


def test_connected_components_handle_long_chains_and_skewed_token(spark):
    nodes = Random(4).sample(range(200), 200)
    chain = nodes[:100]
    ring = nodes[100:120]
    clique = nodes[120:190]
    tokens = [
        (node, f"chain {i + step}") for i, node in enumerate(chain) for step in (0, 1)
    ]
    tokens += [
        (node, f"ring {(i + step) % 20}")
        for i, node in enumerate(ring)
        for step in (0, 1)
    ]
    tokens += [(node, "crowd") for node in clique] + [
        (node, f"own {node}") for node in nodes[190:]
    ]
    assert_same_rows(
        components_by_shared_token(table(spark, "node int, token string", tokens)),
        [
            (node, min(component))
            for component in (chain, ring, clique)
            for node in sorted(component)[1:]
        ],
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        substitute_or_delete_costs = (
            min(row[j] + (char_a != char_b), row[j + 1] + 1)
            for j, char_b in enumerate(b)
        )
        row = list(
            accumulate(
                substitute_or_delete_costs,
                lambda acc, cost: min(acc + 1, cost),
                initial=i,
            )
        )
    return row[-1]


@pytest.mark.parametrize(("max_edits", "rows_per_salt"), [(1, 500), (2, 500), (2, 5)])
def test_similar_pairs_finds_all_pairs_within_edit_distance(
    spark, max_edits, rows_per_salt
):
    rng = Random(5)
    rows = [
        (row_id, "".join(rng.choices("abé😀", k=rng.randrange(1, 10))), row_id % 5 == 0)
        for row_id in range(250)
    ]
    pair_distances = [
        (id_a, id_b, block_a, edit_distance(text_a, text_b))
        for (id_a, text_a, block_a), (id_b, text_b, block_b) in combinations(rows, 2)
        if block_a == block_b
    ]
    texts = table(spark, "id int, text string, block boolean", rows)
    assert_same_rows(
        similar_pairs(texts, ["block"], max_edits, rows_per_salt),
        [pair for pair in pair_distances if pair[-1] <= max_edits],
    )
