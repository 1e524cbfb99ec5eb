from collections import Counter, defaultdict
from random import Random
from zlib import crc32

from shiftlake.llm.queries import document_shards, read_table
from shiftlake.llm.sharding import (
    MoveGroup,
    assign_shards,
    approve_moves,
    links_by_key,
    write_shards,
)
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, with_clashing_columns

SIZES = "doc_id long, size long"
LINKS = "doc_id long, neighbour long"


def get_validated_shard_sizes(rows) -> list[int]:
    """Assert that each shard's slots are contiguous from zero and return the shard sizes."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [
        sum(row.size for row in shard_rows) for shard_rows in rows_by_shard.values()
    ]


def test_approve_moves_allows_swaps_without_exceeding_capacity():
    swap = [MoveGroup(0, 1, 3, 0, 40), MoveGroup(1, 0, 3, 0, 38)]
    extra_move = MoveGroup(0, 1, 1, 0, 10)
    approved, shard_sizes = approve_moves([extra_move, *swap], [100, 100], capacity=105)
    assert set(approved) == set(swap) and shard_sizes == [98, 102]
    assert approve_moves(swap[:1], [100, 100], capacity=105) == ([], [100, 100])


def test_label_propagation_finds_planted_communities_and_balances_shards(spark):
    rng = Random(8)
    sizes = [(doc_id, rng.randint(5, 15)) for doc_id in range(1200)]
    links = [
        (doc_id, doc_id // 20 * 20 + rng.randrange(20))
        for doc_id in range(1200)
        for _ in range(4)
    ]
    links += [(rng.randrange(1200), rng.randrange(1200)) for _ in range(100)]
    rows = assign_shards(
        table(spark, SIZES, sizes), table(spark, LINKS, links), 4
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.25 * len(links)
    assert (
        max(get_validated_shard_sizes(rows))
        <= 1.01 * sum(size for _, size in sizes) / 4
    )


def test_splits_group_larger_than_shard_capacity(spark, tiny_partitions):
    rows = [
        (doc_id, 10, "hot" if doc_id % 3 == 0 else str(doc_id))
        for doc_id in range(2400)
    ]
    docs_df = table(spark, f"{SIZES}, digest string", rows)
    assignments = assign_shards(
        docs_df, links_by_key(docs_df, "digest"), 8, passes=2
    ).collect()
    assert (
        len(assignments) == 2400 and max(get_validated_shard_sizes(assignments)) <= 3030
    )
    assert (
        max(Counter(row.shard for row in assignments if row.doc_id % 3 == 0).values())
        > 280
    )


def test_assign_shards_handles_edge_case_rows(spark):
    docs_df = table(
        spark, SIZES, [(1, 5), (1, 5), (2, None), (None, 7), (3, 10**12), (4, 1)]
    )
    links_df = table(spark, LINKS, [(1, 2), (2, 1), (1, 2), (1, 1), (4, 99), (None, 4)])
    input_dfs = [
        with_clashing_columns(df, "shard", "target") for df in (docs_df, links_df)
    ]
    assignments = {row.doc_id: row for row in assign_shards(*input_dfs, 3).collect()}
    assert {doc_id: row.size for doc_id, row in assignments.items()} == {
        1: 10,
        2: 0,
        3: 10**12,
        4: 1,
    }
    assert assignments[1].shard == assignments[2].shard
    assert assign_shards(docs_df.limit(0), links_df.limit(0), 3).isEmpty()


def test_writes_shards_as_partition_directories(spark, tmp_path):
    assignments_df = table(
        spark, "doc_id long, shard int, slot long", [(0, 1, 1), (1, 0, 0), (2, 1, 0)]
    )
    write_shards(
        with_clashing_columns(make_documents(spark, "abc"), "slot"),
        assignments_df,
        f"{tmp_path}/out",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/shard=1"), [(2, "c", 0), (0, "a", 1)]
    )


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, small_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, small_dir, "documents").collect()
    }
    rows = document_shards(spark, small_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(t) + 1, crc32(t)) for doc_id, t in texts.items()],
    )
    shard_sizes = get_validated_shard_sizes(rows)
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.02 * min(shard_sizes)
    assert (
        len({(texts[row.doc_id], row.shard) for row in rows})
        == len(set(texts.values()))
        < len(rows)
    )
