from itertools import combinations
from random import Random

import pytest

from shiftlake.llm import jaccard
from shiftlake.llm.jaccard import (
    choose_heavy_threshold,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from shiftlake.llm.queries import read_table, similar_documents
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents,
    apply_random_edits,
    tokenize_ascii,
    random_words,
    with_clashing_columns,
)


def brute_force_clusters(
    texts: dict, width: int, threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize_ascii(text)
        starts = range(max(1, len(words) - width + 1)) if words else []
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    component, degrees = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            low, high = sorted([component[a], component[b]])
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Build duplicates, edit chains and clusters of varied sizes, above and below the threshold."""
    rng, word_lists = Random(1), []
    for length in (8, 12, 20, 45, 120, 400, 6000):
        original = edited = random_words(rng, length)
        for _ in range(6):
            edited = apply_random_edits(rng, edited, max(1, length // 70))
            word_lists += [original, edited, original[: -rng.randint(1, length // 4)]]
    template = random_words(rng, 80)
    boilerplate = random_words(rng, 60)
    word_lists += [[*template, f"filled{i}"] for i in range(30)]
    word_lists += [
        apply_random_edits(rng, template, rng.randint(1, 3)) for _ in range(60)
    ]
    word_lists += [
        boilerplate + random_words(rng, extra) for extra in (0, 7, 7, 7, 30, 30)
    ]
    word_lists += [
        prefix + random_words(rng, 7) for prefix in [random_words(rng, 60)] * 3
    ]
    rng.shuffle(word_lists)
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "É a",
        "é a",
        "a\xa0b",
        "a b",
        "ha " * 99,
        "ha " * 7,
    ]
    return [*map(" ".join, word_lists), *edge_cases]


@pytest.mark.parametrize(
    ("width", "percent", "heavy_from"),
    [(4, 85, None), (5, 80, 1), (2, 60, 64), (4, 85, 1000)],
)
def test_clusters_match_brute_force_for_any_heavy_threshold(
    spark, monkeypatch, width, percent, heavy_from
):
    monkeypatch.setattr(jaccard, "NODES_PER_CELL", 512 if heavy_from is None else 2)
    texts = make_near_duplicate_texts()
    clusters_df = cluster_by_jaccard(
        make_documents(spark, texts).repartition(width), width, percent, heavy_from
    )
    assert_same_rows(
        clusters_df, brute_force_clusters(dict(enumerate(texts)), width, percent)
    )


@pytest.mark.parametrize(("width", "percent", "heavy_from"), [(5, 80, 1), (2, 85, 128)])
def test_clusters_match_brute_force_without_link_counts(
    spark, monkeypatch, width, percent, heavy_from
):
    monkeypatch.setattr(jaccard, "NODES_PER_CELL", 2)
    texts = make_near_duplicate_texts()
    clusters_df = cluster_by_jaccard(
        make_documents(spark, texts), width, percent, heavy_from, count_links=False
    )
    expected = brute_force_clusters(dict(enumerate(texts)), width, percent)
    assert_same_rows(clusters_df, [row[:3] for row in expected])


def test_deduplicating_large_cluster_verifies_few_pairs_per_cell(spark, monkeypatch):
    rng = Random(3)
    original_verify = jaccard._verified
    pair_counts = []
    template = random_words(rng, 300)
    texts = [" ".join(apply_random_edits(rng, template, 2)) for _ in range(1600)]

    def count_and_verify(candidates_df, *args):
        pair_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "NODES_PER_CELL", 16)
    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    assert_same_rows(
        drop_near_duplicates(make_documents(spark, texts)), [(0, texts[0])]
    )
    assert sum(pair_counts) < 10 * len(texts) / 16


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    other_words = [f"v{i}" for i in range(100)]
    docs_df = make_documents(
        spark, map(" ".join, [words, words[:85], other_words, other_words[:84]])
    )
    expected = [(0, 100, 0, 1), (1, 85, 0, 1), (2, 100, 2, 0), (3, 84, 3, 0)]
    assert_same_rows(cluster_by_jaccard(docs_df, width=1, percent=85), expected)


def test_heavy_threshold_is_set_where_scanning_becomes_cheaper():
    assert (
        choose_heavy_threshold([(4, 10, 900), (64, 500, 600), (512, 9000, 700)]) == 512
    )
    assert choose_heavy_threshold([(4, 10, 9), (64, 500, 60)]) == 4
    assert choose_heavy_threshold([(4, 10, 900)]) > 4


def test_drop_near_duplicates_handles_nulls_and_duplicate_ids(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (5, "A b"),
        (None, "a b"),
        (6, None),
        (7, None),
        (8, "x"),
        (8, "y"),
    ]
    docs_df = with_clashing_columns(
        table(spark, DOCS_SCHEMA, rows), "component_id", "crowd"
    )
    expected = [(3, "a b"), (6, None), (7, None), (8, "y")]
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, "mine", "mine") for row in expected]
    )


def test_rejects_threshold_of_50_percent(spark):
    with pytest.raises(ValueError):
        cluster_by_jaccard(make_documents(spark, []), percent=50)


def test_sample_corpus_matches_brute_force(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        similar_documents(spark, small_dir), brute_force_clusters(texts, 4, 85)
    )
