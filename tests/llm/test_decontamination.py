"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import re
from random import Random

import pytest

from shiftlake.llm import decontamination
from shiftlake.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    contamination_report,
    decontaminate,
)
from shiftlake.llm.queries import benchmark_contamination, read_table
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents,
    apply_random_edits,
    random_words,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = random_words(Random(6), 20, "abcdéñ")


def brute_force_overlaps(doc: list[str], item: list[str]) -> list[tuple[int, int]]:
    """Return the overlapping document span at each alignment by checking every window."""
    min_matches = min(11, max(8, len(item)))
    spans = []
    for offset in range(-len(item), len(doc)):
        matches = [
            i
            for i, word in enumerate(item, offset)
            if 0 <= i < len(doc) and doc[i] == word
        ]
        windows = [[i for i in matches if start <= i < start + 13] for start in matches]
        if covered := [
            i for window in windows if len(window) >= min_matches for i in window
        ]:
            spans.append((min(covered), max(covered) + 1))
    return spans


@pytest.mark.parametrize("filter_bits", [28, 7])
def test_overlaps_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = Random(7)
    items = [
        random_words(rng, length) for length in (7, 8, 10, 11, 12, 13, 13, 14, 20, 40)
    ]
    docs = [
        random_words(rng, rng.choice([0, 3, 30]))
        + apply_random_edits(rng, item, rng.randint(0, len(item) // 4))
        + random_words(rng, rng.choice([0, 20]))
        for item in items * 25
    ]
    benchmark = table(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    actual = find_benchmark_overlaps(
        make_documents(spark, map(" ".join, docs)), benchmark
    ).drop("text_hash")
    expected = [
        (doc_id, item_id, *span)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        for span in brute_force_overlaps(doc, item)
    ]
    assert 100 < len(expected) < 225
    assert_same_rows(actual, expected)


def test_detects_contamination_regardless_of_case_punctuation_and_document_length(
    spark,
):
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E10)))
    benchmark = table(spark, ITEMS_SCHEMA, [(4, " ".join(QUESTION)), (5, cjk_text)])
    texts = [
        "!! | ".join(QUESTION).upper(),
        "”\xa0—\n“".join(QUESTION),
        "filler " * 300_000 + " ".join(QUESTION),
        f"前文{cjk_text}。",
        " ".join(QUESTION[:10]),
        " ".join(QUESTION[10:]),
    ]
    expected = [*[(True, [4], 20)] * 3, (True, [5], 16), *[(False, [], 0)] * 2]
    report = contamination_report(make_documents(spark, texts).coalesce(1), benchmark)
    assert_same_rows(report, [(doc_id, *row) for doc_id, row in enumerate(expected)])


def test_handles_null_duplicate_and_empty_inputs(spark):
    leaked_text = " ".join(QUESTION)
    benchmark = table(
        spark,
        ITEMS_SCHEMA,
        [(None, leaked_text), (None, leaked_text), (1, None), (2, "")],
    )
    clean_rows = [(1, "fine"), (1, "fine"), (2, None), (None, "")]
    docs = table(
        spark, DOCS_SCHEMA, [*clean_rows, (1, leaked_text), (None, leaked_text)]
    )
    decontaminated = decontaminate(
        with_clashing_columns(docs, "text_hash"),
        with_clashing_columns(benchmark, "seed"),
    )
    assert_same_rows(decontaminated, [(*row, "mine") for row in clean_rows])
    assert_same_rows(decontaminate(docs, benchmark.limit(0)), docs)
    assert contamination_report(docs.limit(0), benchmark).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    OverlapRule(masks=("####",))
    with pytest.raises(ValueError):
        OverlapRule(masks=("#####",))


def test_flags_contaminated_documents_in_sample_corpus(spark, small_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(row.text).split()
        for row in read_table(spark, small_dir, "benchmark").collect()
    ]
    short_ngrams, long_ngrams = (
        {" ".join(item[i : i + n]) for item in items for i in range(len(item) - n + 1)}
        for n in (6, 11)
    )
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, small_dir).collect()
        if row.is_contaminated
    }
    texts = {
        row.doc_id: normalize(row.text)
        for row in read_table(spark, small_dir, "documents").collect()
    }
    assert (
        flagged_ids
        >= {
            doc_id
            for doc_id, text in texts.items()
            if any(ngram in text for ngram in long_ngrams)
        }
        != set()
    )
    assert all(
        any(ngram in texts[doc_id] for ngram in short_ngrams) for doc_id in flagged_ids
    )
