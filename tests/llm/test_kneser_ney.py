import math
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from shiftlake.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    NgramModel,
    estimate_discounts,
    score_text,
    train_ngram_model,
)
from shiftlake.llm.queries import document_likelihoods, read_table
from tests.llm.corpus import make_documents, tokenize_ascii, with_clashing_columns


class ReferenceKneserNeyModel:
    """In-memory Kneser-Ney reference implementation that follows the textbook definition."""

    def __init__(self, texts, order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.seen = Counter(ngram[-1] for ngram in counts.elements())
        self.kept = Counter()
        self.total = Counter()
        self.freed = defaultdict(float)
        for _ in range(order):
            counts_of_counts = Counter(counts.values())
            discounts = estimate_discounts(
                *(counts_of_counts[count] for count in (1, 2, 3, 4))
            )
            for ngram, count in counts.items():
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += count - self.kept[ngram]
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = [*["start"] * (self.order - 1), *tokenize_ascii(text), "end"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram) -> float:
        if not ngram:
            return 1 / (len(self.seen) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.total[ngram[:-1]]
        return (
            (self.kept[ngram] + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, texts) -> list[float]:
        scores = []
        smoothed_total = self.seen.total() + 0.1 * (len(self.seen) + 1)
        for ngrams in map(self.ngrams, texts):
            counts = [self.seen[ngram[-1]] for ngram in ngrams]
            base_score = sum(
                math.log10((count + 0.1) / smoothed_total) for count in counts
            )
            score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
            scores += [len(ngrams), sum(map(bool, counts)), base_score, score]
        return scores


def make_zipf_texts(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    words, weights = zip(*((f"W{rank}", rank**-1.2) for rank in range(1, 900)))
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 80)))
        for _ in range(count)
    ]


def collect_scores(spark, model, texts):
    return [
        scores
        for [scores] in make_documents(spark, texts)
        .select(score_text(F.col("text"), model))
        .collect()
    ]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(100, 0, 0, 0)
        == estimate_discounts(100, 5, 90, 1)
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_texts = [
        *make_zipf_texts(1, 200),
        *make_zipf_texts(1, 20),
        None,
        "",
        "w1 w2 " * 40_000,
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, train_texts), "bucket", "score"
    )
    model = train_ngram_model(docs_df, f"{tmp_path}/a model", order, shard_bytes=10_000)
    assert NgramModel.load(spark, f"{tmp_path}/a model") == model
    texts = [*train_texts[-30:], *make_zipf_texts(2, 30), "never seen w1"]
    actual = [value for row in collect_scores(spark, model, texts) for value in row[:4]]
    assert actual == pytest.approx(
        ReferenceKneserNeyModel(train_texts, order).scores(texts), rel=1e-9
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(make_zipf_texts(1, 200), 3)
    for context in [
        ("start", "start"),
        (b"w1", b"w2"),
        (b"new", b"w1"),
        (b"new", b"new"),
    ]:
        assert sum(
            model.probability((*context, w)) for w in [*model.seen, b"new"]
        ) == pytest.approx(1)


def test_scores_with_model_trained_on_empty_corpus(spark, tmp_path):
    model = train_ngram_model(make_documents(spark, []), f"{tmp_path}/model")
    assert [tuple(row) for row in collect_scores(spark, model, ["a b", None])] == [
        (3, 0, 0, 0, 1),
        (1, 0, 0, 0, 1),
    ]
    assert collect_scores(spark, model, []) == []


def test_sample_corpus_likelihoods_match_reference_model(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    held_out = [crc32(str(doc.doc_id).encode()) % 10 == 0 for doc in docs]
    model = ReferenceKneserNeyModel(
        [doc.text for doc, is_held_out in zip(docs, held_out) if not is_held_out], 3
    )
    rows = document_likelihoods(spark, small_dir).orderBy("doc_id").collect()
    assert [(row.held_out, row.train_tokens) for row in rows] == list(
        zip(held_out, [model.seen.total()] * len(docs))
    )
    actual = [
        value
        for row in rows
        for value in (row.n_tokens, row.n_known, row.base_score, row.score)
    ]
    assert actual == pytest.approx(model.scores(doc.text for doc in docs), rel=1e-9)
