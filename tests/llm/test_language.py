from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlake.llm.language import identify_language, train_language_model, viterbi
from shiftlake.llm.queries import document_languages, read_table
from tests.building import table
from tests.llm.corpus import make_documents, random_words, with_clashing_columns

LABELLED_SCHEMA = "lang string, text string"
# Three synthetic languages, two of which share a script.
ALPHABETS = {"aa": "abcdefé", "bb": "defuvwx", "cy": "абвгдеж"}


def make_language_text(language: str, word_count: int, seed: int = 0) -> str:
    return " ".join(random_words(Random(seed), word_count, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, make_language_text(language, 200, seed))
        for language in ALPHABETS
        for seed in range(1, 9)
    ]
    rows += [(None, "unlabelled"), ("aa", None), ("aa", ""), rows[0]]
    return train_language_model(
        with_clashing_columns(table(spark, LABELLED_SCHEMA, rows), "language", "rank")
    )


def collect_language_predictions(spark, model, texts):
    return [
        prediction
        for [prediction] in make_documents(spark, texts)
        .select(identify_language(F.col("text"), model))
        .collect()
    ]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(5)
    lengths = np.array([6, 0, 1, 7, 3, 6])
    scores = rng.normal(size=(lengths.sum(), 3))
    offsets = np.cumsum(lengths)[:-1]
    for emissions, path in zip(
        np.split(scores, offsets), np.split(viterbi(scores, lengths, 0.8), offsets)
    ):
        path_scores = {
            states: sum(map(np.take, emissions, states))
            - 0.8 * sum(a != b for a, b in pairwise(states))
            for states in product(range(3), repeat=len(emissions))
        }
        assert tuple(path) == max(path_scores, key=path_scores.get)


def test_segments_mixed_language_text_into_spans(spark, model):
    segments = [
        ("aa", make_language_text("aa", 30) + " abc"),
        ("cy", "жажда"),
        ("bb", "xuv " + make_language_text("bb", 10)),
    ]
    text = "😀 12 " + "\n".join(segment for _, segment in segments) + " !"
    [prediction] = collect_language_predictions(spark, model, [text])
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang == "aa" and 0.6 < prediction.score < 0.85


def test_single_foreign_word_in_same_script_does_not_switch_language(spark, model):
    [prediction] = collect_language_predictions(
        spark,
        model,
        [
            f"{make_language_text('aa', 9)} uvwxuvw {make_language_text('aa', 9).upper()}"
        ],
    )
    assert [span.lang for span in prediction.spans] == [
        "aa"
    ] and prediction.score == pytest.approx(1)


def test_handles_edge_case_texts(spark, model):
    predictions = collect_language_predictions(
        spark,
        model,
        [None, "", " 12 ?! ", "漢字", make_language_text("bb", 50_000), "ж" * 300_000],
    )
    assert [(row.lang, round(row.score)) for row in predictions] == [
        *[("und", 0)] * 3,
        ("aa", 0),
        ("bb", 1),
        ("cy", 1),
    ]
    assert collect_language_predictions(spark, model, []) == []


def test_predicts_undetermined_without_training_data(spark):
    [prediction] = collect_language_predictions(
        spark, train_language_model(table(spark, LABELLED_SCHEMA, [])), ["some words"]
    )
    assert tuple(prediction) == ("und", 0, [])


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        document_languages(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
