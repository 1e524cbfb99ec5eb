"""Corpus pipeline tests. The texts, benchmark item and secret token are all synthetic."""

from random import Random

import pytest

import corpus_pipeline
from tests.building import table
from tests.llm.corpus import apply_random_edits, random_words, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = " ".join(random_words(Random(11), 20))


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    table(spark, "item_id long, text string", [(0, QUESTION)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_targeted_rows(spark, data_dir):
    rng = Random(12)
    original, clean, contaminated, sensitive = (
        random_words(rng, count) for count in (300, 40_000, 50, 50)
    )
    texts = {
        1: " ".join(clean),
        2: " ".join(original),
        3: " ".join(apply_random_edits(rng, original, 2)),
        4: " ".join(original),
        5: " ".join([*contaminated, QUESTION]),
        6: " ".join([*sensitive, "token=made-up-1234"]),
        7: "12345 ???",
        8: None,
        9: "",
        None: " ".join(sensitive),
    }
    rows = [
        (doc_id, text, "aa", None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[0], (10, " ".join(random_words(rng, 30)), None, None, None)]
    docs_df = with_clashing_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "redacted", "score", "component_id"
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5, 6, 10],
        [1, 2, 5, 6, 10],
        [1, 2, 6, 10],
        [1, 2, 6, 10],
    ]
    cleaned = {
        row.doc_id: (row.text, row.n_chars, row.redacted) for row in docs_df.collect()
    }
    redacted = texts[6].replace("made-up-1234", "[SECRET]")
    assert (cleaned[1], cleaned[6]) == (
        (texts[1], len(texts[1]), "mine"),
        (redacted, len(redacted), "mine"),
    )
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert {piece.doc_id for row in sequences for piece in row.pieces} == {1, 2, 6, 10}
    assert all(
        set(row.doc_ids) == {piece.doc_id for piece in row.pieces} for row in sequences
    )


def test_pipeline_handles_empty_corpus(spark, data_dir):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
