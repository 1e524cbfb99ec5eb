import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftlake.llm import arrays
from shiftlake.llm.rows import deduplicate_by_id
from shiftlake.llm.words import lower_case_words
from shiftlake.llm.workers import map_blocks, map_texts
from tests.building import table
from tests.llm.corpus import tokenize_ascii

TEXT_FRAGMENTS = [
    "a",
    "A",
    "É",
    "é",
    "\0",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "😀",
    "abcdefgh",
    "x" * 63,
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = lower_case_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize_ascii(text)]
    assert words.counts.tolist() == [len(tokenize_ascii(text)) for text in texts]
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)))
def test_distinct_matches_numpy_unique(values):
    hashes = np.array(values, np.uint64)
    for actual, expected in zip(
        arrays.distinct(hashes), np.unique(hashes, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


def test_lockstep_iterates_longest_sequences_first():
    lengths = np.array([2, 0, 3, 1])
    forward = arrays.Lockstep.over(lengths)
    backward = arrays.Lockstep.over(lengths, backward=True)
    assert [forward.order[step].tolist() for step in forward.steps] == [
        [2, 0, 5],
        [3, 1],
        [4],
    ]
    assert [backward.order[step].tolist() for step in backward.steps] == [
        [4, 1, 5],
        [3, 0],
        [2],
    ]


def test_deduplicate_by_id_keeps_max_text_and_all_columns(spark):
    rows = [
        ("z", 1, "a"),
        ("y", 1, "b"),
        ("y", 1, "b"),
        ("x", None, "c"),
        ("w", 2, None),
    ]
    deduplicated = deduplicate_by_id(
        table(spark, "row string, doc_id long, text string", rows)
    )
    assert sorted(map(tuple, deduplicated.collect())) == [("w", 2, None), ("y", 1, "b")]


def test_invalid_utf8_is_passed_to_python_as_replacement_characters(spark):
    # The bytes are deliberately invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        docs.select(map_texts(F.col("text"), pc.utf8_upper, "string")).first()[0]
        == "A\ufffdB"
    )
    upper = map_blocks(
        docs,
        lambda batch: pa.table({"text": pc.utf8_upper(batch["text"])}),
        "text string",
    )
    assert upper.first().text == "A\ufffdB"
