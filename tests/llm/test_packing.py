import os
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shiftlake.llm.packing import pack_documents, plan_steps
from shiftlake.llm.queries import default_tokenizer_path, packed_pieces, read_table
from shiftlake.llm.tokens import ID_TYPE, Encoder
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents,
    random_words,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    "It's",
    "'ll",
    "ΟΔΟΣ",
    "İ",
    "e",
    "́",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "\0",
    "42",
    "<|endoftext|>",
    "😀",
    ".",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = Random(3)
    encoder = Encoder(tokenizer.to_str())
    for fragments in (
        EDGE_CASE_FRAGMENTS,
        EDGE_CASE_FRAGMENTS,
        [*EDGE_CASE_FRAGMENTS, "\a"],
    ):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(500)
        ]
        actual = [
            np.frombuffer(token_ids, ID_TYPE).tolist()
            for token_ids in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 64), min_size=1, max_size=200))
def test_plan_packs_each_token_once_and_fills_all_but_last_step(lengths):
    steps = list(plan_steps(lengths, [16, 32, 64], 128))
    windows = [window for step in steps for window in step]
    packed_positions = [
        (p.chunk, p.skip + i)
        for window in windows
        for p in window.pieces
        for i in range(p.length)
    ]
    assert sorted(packed_positions) == [
        (chunk, i) for chunk, length in enumerate(lengths) for i in range(length)
    ]
    padding = [
        window.context - sum(piece.length for piece in window.pieces)
        for window in windows
    ]
    assert min(padding) >= 0 and np.count_nonzero(padding) <= 1
    assert all(len({window.context for window in step}) == 1 for step in steps)
    assert all(len(step) * step[0].context == 128 for step in steps[:-1])


def test_plan_fills_long_windows_with_short_chunks_and_groups_by_cost():
    steps = list(plan_steps([40, 60, 34, 64, 4, 24, 30, 9, 7], [16, 32, 64], 128))
    lengths = [
        [[piece.length for piece in window.pieces] for window in step] for step in steps
    ]
    assert lengths == [[[64], [60, 4]], [[40, 24], [34, 30]], [[9, 7]]]


def test_packing_is_lossless_and_independent_of_partitioning(spark, ids_of):
    rng = Random(4)
    texts = [
        None,
        "",
        *(" ".join(random_words(rng, int(1.035**n))) for n in range(240)),
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, texts), "ids", "start", "pool"
    )
    packed, packed_after_repartition = (
        pack_documents(
            df, default_tokenizer_path(), 2, (32, 128), 256, pool_bytes=200_000
        ).collect()
        for df in (docs_df, docs_df.repartition(3))
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in packed:
        token_ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert (
            len(token_ids)
            == sequence.n_tokens
            == sum(piece.length for piece in sequence.pieces)
        )
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = token_ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, text in enumerate(texts):
        assert [
            i
            for _, piece_tokens in sorted(pieces_by_doc[doc_id].items())
            for i in piece_tokens
        ] == ids_of(text)
    assert len({sequence.sequence_id for sequence in packed}) == len(packed)
    assert_same_rows(packed, packed_after_repartition)


def test_packs_duplicate_and_null_id_rows(spark, ids_of):
    docs_df = table(spark, DOCS_SCHEMA, [(1, "a cat"), (1, "a cat"), (None, "a cat")])
    [sequence] = pack_documents(docs_df, default_tokenizer_path(), 2).collect()
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == ids_of("a cat") * 3
    assert pack_documents(docs_df.limit(0), default_tokenizer_path(), 2).isEmpty()


def test_sample_corpus_manifest_matches_tokenized_documents(spark, small_dir, ids_of):
    tokens_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in read_table(spark, small_dir, "documents").collect()
    }
    sequence_lengths = Counter()
    for piece in packed_pieces(spark, small_dir).orderBy("offset").collect():
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == crc32(np.array(piece_tokens, ID_TYPE))
        assert (piece.doc_tokens, piece.offset) == (
            len(tokens_by_doc[piece.doc_id]),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, tokens_by_doc.values()))
    assert (
        sum(
            length not in (512, 1024, 2048, 4096)
            for length in sequence_lengths.values()
        )
        <= 1
    )
