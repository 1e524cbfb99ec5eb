"""Extract the main text of web pages with a recurrent block labeller.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model"
(2020). Each leaf block is encoded as a feature vector of its tag path and hashed words. A
bidirectional LSTM runs over the vectors, so each block is classified with full-page context.
"""

from collections.abc import Sequence
from itertools import compress, pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.llm import arrays
from shiftlake.llm.html_blocks import (
    HINT_BUCKETS,
    TAG_COUNT,
    Block,
    Zone,
    parse_leaf_blocks,
    label_blocks_from_markup,
)
from shiftlake.llm.lstm import BiLstm, fit
from shiftlake.llm.page_layouts import generate_synthetic_page, generate_random_word
from shiftlake.llm.rows import hash_to_unit_interval
from shiftlake.llm.words import lower_case_words
from shiftlake.llm.workers import map_texts

LabelledPage = tuple[Sequence[Block], Sequence[bool]]

_WORD_BUCKETS = 32


def train_block_labeller(
    pages: DataFrame,
    sample_size: int = 200,
    max_page_bytes: int = 200_000,
    num_synthetic_pages: int = 2000,
    seed: int = 0,
) -> BiLstm:
    """Train with weak supervision on up to ``sample_size`` pages of at most ``max_page_bytes``.

    Sampled pages whose ``html`` marks up an article are labelled from that markup. Sampled words
    also fill ``num_synthetic_pages`` random layouts, many without semantic markup, so the labeller
    learns to rely on context. If no page is usable, the layouts are filled with random words.
    """
    fraction = 2 * sample_size / max(1, pages.count())
    candidates = pages.select(F.col("html").cast("string")).filter(
        hash_to_unit_interval("html") < fraction
    )
    eligible = candidates.filter(F.octet_length("html") <= max_page_bytes).distinct()
    sample = [
        parse_leaf_blocks(row.html)
        for row in eligible.orderBy(hash_to_unit_interval("html")).take(sample_size)
    ]
    labelled = [(page, label_blocks_from_markup(page)) for page in sample]
    rng = Random(seed)
    words = [
        word for page in sample for block in page for word in block.text.split()[:200]
    ]
    words = words or [generate_random_word(rng) for _ in range(10_000)]
    synthetic = [
        generate_synthetic_page(words, rng) for _ in range(num_synthetic_pages)
    ]
    return fit_block_labeller(
        [page for page in labelled if any(page[1])] + synthetic, seed
    )


def fit_block_labeller(pages: Sequence[LabelledPage], seed: int = 0) -> BiLstm:
    """Train on pages with manual or generated block labels (main text or boilerplate)."""
    split_indices = np.cumsum([len(blocks) for blocks, _ in pages])[:-1]
    vectors = np.split(featurize_blocks([blocks for blocks, _ in pages]), split_indices)
    return fit(
        [(v, np.array(labels, np.float32)) for v, (_, labels) in zip(vectors, pages)],
        seed=seed,
    )


def extract_main_text(html: Column, labeller: BiLstm) -> Column:
    """Return the page's blocks classified as main text, in order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Null pages, empty pages and pages with no main text return ''. Malformed markup is parsed on a
    best-effort basis, and long pages are never truncated. A block with probability 0.5 is dropped.
    """
    return map_texts(
        html,
        lambda pages: pa.array(extract_main_text_batch(pages.to_pylist(), labeller)),
        "string",
        2 << 20,
    )


def extract_main_text_batch(pages: Sequence[str], labeller: BiLstm) -> list[str]:
    """Extract the main text of each page in a small batch."""
    parsed_pages = [parse_leaf_blocks(html) for html in pages]
    lengths = np.array([len(blocks) for blocks in parsed_pages])
    if not lengths.any():
        return [""] * len(pages)
    is_main = (labeller.logits(featurize_blocks(parsed_pages), lengths) > 0).tolist()
    return [
        "\n\n".join(block.text for block in compress(blocks, is_main[start:end]))
        for blocks, (start, end) in zip(
            parsed_pages, pairwise(arrays.lengths_to_offsets(lengths))
        )
    ]


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build one feature row per block: path tags, name hints, hashed words and numeric features."""
    texts, link_shares, elements = zip(*(block for blocks in pages for block in blocks))
    tag, path, hints, zone, depth, _, parent = np.array(
        [element[1:] for element in elements]
    ).T
    page_ids = arrays.lengths_to_segment_ids(
        np.array([len(blocks) for blocks in pages])
    )

    words = lower_case_words(pa.array(texts, pa.string()))
    buckets = (words.hashes % _WORD_BUCKETS).view(np.int64)
    flat_indices = arrays.lengths_to_segment_ids(words.counts) * _WORD_BUCKETS + buckets
    bag_of_words = np.bincount(
        flat_indices, minlength=len(texts) * _WORD_BUCKETS
    ).reshape(len(texts), -1)
    _, parent_ids = np.unique(page_ids << 32 | parent, return_inverse=True)
    parent_word_counts = np.bincount(parent_ids, words.counts)[parent_ids]
    next_is_sibling = np.append(parent_ids[1:] == parent_ids[:-1], False)
    is_marked = np.array(
        [marked for blocks in pages for marked in label_blocks_from_markup(blocks)]
    )
    is_outside_article = ~is_marked & (np.bincount(page_ids, is_marked) > 0)[page_ids]
    numeric_features = [
        np.ones(len(texts)),
        link_shares,
        3 * is_outside_article,
        np.log1p(np.minimum(words.counts, 150)) / 2.5 - 1,
        np.minimum(depth, 8) / 8,
        parent_word_counts
        / np.maximum(np.bincount(page_ids, words.counts), 1)[page_ids],
        next_is_sibling,
        np.roll(next_is_sibling, 1),
    ]
    feature_groups = [
        _unpack_bits(1 << tag, TAG_COUNT),
        _unpack_bits(path, TAG_COUNT),
        _unpack_bits(hints, HINT_BUCKETS)
        / np.maximum(np.bitwise_count(hints), 4)[:, None],
        _unpack_bits(1 << zone, len(Zone)) * 3,
        bag_of_words / np.maximum(words.counts, 8)[:, None],
        np.transpose(numeric_features),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _unpack_bits(values: np.ndarray, num_bits: int) -> np.ndarray:
    as_bytes = values.astype("<u8")[:, None].view(np.uint8)
    return np.unpackbits(as_bytes, axis=1, count=num_bits, bitorder="little")
