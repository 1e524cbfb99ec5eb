"""Unpruned, interpolated modified Kneser-Ney n-gram model, based on Chen and Goodman (1998).

Text is tokenized on ASCII whitespace, with A to Z lowercased and one end token appended. The
context of the first words is padded with start markers.

Each order is counted in a separate pass, from highest to lowest, and only hashes are shuffled.
Lower orders need sums over the *distinct* n-grams of the next higher order. Each pass computes these
from the text by looking up that order's table: an n-gram seen ``c`` times contributes ``1 / c`` per
occurrence.
"""

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.filesystem import Folder, OwnedFolder
from shiftlake.llm import arrays
from shiftlake.llm.hash_arrays import PACKED_BUCKET_SCHEMA, ShardedCountTable
from shiftlake.llm.rows import releasing_shuffles, total_text_bytes
from shiftlake.llm.words import lower_case_words, window_hashes
from shiftlake.llm.workers import map_blocks, map_texts

TEXT_BYTES_PER_SHARD = 8 << 20
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# Column layout of the count tables. The highest order stores only the raw count, which is also its
# adjusted count. The last four columns describe the n-gram as a context: the sum of its successors'
# adjusted counts, and the number of successors with an adjusted count of 1, 2 and 3+.
_COUNT = 0
_ADJUSTED = 1
_TOTAL = 2
_FOLLOWERS = slice(3, 6)
_WIDTH = 6
_END_TOKEN_HASH = arrays.HASH_MULTIPLIER
_METADATA_FILE = "model.json"
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class NgramModel:
    """Model metadata: the location of the count tables and corpus-level statistics."""

    folder: str
    shard_bits: int
    discounts: list[list[float]]
    train_tokens: int
    unigram_total: int
    unigram_followers: list[int]

    @property
    def order(self) -> int:
        return len(self.discounts)

    @property
    def vocabulary_size(self) -> int:
        return sum(self.unigram_followers)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load the model that ``train_ngram_model`` wrote to ``path``."""
        folder = Folder(spark, path)
        return cls(
            **json.loads(folder.read_text(_METADATA_FILE)) | {"folder": folder.uri()}
        )


def train_ngram_model(
    docs: DataFrame, path: str, order: int = 3, shard_bytes: int = TEXT_BYTES_PER_SHARD
) -> NgramModel:
    """Count all n-grams in ``text``, without truncation, and write the model to ``path``.

    ``path`` must be a new directory accessible to all nodes. There is one shard per ``shard_bytes``
    of text, so task memory does not grow with the corpus. Null or empty text counts as one end
    token, duplicate rows are each counted, and other columns are ignored. Empty input produces a
    model in which every token is out of vocabulary and has probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    folder = OwnedFolder(spark, path)
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_text_bytes(texts) / shard_bytes),
    )
    tables = _ngram_tables(folder.uri(), (n_shards - 1).bit_length(), order)
    discounts = []
    with releasing_shuffles(spark):
        for length in range(order, 0, -1):
            partial_counts = map_blocks(
                texts, _NgramCounter(tables, length), PACKED_BUCKET_SCHEMA
            )
            n_tokens, total, n_distinct, *counts_of_counts = tables[length - 1].write(
                partial_counts, _summarize_counts
            )
            discounts.insert(0, estimate_discounts(*counts_of_counts))
    successor_counts = [*counts_of_counts[:2], n_distinct - sum(counts_of_counts[:2])]
    model = NgramModel(
        folder.uri(), tables[0].shard_bits, discounts, n_tokens, total, successor_counts
    )
    folder.write_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def score_text(text: Column, model: NgramModel, pseudocount: float = 0.1) -> Column:
    """Return a struct with the full text's log10 probability (``score``) and ``perplexity``.

    The struct also contains ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``
    (the log10 probability under a unigram model with additive smoothing by ``pseudocount``).
    Out-of-vocabulary words share one extra vocabulary entry. Null or empty text is scored as one
    end token.
    """
    return map_texts(text, _NgramScorer(model, pseudocount), _SCORE_SCHEMA)


def estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Returns ``FALLBACK_DISCOUNTS`` if the corpus is too small or atypical to give valid estimates.
    """
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    n = dict(enumerate(counts_of_counts, start=1))
    discounts = [
        c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c] for c in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _ngram_tables(folder: str, shard_bits: int, order: int) -> list[ShardedCountTable]:
    widths = [_WIDTH] * (order - 1) + [1]
    return [
        ShardedCountTable(f"{folder}/{n}-grams", shard_bits, w)
        for n, w in enumerate(widths, start=1)
    ]


def _adjusted_counts(rows: np.ndarray) -> np.ndarray:
    return rows[:, _ADJUSTED if rows.shape[1] > 1 else _COUNT]


def _summarize_counts(rows: np.ndarray) -> list[int]:
    """Return summary statistics for the rows of a count table.

    In order: the token count, the sum of adjusted counts, the number of distinct n-grams, and the
    number of n-grams with each adjusted count from 1 to 4.
    """
    adjusted = _adjusted_counts(rows)
    histogram = np.bincount(np.minimum(adjusted, 5), minlength=6)
    return [rows[:, _COUNT].sum(), adjusted.sum(), histogram[1:].sum(), *histogram[1:5]]


class _TokenStream:
    """The token hashes for a block of texts as a flat array, with zeros as start markers."""

    def __init__(self, texts: pa.Array, order: int):
        words = lower_case_words(texts)
        self._stream, offsets = words.spaced(order + 1)
        self._stream[offsets + words.counts] = _END_TOKEN_HASH
        self.counts = words.counts + 1
        self.positions = arrays.concat_ranges(offsets - 1, self.counts + 1)
        # Positions include the start marker before each text, as context for its first token.
        self.predicted = np.flatnonzero(self._stream[self.positions])

    def ngrams(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        hashes = window_hashes(self._stream, list(range(length)))
        return arrays.mix64(hashes[self.positions - (length - 1)])


class _BlockProcessor:
    """Base class for processing text blocks against the count tables, memory-mapped per task."""

    def __init__(self, tables: list[ShardedCountTable]):
        self.tables = tables
        self._readers: dict[int, Callable[[np.ndarray], np.ndarray]] = {}

    def counts(self, tokens: _TokenStream, length: int) -> np.ndarray:
        if length not in self._readers:
            self._readers[length] = self.tables[length - 1].reader()
        return self._readers[length](tokens.ngrams(length))


class _NgramCounter(_BlockProcessor):
    """Emits a block's partial counts for n-grams of a given length."""

    def __init__(self, tables: list[ShardedCountTable], length: int):
        super().__init__(tables)
        self._length = length

    def __call__(self, block: pa.RecordBatch) -> pa.Table:
        tokens = _TokenStream(block["text"], len(self.tables))
        table = self.tables[self._length - 1]
        increments = np.zeros((table.width, len(tokens.positions)))
        targets = tokens.predicted
        increments[_COUNT, targets] = 1
        if self._length < len(self.tables):
            higher_order = self.counts(tokens, self._length + 1)
            weights = 1 / higher_order[targets, _COUNT]
            adjusted = _adjusted_counts(higher_order)[targets]
            increments[_ADJUSTED, targets] = weights
            increments[_TOTAL, targets - 1] = weights * adjusted
            increments[_TOTAL + np.minimum(adjusted, 3), targets - 1] = weights
        return table.post(tokens.ngrams(self._length), increments)


class _NgramScorer(_BlockProcessor):
    """Scores texts by interpolating from the uniform distribution up to the highest order."""

    def __init__(self, model: NgramModel, pseudocount: float):
        super().__init__(_ngram_tables(model.folder, model.shard_bits, model.order))
        self._model = model
        self._pseudocount = pseudocount

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        model = self._model
        tokens = _TokenStream(texts, self._model.order)
        targets = tokens.predicted
        vocab_size = model.vocabulary_size + 1
        probability = np.full(len(targets), 1 / vocab_size)
        total = model.unigram_total
        backoff_mass = np.dot(model.unigram_followers, model.discounts[0])
        for length, discounts in enumerate(model.discounts, start=1):
            rows = self.counts(tokens, length)
            adjusted = _adjusted_counts(rows)[targets]
            discounted = adjusted - np.take([0, *discounts], adjusted, mode="clip")
            np.divide(
                discounted + backoff_mass * probability,
                total,
                out=probability,
                where=total > 0,
            )
            if length == 1:
                unigram_counts = rows[targets, _COUNT]
            if length < model.order:
                total = rows[targets - 1, _TOTAL]
                backoff_mass = (rows[:, _FOLLOWERS] @ model.discounts[length])[
                    targets - 1
                ]

        base_probability = (unigram_counts + self._pseudocount) / (
            model.train_tokens + self._pseudocount * vocab_size
        )
        offsets = arrays.lengths_to_offsets(tokens.counts)[:-1]
        score = np.add.reduceat(np.log10(probability), offsets)
        scores = {
            "n_tokens": tokens.counts,
            "n_known": np.add.reduceat(unigram_counts > 0, offsets, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(base_probability), offsets),
            "score": score,
            "perplexity": 10 ** (-score / tokens.counts),
        }
        return pa.record_batch(scores).to_struct_array()
