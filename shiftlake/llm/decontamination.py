"""Detect benchmark contamination in training documents using spaced-seed hashing.

A mask such as ``###-#--###`` hashes the words at ``#`` and ignores those at ``-``, so it still
matches when a word is substituted. The masks are chosen so that at least one avoids any allowed
set of substitutions. Documents and benchmark items are joined on their seeds, and each candidate
match is verified by comparing the surrounding words.

A size-bounded Bloom filter drops nearly all seeds of clean text before the shuffle. It has no false
negatives; a benchmark that saturates it only sends more seeds to the join.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.rows import select_id_and_text
from shiftlake.llm.words import NOT_ASCII_PUNCTUATION, Words, split_words, window_hashes
from shiftlake.llm.workers import map_blocks
from shiftlake.operators.joins import join_on, measured

MAX_FILTER_BITS = 28
_FILTER_BITS_PER_SEED = 64
# Keep blocks small: a block expands about 100x if every seed matches.
_BLOCK_BYTES = 1 << 19
_BLOOM_PROBE_SHIFTS = (36, 18, 0)
_DOCUMENT_KEYS = ("doc_id", "text_hash")
_SEED_SCHEMA = "seed long, position long, n_words long, around array<long>"

# Non-ASCII punctuation and whitespace, and scripts that are written without spaces.
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    An item too short to meet that threshold must match in full. Items with fewer than ``min_words``
    words never match, as they could occur by chance. Masks that could miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("#######", "###-#--###", "##--###-#-#")

    def __post_init__(self) -> None:
        if self.window > 32:
            raise ValueError("the window can be 32 words at most")
        mismatch_sets = combinations(range(self.window), self.substitutions)
        covers_all_windows = all(
            self._fits(self.window, mismatches) for mismatches in mismatch_sets
        )
        if not (covers_all_windows and self._fits(self.min_words, ())):
            raise ValueError("the masks can miss overlaps that the rule allows")

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return [
            [i for i, char in enumerate(mask.strip("-")) if char == "#"]
            for mask in self.masks
        ]

    def _fits(self, length: int, mismatches: tuple[int, ...]) -> bool:
        return any(
            all(shift + offset not in mismatches for offset in offsets)
            for offsets in self.offsets
            for shift in range(length - offsets[-1])
        )


DEFAULT_RULE = OverlapRule()


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per alignment where a document overlaps an item (``item_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``item_id`` and the document's word range, from
    ``first_word`` to ``end_word`` (exclusive). Words are lowercased runs of letters and digits, so
    matching ignores punctuation and formatting.

    Null and empty texts on either side never match, and long texts are searched in full. Rows are
    keyed by both id and text, so ids may be null or duplicated; duplicate rows count once.
    Other columns are ignored. If either input is empty, no rows are returned.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    item_seeds = measured(
        map_blocks(
            items,
            partial(_extract_seeds, rule=rule),
            f"item_id long, {_SEED_SCHEMA}",
            _BLOCK_BYTES,
        ).select(
            "seed", "item_id", F.struct("position", "n_words", "around").alias("item")
        )
    )
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    doc_seeds = map_blocks(
        _with_text_hash(docs),
        partial(_extract_seeds, rule=rule, bloom=bloom),
        f"doc_id long, text_hash long, {_SEED_SCHEMA}",
        _BLOCK_BYTES,
    )
    candidates = join_on(doc_seeds, item_seeds, ["seed"])
    verified = candidates.withColumn("covered", _verified_overlap_mask(rule)).filter(
        F.col("covered") != 0
    )
    overlap_mask = F.col("covered")
    context_end = F.col("position") + rule.window
    return (
        verified.groupBy(
            *_DOCUMENT_KEYS,
            "item_id",
            (F.col("position") - F.col("item.position")).alias("shift"),
        )
        .agg(
            F.min(context_end - _bit_length(overlap_mask)).alias("first_word"),
            F.max(
                context_end + 1 - _bit_length(overlap_mask.bitwiseAND(-overlap_mask))
            ).alias("end_word"),
        )
        .drop("shift")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc_id``, ``is_contaminated``, ``item_ids`` and ``longest_overlap`` for each row."""
    overlaps = (
        find_benchmark_overlaps(docs, benchmark, rule)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max(F.col("end_word") - F.col("first_word")).alias("longest_overlap"),
        )
    )
    doc_keys = _with_text_hash(docs).select(*_DOCUMENT_KEYS)
    return join_on(
        doc_keys, measured(overlaps), _DOCUMENT_KEYS, "left", nulls_match=True
    ).select(
        "doc_id",
        F.col("longest_overlap").isNotNull().alias("is_contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("longest_overlap").alias("longest_overlap"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap a benchmark item, preserving all columns."""
    contaminated = measured(
        find_benchmark_overlaps(docs, benchmark, rule)
        .select(*_DOCUMENT_KEYS)
        .distinct()
    )
    same_id = docs["doc_id"].eqNullSafe(contaminated["doc_id"])
    return docs.join(
        contaminated,
        same_id & (_text_hash(docs["text"]) == contaminated["text_hash"]),
        "anti",
    )


def _text_hash(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("text_hash", _text_hash(F.col("text")))


def _tokenize_normalized(texts: pa.Array) -> Words:
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    return split_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 "),
        NOT_ASCII_PUNCTUATION,
    )


def _extract_seeds(
    block: pa.RecordBatch, rule: OverlapRule, bloom: Broadcast | None = None
) -> pa.Table:
    """Extract each text's seeds and context words (``around``), zero-padded at text boundaries."""
    words = _tokenize_normalized(block["text"])
    radius = rule.window - 1
    padded_hashes, text_starts = words.spaced(radius)
    keys = pa.table(block.drop_columns(["text"]))
    tables = []
    for offsets in rule.offsets:
        seeds = window_hashes(padded_hashes, offsets)
        indices = (
            np.arange(len(seeds))
            if bloom is None
            else _probe_bloom_filter(seeds, bloom.value)
        )
        indices = indices[
            (padded_hashes[indices] != 0) & (padded_hashes[indices + offsets[-1]] != 0)
        ]
        row_ids = np.searchsorted(text_starts, indices, side="right") - 1
        context = padded_hashes.view(np.int64)[
            indices[:, None] + np.arange(-radius, radius + 1)
        ]
        columns = {
            "seed": seeds[indices].view(np.int64),
            "position": indices - text_starts[row_ids],
            "n_words": words.counts[row_ids],
            "around": pa.FixedSizeListArray.from_arrays(
                context.ravel(), 2 * radius + 1
            ),
        }
        tables.append(
            pa.table(dict(zip(keys.column_names, keys.take(row_ids).columns)) | columns)
        )
    return pa.concat_tables(tables)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of 64-bit words, capped at ``2 ** MAX_FILTER_BITS`` bits (32 MiB)."""
    num_bits = 1 << min(
        MAX_FILTER_BITS, ((seeds.count() + 1) * _FILTER_BITS_PER_SEED).bit_length()
    )
    probes = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in _BLOOM_PROBE_SHIFTS
    ]
    nonzero_words = (
        seeds.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""

    def is_set(values: np.ndarray, shift: int) -> np.ndarray:
        bit = (values >> shift).view(np.int64) & (64 * len(bloom) - 1)
        return bloom[bit >> 6] >> (bit & 63) & 1 == 1

    indices = np.flatnonzero(is_set(seeds, _BLOOM_PROBE_SHIFTS[0]))
    for shift in _BLOOM_PROBE_SHIFTS[1:]:
        indices = indices[is_set(seeds[indices], shift)]
    return indices


def _verified_overlap_mask(rule: OverlapRule) -> Column:
    """Return a bitmask of the context words in an overlap, with the last word as the lowest bit."""
    matches = F.zip_with(
        "around", "item.around", lambda a, b: ((a == b) & (a != 0)).cast("long")
    )
    return F.aggregate(
        matches,
        F.lit(0).cast("long"),
        lambda acc, bit: 2 * acc + bit,
        lambda acc: _window_coverage_mask(acc, rule),
    )


def _window_coverage_mask(match_mask: Column, rule: OverlapRule) -> Column:
    """Keep the bits of ``match_mask`` that fall in a window meeting the match threshold."""
    full_item_matches = F.greatest("item.n_words", F.lit(rule.min_words))
    min_matches = F.least(full_item_matches, F.lit(rule.window - rule.substitutions))
    coverage = F.lit(0)
    for shift in range(rule.window):
        window_bits = match_mask.bitwiseAND(((1 << rule.window) - 1) << shift)
        coverage = coverage.bitwiseOR(
            F.when(F.bit_count(window_bits) >= min_matches, window_bits).otherwise(0)
        )
    return coverage


def _bit_length(bits: Column) -> Column:
    return F.length(F.bin(bits))
