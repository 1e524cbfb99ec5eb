"""Language identification that labels the spans of mixed-language text.

A word's script determines its candidate languages. Each candidate is scored by naive Bayes over
hashed character n-grams. The Viterbi algorithm then finds the label sequence with the highest
total score, minus a penalty for each language switch.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlake.llm import arrays
from shiftlake.llm.rows import hash_to_unit_interval
from shiftlake.llm.scripts import NO_LETTER, SCRIPT_COUNT, folded, script_of
from shiftlake.llm.words import Words, split_words
from shiftlake.llm.workers import map_blocks, map_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SWITCH_PENALTY = 15.0

_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.01
# One outlier word, such as a name, must not outweigh the switch penalty; a wrong script always does.
_MAX_WORD_EVIDENCE = 10.0
_EXCLUDED_SCORE = -1e4
_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed n-grams, and the scripts each language uses."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses_script: np.ndarray


def train_language_model(
    labelled_docs: DataFrame, documents_per_language: int = 2000
) -> LanguageModel:
    """Train a model on up to ``documents_per_language`` distinct ``text`` values per ``lang``.

    Texts are sampled by hash and are not truncated. Rows with a null in either column are ignored,
    and empty input yields a model with no languages. The model uses half a megabyte per language.
    """
    docs = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    docs = docs.filter(F.col("lang") != UNDETERMINED)
    doc_counts = sorted(docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different values of lang")
    languages = tuple(language for language, _ in doc_counts)
    counts = np.zeros((len(languages), _NUM_FEATURES + SCRIPT_COUNT), np.float32)
    if languages:
        language_index = (
            F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
        )
        sample_rate = F.lit(
            [2 * documents_per_language / count for _, count in doc_counts]
        )[F.col("language")]
        rank = F.row_number().over(
            Window.partitionBy("language").orderBy(hash_to_unit_interval("text"))
        )
        sample = (
            docs.select(language_index.alias("language"), "text")
            .filter(
                F.col("text").isNotNull()
                & (hash_to_unit_interval("text") < sample_rate)
            )
            .distinct()
            .withColumn("rank", rank)
            .filter(F.col("rank") <= documents_per_language)
        )
        partial_counts = map_blocks(
            sample, _count_features, "language int, feature int, n double", 2 << 20
        )
        totals = partial_counts.groupBy("language", "feature").agg(F.sum("n")).toArrow()
        language, feature, total = (column.to_numpy() for column in totals.columns)
        counts[language, feature] = total
    ngram_probs, script_shares = map(
        _normalize_rows, np.hsplit(counts, [_NUM_FEATURES])
    )
    background_probs = (
        ngram_probs.sum(axis=0) / max(1, len(languages)) + _SMOOTHING / _NUM_FEATURES
    )
    weights = np.log(ngram_probs + _SMOOTHING * background_probs)
    weights[:, 0] = 0
    return LanguageModel(languages, weights, script_shares >= _MIN_SCRIPT_SHARE)


def identify_language(
    text: Column, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> Column:
    """Return a struct of the text's overall ``lang``, a ``score`` from 0 to 1, and its ``spans``.

    A span has a ``start`` and an exclusive ``end`` in code points, and a ``lang``. The overall
    language is the one whose spans have the most letters, with ties broken alphabetically. The
    score is that language's share of the letters times its probability given those spans.

    Returns ``und`` with score 0 and no spans if the text is null or has no letters, or if the
    model has no languages. Words in a script that no language uses only lower the score.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    block_bytes = (16 << 20) // max(8, len(model.languages))
    return map_texts(
        text,
        lambda texts: _identify_batch(texts, broadcast_model.value, switch_penalty),
        _RESULT_SCHEMA,
        block_bytes,
    )


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best state per row of ``scores``, which concatenates sequences of ``lengths``."""
    schedule = arrays.Lockstep.over(lengths)
    lattice = scores[schedule.order]
    previous = np.zeros((len(lengths), 1), scores.dtype)
    for step in schedule.steps:
        # Each row is normalized so its best state is 0, so a switch starts from -switch_penalty.
        current = lattice[step]
        current += np.maximum(previous[: len(current)], -switch_penalty)
        current -= current.max(axis=1, keepdims=True)
        previous = current
    path = lattice.argmax(axis=1)
    can_stay = lattice >= -switch_penalty
    row_indices = np.arange(len(lattice))
    for next_step, step in pairwise(reversed(schedule.steps)):
        next_states = path[next_step]
        active = slice(step.start, step.start + len(next_states))
        np.copyto(
            path[active], next_states, where=can_stay[row_indices[active], next_states]
        )
    states = np.empty_like(path)
    states[schedule.order] = path
    return states


class _EncodedWords(NamedTuple):
    """Per-code-point features of a block's distinct words, each padded with a space at both ends."""

    places: np.ndarray
    bounds: np.ndarray
    scripts: np.ndarray
    features: list[np.ndarray]


def _encode_words(words: Words) -> _EncodedWords:
    unique_hashes, word_ids = arrays.distinct(words.hashes)
    unique_indices = arrays.representative_indices(word_ids, len(unique_hashes))
    starts = words.starts[unique_indices] - 1
    sizes = (words.ends - words.starts)[unique_indices] + 2
    data = np.frombuffer(words.data, np.uint8)[arrays.concat_ranges(starts, sizes)]
    lengths = pc.utf8_length(
        arrays.as_binary(data, arrays.lengths_to_offsets(sizes)).view(pa.large_string())
    )
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")

    alphabet = np.flatnonzero(np.bincount(code_points))
    script_lookup, letter_lookup = np.zeros((2, alphabet.max(initial=0) + 1), np.uint32)
    script_lookup[alphabet] = [script_of(chr(code_point)) for code_point in alphabet]
    letter_lookup[alphabet] = [folded(chr(code_point)) for code_point in alphabet]
    letters = letter_lookup[code_points]
    offsets = arrays.lengths_to_offsets(lengths.to_numpy())
    features = []
    ngram_hashes = np.zeros(len(letters), np.uint32)
    for prefix_length in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (np.roll(ngram_hashes, 1) + letters) * np.uint32(
            arrays.HASH_MULTIPLIER >> 32
        )
        feature = ngram_hashes >> (32 - _FEATURE_BITS)
        for position in range(prefix_length):
            feature[offsets[:-1] + position] = (
                0  # Mask n-grams that overlap the previous word.
            )
        features.append(feature)
    return _EncodedWords(
        word_ids, offsets, script_lookup[code_points].astype(np.uint8), features
    )


def _count_features(block: pa.RecordBatch) -> pa.Table:
    """Count each language's n-gram hashes and letters per script, indexed in that order."""
    tables = []
    for language in pc.unique(block["language"]):
        encoded = _encode_words(
            split_words(block["text"].filter(pc.equal(block["language"], language)))
        )
        frequencies = np.repeat(np.bincount(encoded.places), np.diff(encoded.bounds))
        ngram_counts = sum(
            np.bincount(feature, frequencies, _NUM_FEATURES)
            for feature in encoded.features
        )
        script_counts = np.bincount(
            encoded.scripts, frequencies * (encoded.scripts != NO_LETTER), SCRIPT_COUNT
        )
        counts = np.concatenate([[0], ngram_counts[1:], script_counts])
        feature_ids = np.flatnonzero(counts)
        tables.append(
            pa.table(
                {
                    "language": pa.repeat(language, len(feature_ids)),
                    "feature": feature_ids,
                    "n": counts[feature_ids].astype(float),
                }
            )
        )
    return pa.concat_tables(tables)


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _score_words(
    encoded: _EncodedWords, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log likelihoods relative to its best candidate, and whether it has one."""
    word_starts = encoded.bounds[:-1]
    log_likelihoods = [
        np.add.reduceat(sum(map(row.take, encoded.features)), word_starts)
        for row in model.weights
    ]
    is_candidate = model.uses_script.T[
        np.maximum.reduceat(encoded.scripts, word_starts)
    ]
    scores = np.stack(log_likelihoods, axis=1) / _MAX_NGRAM_LENGTH
    best_scores = scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
    scores = np.where(
        is_candidate,
        np.maximum(scores - best_scores, -_MAX_WORD_EVIDENCE),
        _EXCLUDED_SCORE,
    )
    has_candidate = is_candidate.any(axis=1)
    return scores * has_candidate[:, None], has_candidate


def _identify_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    words = split_words(texts)
    encoded = _encode_words(words)
    if not model.languages or not encoded.scripts.any():
        return pa.array(
            [{"lang": UNDETERMINED, "score": 0.0, "spans": []}] * len(texts)
        )
    letter_counts = np.add.reduceat(
        encoded.scripts != NO_LETTER, encoded.bounds[:-1], dtype=np.int64
    )
    word_scores, has_candidate = _score_words(encoded, model)
    valid_indices = np.flatnonzero((letter_counts > 0)[encoded.places])
    word_ids = encoded.places[valid_indices]
    text_ids = arrays.lengths_to_segment_ids(words.counts)[valid_indices]
    scores = word_scores[word_ids]
    states = viterbi(scores, np.bincount(text_ids), switch_penalty)

    run_offsets = arrays.find_run_offsets(text_ids, states)
    run_starts = run_offsets[:-1]
    span_text_ids = text_ids[run_starts]
    span_states = states[run_starts]
    coverage, log_likelihoods = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(
        coverage,
        (span_text_ids, span_states),
        np.add.reduceat((letter_counts * has_candidate)[word_ids], run_starts),
    )
    top_languages = coverage.argmax(axis=1)
    is_top = span_states == top_languages[span_text_ids]
    np.add.at(
        log_likelihoods,
        span_text_ids[is_top],
        np.add.reduceat(scores, run_starts, dtype=float)[is_top],
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    total_letters = np.bincount(text_ids, letter_counts[word_ids], len(texts))
    posterior = likelihoods[np.arange(len(texts)), top_languages] / likelihoods.sum(
        axis=1
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    starts, ends = _code_point_offsets(
        words,
        span_text_ids,
        valid_indices[run_starts],
        valid_indices[run_offsets[1:] - 1],
    )
    spans = pa.record_batch(
        {"start": starts, "end": ends, "lang": labels.take(span_states)}
    )
    span_offsets = arrays.lengths_to_offsets(
        np.bincount(span_text_ids, minlength=len(texts))
    )
    result = {
        "lang": labels.take(
            np.where(total_letters > 0, top_languages, len(model.languages))
        ),
        "score": posterior * coverage.max(axis=1) / np.maximum(total_letters, 1),
        "spans": pa.ListArray.from_arrays(span_offsets, spans.to_struct_array()),
    }
    return pa.record_batch(result).to_struct_array()


def _code_point_offsets(
    words: Words, text_ids: np.ndarray, first_words: np.ndarray, last_words: np.ndarray
) -> np.ndarray:
    """Return each span's start and end within its text, excluding UTF-8 continuation bytes."""
    continuations = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 0b10)
    offsets = np.stack(
        [words.text_starts[text_ids], words.starts[first_words], words.ends[last_words]]
    )
    offsets -= np.searchsorted(continuations, offsets)
    return offsets[1:] - offsets[0]
