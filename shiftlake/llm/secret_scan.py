"""Detect credentials in text using regex patterns and compression-based novelty scoring.

Three patterns match common cases: values assigned to a sensitive name (``assign``), cloud access
keys (``access``) and long hexadecimal strings (``hex``). Any other long string in a sensitive
context is a candidate. Its context is compressed with and without the candidate, using Zstandard
with a dictionary of identifiers. Names and words add few bytes because they match the dictionary or
the context. A key adds about as many bytes as a random string of the same length and alphabet in
the same position, and is reported as ``novel``. Keys are excluded from each other's context.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import compress
from math import log2
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.workers import map_texts

NOVEL = "novel"
MIN_NOVELTY = 0.72
PLACEHOLDER = "[SECRET]"

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*PATTERNS, NOVEL)

# Keywords that indicate a credential, and key prefixes used by well-known services.
SENSITIVE_WORDS = (
    r"(?i:pass|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie)"
)
SERVICE_PREFIXES = (
    r"(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k[-_]|AIza|ASIA|eyJ|hf_|npm_)"
)

# Words commonly used in identifiers and placeholders in code and configuration.
COMMON_IDENTIFIERS = """
    access account address admin algorithm api application authentication authorization backend
    base bearer bucket buffer builder cache callback certificate change client cluster code config
    configuration connection content context controller cookie create credentials current database
    decode default delete development digest directory document dummy encode encryption endpoint
    environ environment error example expiration factory field file format from function generate
    get goes handler header here host identifier identity index insert instance internal invalid
    key length load local login manager message method middleware name number object options
    parameter parse password path placeholder prefix private process production profile project
    property provider public random read redacted refresh replace request required reset resource
    response sample secret security server service session settings signature storage store string
    system temporary test this timeout token type update user validate validation value variable
    verify version with your
""".split()

_CHARACTER_SEQUENCES = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 01234567890abcdef"
)
# Key alphabets, smallest first: decimal, hexadecimal, letters, base32, base36 and base62.
_ALPHABETS = (
    digits,
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_lowercase,
    ascii_uppercase,
    ascii_lowercase + "234567",
    ascii_uppercase + "234567",
    ascii_lowercase + digits,
    ascii_uppercase + digits,
    ascii_letters + digits,
)
_RANDOM_STRINGS = 4
_CONTEXT_CHARS = 512
_KEYWORD_WINDOW_CHARS = 48
_LONG_STRING = r"[A-Za-z0-9][A-Za-z0-9+/_.~!#$%^*-]{14,}[A-Za-z0-9]=*"
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in PATTERNS.items()
}
_CANDIDATE = re.compile(_LONG_STRING)
_SECRET_INDICATOR = re.compile(rf"{SENSITIVE_WORDS}|://[^\s/:]+:\Z")
_SERVICE_KEY = re.compile(SERVICE_PREFIXES)
_KEY_BLOCK = re.compile(r"PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END")
_WORDS_ONLY = re.compile(r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[/_.-])++[0-9]{0,4}")
_ONE_WORD = re.compile(r"([a-z]++|[A-Z]++)[0-9]{0,4}")
_COMMON_LETTERS = "etaoinsrhldcu"
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in PATTERNS.values()),
        SENSITIVE_WORDS,
        SERVICE_PREFIXES,
        "://",
    ]
)
_SPAN_SCHEMA = "struct<kind: string, start: long, value_start: long, end: long>"


class Span(NamedTuple):
    """The location of a detected secret as code point offsets; ``end`` is exclusive.

    An assignment span starts at its sensitive name. The secret value starts at ``value_start``.
    """

    kind: str
    start: int
    value_start: int
    end: int


def frequent_identifiers(docs: DataFrame, count: int = 2000) -> list[str]:
    """Return the top ``count`` words in snake or camel case identifiers by document frequency."""
    parts = F.regexp_extract_all("text", F.lit("[_A-Z](?<=[a-z].)[a-z]{3,20}"), 0)
    words = docs.select(F.explode(F.array_distinct(parts)).alias("part"))
    word_counts = words.groupBy(
        F.lower(F.replace("part", F.lit("_"))).alias("word")
    ).count()
    return [
        row.word for row in word_counts.orderBy(F.desc("count"), "word").take(count)
    ]


def scan_secrets(
    text: Column,
    identifiers: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
    placeholder: str = PLACEHOLDER,
) -> Column:
    """Scan the full text and return a struct of secret ``spans`` and the ``redacted`` text.

    Spans are sorted by start offset, then by ``KINDS``; spans from different patterns may overlap.
    A candidate not covered by a pattern is ``novel`` if it adds at least ``min_novelty`` times the
    compressed bytes of a comparable random string. ``identifiers`` extends the compression
    dictionary. Null or empty text has no spans. ``redacted`` is null when there are no spans, which
    avoids serializing clean text back from the Python worker.
    """
    words = [*identifiers, *COMMON_IDENTIFIERS]

    def scan_batch(texts: pa.Array) -> pa.Array:
        scorer = NoveltyScorer(words)
        results = [{"spans": [], "redacted": None}] * len(texts)
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ):
            content = texts[row_index].as_py()
            if spans := find_secrets(content, scorer, min_novelty):
                span_dicts = [span._asdict() for span in spans]
                results[row_index] = {
                    "spans": span_dicts,
                    "redacted": _redact_spans(content, spans, placeholder),
                }
        return pa.array(results)

    return map_texts(text, scan_batch, f"spans array<{_SPAN_SCHEMA}>, redacted string")


class NoveltyScorer:
    """Scores a string by how much it increases the compressed size of its context."""

    def __init__(self, words: Sequence[str]):
        case_variants = [
            "_".join(words).upper(),
            "".join(map(str.title, words)),
            "_".join(words),
        ]
        content = " ".join([*case_variants, _CHARACTER_SEQUENCES]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            19, dictionary, write_content_size=False
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the marginal compressed size of ``text[start:end]`` relative to a random baseline.

        The baseline has the same length, alphabet, punctuation and position, so a key scores about
        1 regardless of how well its alphabet compresses there. The RNG is seeded with the value.
        """
        value = text[start:end]
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        # Remove later occurrences of the value so a repeated key does not lower its own score.
        after = text[end : end + _CONTEXT_CHARS].replace(value, "")
        if not (symbols := set(value).intersection(_ALPHABETS[-1])):
            return 0.0
        alphabet = next(filter(symbols.issubset, _ALPHABETS))
        rng = Random(value)
        samples = (
            "".join(rng.choice(alphabet) if char in symbols else char for char in value)
            for _ in range(_RANDOM_STRINGS)
        )
        # Compressed size jumps when Zstandard switches encoding, and longer input can even compress
        # smaller. Use the smallest sample as the baseline, with entropy as a lower bound on cost.
        baseline_size = min(self._size(before + sample + after) for sample in samples)
        entropy = sum(map(value.count, symbols)) * log2(len(alphabet)) / 8
        baseline_cost = max(baseline_size - self._size(before + after), entropy)
        return 1 - (baseline_size - self._size(before + value + after)) / baseline_cost

    def _size(self, text: str) -> int:
        return len(self._compressor.compress(text.encode()))


def find_secrets(
    text: str, scorer: NoveltyScorer, min_novelty: float = MIN_NOVELTY
) -> list[Span]:
    """Return the secret spans in a text. Repeated candidates reuse their first classification."""
    spans = [
        Span(kind, match.start(), *match.span(1))
        for kind, (_, min_length) in PATTERNS.items()
        for match in _COMPILED_PATTERNS[kind].finditer(text)
        if len(match[1]) >= min_length
    ]
    candidates = list(_find_candidates(text))
    is_covered = np.zeros(len(text), bool)
    is_context = np.ones(len(text), bool)
    for span in spans:
        is_covered[span.start : span.end] = True
        is_context[span.value_start : span.end] = False
    # Exclude likely keys from the context: keys from the same issuer share a prefix or account ID,
    # which would lower each other's scores.
    values = {text[start:end] for start, end in candidates}
    likely_keys = {
        value for value in values if scorer.novelty(value, 0, len(value)) >= min_novelty
    }
    for start, end in candidates:
        if text[start:end] in likely_keys:
            is_context[start:end] = False
    is_novel: dict[str, bool] = {}
    for start, end in candidates:
        if is_covered[start:end].all():
            continue
        if (value := text[start:end]) not in is_novel:
            is_novel[value] = (
                scorer.novelty(*_extract_context(text, start, end, is_context))
                >= min_novelty
            )
        if is_novel[value]:
            spans.append(Span(NOVEL, start, start, end))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield the offsets of private key bodies, and of long strings that follow a secret indicator
    on the same line or start with a known service prefix."""
    for match in _KEY_BLOCK.finditer(text):
        yield match.span(1)
    for match in _CANDIDATE.finditer(text):
        preceding_text = text[
            max(0, match.start() - _KEYWORD_WINDOW_CHARS) : match.start()
        ].rpartition("\n")[2]
        is_sensitive = _SECRET_INDICATOR.search(preceding_text) or _SERVICE_KEY.match(
            match[0]
        )
        if is_sensitive and not _is_plain_words(match[0]):
            yield match.span()


def _is_plain_words(value: str) -> bool:
    """Return whether a string consists of plain words. A key without digits can look like a single
    word, but common letters make up only half of such a key versus about 5/6 of a real word.
    """
    if word_match := _ONE_WORD.fullmatch(value):
        return (
            sum(map(word_match[1].lower().count, _COMMON_LETTERS))
            > len(word_match[1]) * 2 / 3
        )
    return bool(_WORDS_ONLY.fullmatch(value))


def _extract_context(
    text: str, start: int, end: int, is_context: np.ndarray
) -> tuple[str, int, int]:
    """Return ``text[start:end]`` with the nearby ``is_context`` characters, and its new offsets."""
    context_slices = slice(max(0, start - _CONTEXT_CHARS), start), slice(
        end, end + _CONTEXT_CHARS
    )
    before, after = (
        "".join(compress(text[window], is_context[window].tolist()))
        for window in context_slices
    )
    return before + text[start:end] + after, len(before), len(before) + end - start


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    """Replace only the secret values, merging overlapping values into a single placeholder."""
    segments, offset = [], 0
    for span in sorted(spans, key=lambda span: span.value_start):
        if span.value_start >= offset:
            segments.append(text[offset : span.value_start])
        offset = max(offset, span.end)
    return placeholder.join([*segments, text[offset:]])
