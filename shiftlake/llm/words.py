"""Vectorized word splitting and 64-bit word hashing for blocks of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shiftlake.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
)

# Lookup tables marking which byte values can be part of a word.
NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
NOT_ASCII_PUNCTUATION = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """The words of several texts, in order. Positions are byte offsets into ``data``."""

    data: bytes
    text_starts: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def spaced(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-padded word hashes and each text's start offset.

        There are ``padding`` zeros before, between and after the texts, so no window of
        ``padding + 1`` positions spans two texts.
        """
        offsets = lengths_to_offsets(self.counts + padding) + padding
        stream = np.zeros(offsets[-1], np.uint64)
        stream[concat_ranges(offsets[:-1], self.counts)] = self.hashes
        return stream, offsets[:-1]


def split_words(texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
    """Split each text into maximal runs of ``word_bytes``. A null text has no words."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    data = b"".join([b" ", from_binary(terminated, np.uint8), b" " * 8])
    text_offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy()) + 1
    in_word = np.frombuffer(data.translate(word_bytes), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    counts = np.diff(np.searchsorted(starts, text_offsets))
    return Words(
        data,
        text_offsets[:-1],
        counts,
        starts,
        ends,
        _hash_words(data, starts, ends - starts),
    )


def lower_case_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return split_words(pc.ascii_lower(texts))


def window_hashes(stream: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Return one hash per full sliding window, combining the words at the ascending ``offsets``."""
    num_windows = max(0, len(stream) - offsets[-1])
    hashes = np.zeros(num_windows, np.uint64)
    for offset in offsets:
        hashes += stream[offset : offset + num_windows]
        hashes *= HASH_MULTIPLIER
    return hashes


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all words eight bytes at a time; the few very long ones are hashed individually."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_chunk(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] & _PREFIX_MASKS.take(remaining, mode="clip")

    hashes = mix64(
        lengths.view(np.uint64) * HASH_MULTIPLIER + read_chunk(starts, lengths)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending] + read_chunk(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
