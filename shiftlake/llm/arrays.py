"""NumPy helpers for flattened ragged arrays, with conversion to and from Arrow."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit hashes and the inverse indices, as ``np.unique`` does.

    ``sort`` is several times faster than ``argsort``, so each hash's index is packed into its low
    bits before sorting. The rare hashes that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], inverse


def representative_indices(inverse: np.ndarray, num_unique: int) -> np.ndarray:
    """Return one input index for each unique value, given the inverse indices."""
    indices = np.empty(num_unique, np.int64)
    indices[inverse] = np.arange(len(inverse))
    return indices


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence into one binary value, which Spark transfers far faster than an array."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets * row_bytes),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Unpack a binary column into a single flat array of ``dtype``."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:end] if end > start else b"", dtype)


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack records into one row of binary values per ``bucket``. Input must be sorted by bucket.

    Shuffling packed rows costs a few bytes per record and avoids Spark's per-row overhead.
    """
    offsets = find_run_offsets(buckets)
    packed = {name: as_binary(values, offsets) for name, values in columns.items()}
    return pa.table({"bucket": buckets[offsets[:-1]].astype(np.int64), **packed})


class Lockstep(NamedTuple):
    """Time-major ordering for iterating over a batch of sequences without padding.

    ``order`` indexes all first elements, then all second elements, and so on; ``steps`` holds one
    slice of it per time step. Sequences are sorted by descending length, so those active at each
    step are always a prefix of those active at the previous step.
    """

    order: np.ndarray
    steps: list[slice]

    @classmethod
    def over(cls, lengths: np.ndarray, backward: bool = False) -> "Lockstep":
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        sequence_ids = longest_first[concat_ranges(0, batch_sizes)]
        time_steps = lengths_to_segment_ids(batch_sizes)
        offsets = lengths_to_offsets(lengths)
        order = (
            offsets[sequence_ids + 1] - 1 - time_steps
            if backward
            else offsets[sequence_ids] + time_steps
        )
        return cls(
            order,
            [
                slice(*pair)
                for pair in pairwise(lengths_to_offsets(batch_sizes).tolist())
            ],
        )
