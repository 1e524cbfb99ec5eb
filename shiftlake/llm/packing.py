"""Hierarchical packing of documents into training sequences of several context lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Document chunks are hash-partitioned
into pools of bounded size, which also mixes the sources. In each pool:

1. Each chunk is assigned to the shortest tier it fits in.
2. Tiers are packed longest first. A window takes the longest remaining chunk, then the best-fit
   chunks from the same or a shorter tier. Any remaining capacity is filled with a prefix of the
   shortest chunk, so the window is exactly full.
3. Each tier is filled to a whole number of steps. Its sequences are sorted by attention cost, and
   consecutive sequences form a step, which balances the load across devices.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from shiftlake.llm import arrays
from shiftlake.llm.rows import select_id_and_text, total_text_bytes
from shiftlake.llm.tokens import ID_TYPE, token_chunks

CONTEXT_LENGTH_TIERS = (512, 1024, 2048, 4096)
TOKENS_PER_STEP = 32_768
TEXT_BYTES_PER_POOL = 4 << 20

_SEQUENCE_SCHEMA = """
    sequence_id long, step_id long, context long, n_tokens long, attention_cost long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


class Piece(NamedTuple):
    """A slice of ``length`` tokens from a chunk, starting at offset ``skip``."""

    length: int
    chunk: int
    skip: int


class Window(NamedTuple):
    """The context length and pieces of a planned training sequence."""

    context: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    tiers: Sequence[int] = CONTEXT_LENGTH_TIERS,
    tokens_per_step: int = TOKENS_PER_STEP,
    pool_bytes: int = TEXT_BYTES_PER_POOL,
) -> DataFrame:
    """Pack documents, each followed by ``eos_token_id``, so every token is in exactly one sequence.

    Returns one row per sequence: ``sequence_id``, ``step_id``, ``context`` (its tier),
    ``n_tokens``, ``attention_cost``, ``ids`` and ``pieces``. Sequences in a step share a context
    length and total ``tokens_per_step`` tokens. Only a pool's last sequence can need padding, and
    only its last step can be incomplete. The result does not depend on the input partitioning.

    Null or empty text yields only ``eos_token_id``, and long text spans multiple sequences. Every
    row is packed, including duplicates and rows with a null id. Ties in chunk length are broken by
    id. Other columns are ignored, and empty input yields an empty result.
    """
    if not tiers or any(tier < 1 or tokens_per_step % tier for tier in tiers):
        raise ValueError("step_tokens must be a multiple of every tier")
    docs = select_id_and_text(docs)
    num_pools = max(1, math.ceil(total_text_bytes(docs) / pool_bytes))
    pool_id = F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_pools))
    arrow_schema = to_arrow_schema(DataType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_group(key: tuple, chunks: pa.Table) -> pa.Table:
        return _pack_pool(key[0].as_py(), chunks, tiers, tokens_per_step).cast(
            arrow_schema
        )

    chunks = token_chunks(docs, tokenizer_file, eos_token_id, max(tiers)).withColumn(
        "pool", pool_id
    )
    return chunks.groupBy("pool").applyInArrow(pack_group, _SEQUENCE_SCHEMA)


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its source, destination and the CRC-32 of its packed ids."""
    bytes_per_token = ID_TYPE.itemsize
    token_ids = F.substring(
        "ids", F.col("offset") * bytes_per_token + 1, F.col("length") * bytes_per_token
    )
    return sequences.select("*", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_id",
    )


def plan_steps(
    lengths: Sequence[int], tiers: Sequence[int], tokens_per_step: int
) -> Iterator[list[Window]]:
    """Pack chunks of the given lengths into windows, and yield the windows of each step."""
    remaining = sorted(
        Piece(length, chunk_index, 0) for chunk_index, length in enumerate(lengths)
    )
    sorted_tiers = sorted(set(tiers), reverse=True)
    for tier, next_tier in zip(sorted_tiers, [*sorted_tiers[1:], 0]):
        windows_per_step = tokens_per_step // tier
        windows = []
        while remaining and (
            remaining[-1].length > next_tier or len(windows) % windows_per_step
        ):
            windows.append(Window(tier, _fill_gap(remaining, tier)))
        windows.sort(key=lambda window: -window.attention_cost)
        for start in range(0, len(windows), windows_per_step):
            yield windows[start : start + windows_per_step]


def _fill_gap(remaining: list[Piece], capacity: int) -> list[Piece]:
    """Remove and return pieces from the sorted list until they fill ``capacity`` or none remain."""
    selected = []
    while capacity and remaining:
        num_fitting = bisect_right(remaining, capacity, key=lambda piece: piece.length)
        if num_fitting:
            selected.append(remaining.pop(num_fitting - 1))
        else:
            length, chunk_index, offset = remaining[0]
            selected.append(Piece(capacity, chunk_index, offset))
            remaining[0] = Piece(length - capacity, chunk_index, offset + capacity)
        capacity -= selected[-1].length
    return selected


def _pack_pool(
    pool_id: int, chunks: pa.Table, tiers: Sequence[int], tokens_per_step: int
) -> pa.Table:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "ids")]
    )
    chunk_lengths = pc.binary_length(chunks["ids"]).to_numpy() // ID_TYPE.itemsize
    steps = list(plan_steps(chunk_lengths.tolist(), tiers, tokens_per_step))
    windows = [window for step in steps for window in step]
    lengths, chunk_indices, offsets_in_chunk = np.array(
        [piece for window in windows for piece in window.pieces]
    ).T

    token_ids = arrays.from_binary(chunks["ids"], ID_TYPE)
    starts = arrays.lengths_to_offsets(chunk_lengths)[chunk_indices] + offsets_in_chunk
    packed_ids = np.concatenate(
        [token_ids[start:end] for start, end in zip(starts, starts + lengths)]
    )
    piece_counts = np.array([len(window.pieces) for window in windows])
    piece_offsets = arrays.lengths_to_offsets(piece_counts)
    token_offsets = arrays.lengths_to_offsets(lengths)
    window_offsets = token_offsets[piece_offsets]
    pieces = {
        "doc_id": chunks["doc_id"].take(chunk_indices).combine_chunks(),
        "start": chunks["start"].to_numpy()[chunk_indices] + offsets_in_chunk,
        "length": lengths,
        "doc_tokens": chunks["doc_tokens"].to_numpy()[chunk_indices],
        "offset": token_offsets[:-1] - np.repeat(window_offsets[:-1], piece_counts),
    }
    return pa.table(
        {
            "sequence_id": (pool_id << 32) + np.arange(len(windows)),
            "step_id": (pool_id << 32)
            + arrays.lengths_to_segment_ids(np.array([len(step) for step in steps])),
            "context": [window.context for window in windows],
            "n_tokens": np.diff(window_offsets),
            "attention_cost": [window.attention_cost for window in windows],
            "ids": arrays.as_binary(packed_ids, window_offsets),
            "pieces": pa.ListArray.from_arrays(
                piece_offsets, pa.record_batch(pieces).to_struct_array()
            ),
        }
    )
