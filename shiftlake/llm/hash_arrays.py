"""Count tables keyed by hash: aggregated in Spark, stored as sorted arrays and memory-mapped.

The leading bits of a hash select its shard (one Arrow file), and the next 48 are its key within
that shard. Of those, 16 index a slot in the file's directory, so only 32 are stored per entry.
There are few distinct rows of counts, so they are dictionary-encoded. An entry takes about six
bytes, and the false positive rate for missing hashes is about one in 10^8 lookups.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame

from shiftlake.llm import arrays

PACKED_BUCKET_SCHEMA = "bucket long, slots binary, remainders binary, amounts binary"

_SLOT_BITS = 16
_MAX_OPEN_SHARDS = 4096


@dataclass(frozen=True)
class ShardedCountTable:
    """A table in ``folder`` (a URI) of ``2 ** shard_bits`` shards and ``width`` counts per hash."""

    folder: str
    shard_bits: int
    width: int

    def post(self, hashes: np.ndarray, amounts: list[np.ndarray]) -> pa.Table:
        """Sum a block's amounts by hash and pack them into a ``PACKED_BUCKET_SCHEMA`` row per shard.

        A few distinct rows of amounts account for nearly all entries. Spark's shuffle codec gains
        little from that, so the amounts are entropy-coded with Zstandard before the shuffle.
        """
        unique_hashes, inverse = arrays.distinct(hashes)
        shards, slots, remainders = self._addresses(unique_hashes)
        sums = _sum_by_index(inverse, amounts, len(unique_hashes), np.float32)
        packed = arrays.pack_by_bucket(
            shards, slots=slots, remainders=remainders, amounts=sums
        )
        compressed = pa.array(
            map(zstandard.ZstdCompressor().compress, packed["amounts"].to_pylist())
        )
        return packed.drop_columns("amounts").append_column("amounts", compressed)

    def write(
        self, packed_df: DataFrame, summarize: Callable[[np.ndarray], list[int]]
    ) -> list[int]:
        """Merge packed rows into shard files and return ``summarize`` summed across shards.

        Amounts may be fractional, but each hash's totals must be integers. Each shard is written
        atomically, so task retries are safe.
        """

        def write_shard(group_key: tuple, packed: pa.Table) -> pa.Table:
            keys = (
                arrays.from_binary(packed["slots"], np.uint16).astype(np.uint64) << 48
            )
            keys |= (
                arrays.from_binary(packed["remainders"], np.uint32).astype(np.uint64)
                << 16
            )
            keys, inverse = arrays.distinct(keys)
            compressed = packed["amounts"].drop_null().to_pylist()
            decompressed = b"".join(
                map(zstandard.ZstdDecompressor().decompress, compressed)
            )
            amounts = np.frombuffer(decompressed, np.float32).reshape(-1, self.width)
            counts = _sum_by_index(inverse, amounts.T, len(keys), np.int64)
            self._store(group_key[0].as_py(), _encode_shard(keys, counts))
            summary = np.array(summarize(counts), np.int64)
            return pa.table({"figure": np.arange(len(summary)), "value": summary})

        all_shards = packed_df.sparkSession.range(1 << self.shard_bits).toDF("bucket")
        shard_inputs = packed_df.unionByName(all_shards, allowMissingColumns=True)
        summaries = shard_inputs.groupBy("bucket").applyInArrow(
            write_shard, "figure long, value long"
        )
        return [
            total
            for _, total in sorted(summaries.groupBy("figure").sum("value").collect())
        ]

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that looks up a row of counts per hash, with zeros for missing hashes.

        Shards on a mounted file system stay memory-mapped for the function's lifetime and are not
        copied into process memory. Shards in any other store are fetched one at a time.
        """
        is_mounted = self.folder.startswith("file:")
        open_shard = lru_cache(_MAX_OPEN_SHARDS if is_mounted else 0)(self._open)

        def lookup_counts(hashes: np.ndarray) -> np.ndarray:
            unique_hashes, inverse = arrays.distinct(hashes)
            shards, slots, remainders = self._addresses(unique_hashes)
            counts = np.zeros((len(unique_hashes), self.width), np.int64)
            for start, end in pairwise(arrays.find_run_offsets(shards).tolist()):
                shard = open_shard(int(shards[start]))
                counts[start:end] = _lookup_in_shard(
                    shard, slots[start:end], remainders[start:end], self.width
                )
            return counts.take(inverse, axis=0)

        return lookup_counts

    def _addresses(
        self, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        key_bits = hashes << self.shard_bits
        return (
            hashes >> (64 - self.shard_bits),
            (key_bits >> 48).astype(np.uint16),
            (key_bits >> 16).astype(np.uint32),
        )

    def _file(self, shard: int) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(f"{self.folder}/{shard}.arrow")

    def _store(self, shard: int, contents: dict[str, np.ndarray]) -> None:
        filesystem, path = self._file(shard)
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in contents.items()
        }
        batch = pa.record_batch(columns)
        temp_path = f"{path}.{uuid4().hex}"
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(temp_path, path)

    def _open(self, shard: int) -> dict[str, np.ndarray]:
        filesystem, path = self._file(shard)
        opener = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        with opener(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _sum_by_index(
    indices: np.ndarray, amounts: list[np.ndarray], num_groups: int, dtype: type
) -> np.ndarray:
    sums = np.empty((num_groups, len(amounts)), dtype)
    rounding_offset = 0.5 if np.issubdtype(dtype, np.integer) else 0
    for column, amount in enumerate(amounts):
        sums[:, column] = np.bincount(indices, amount, num_groups) + rounding_offset
    return sums


def _encode_shard(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    encoded = arrays.as_binary(counts, np.arange(len(counts) + 1)).dictionary_encode()
    slot_sizes = np.bincount((keys >> 48).view(np.int64), minlength=1 << _SLOT_BITS)
    return {
        "directory": arrays.lengths_to_offsets(slot_sizes).astype(np.int32),
        "remainders": (keys >> 16).astype(np.uint32),
        "codes": encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        ),
        "rows": arrays.from_binary(encoded.dictionary, np.int64),
    }


def _lookup_in_shard(
    shard: dict[str, np.ndarray], slots: np.ndarray, targets: np.ndarray, width: int
) -> np.ndarray | int:
    """Look up counts with a vectorized binary search over each slot's sorted remainders."""
    remainders = shard["remainders"]
    if not len(remainders):
        return 0
    directory = shard["directory"]
    low = directory[:-1].take(slots).astype(np.int64)
    high = directory[1:].take(slots)
    for power in reversed(range(int((high - low).max()).bit_length())):
        probe = low + ((1 << power) - 1)
        low += (
            (probe < high) & (remainders.take(probe, mode="clip") < targets)
        ) << power
    is_found = (low < high) & (remainders.take(low, mode="clip") == targets)
    counts = (
        shard["rows"]
        .reshape(-1, width)
        .take(shard["codes"].take(low, mode="clip"), axis=0)
    )
    counts[~is_found] = 0
    return counts
