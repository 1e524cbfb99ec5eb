"""Convert documents to sets of word shingles and count the shingles they share.

A shingle is identified by a 64-bit hash. A text shorter than the shingle width is one shingle, and
a text without words has none.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm import arrays
from shiftlake.llm.rows import total_text_bytes
from shiftlake.llm.words import lower_case_words, window_hashes
from shiftlake.llm.workers import map_blocks
from shiftlake.operators.joins import large
from shiftlake.runtime import Store

DIGEST = ("digest_high", "digest_low")
TEXT_BYTES_PER_BUCKET = 4 << 20
# Few shingles are shared, so the shared counts need fewer partitions than the shingles do.
_BUCKETS_PER_DOC_PARTITION = 4

# Per-document statistics that can be computed within a single block.
_DOC_STATS_COLUMNS = ("doc_id", "n_shared", "n_shingles", *DIGEST)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with the sorted array of its distinct ``shingles``."""

    def shingle_block(block: pa.RecordBatch) -> pa.Table:
        shingles, offsets = _distinct_shingles(block["text"], width)
        shingle_lists = pa.LargeListArray.from_arrays(offsets, shingles.view(np.int64))
        return pa.table({"doc_id": block["doc_id"], "shingles": shingle_lists})

    return map_blocks(docs, shingle_block, "doc_id long, shingles array<long>")


def compute_shingle_stats(
    docs: DataFrame, width: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return statistics per document and per distinct shingle set.

    Each document has ``n_shingles`` and a 128-bit digest of its set. Each set has its digest,
    ``size``, number of ``copies``, their smallest id as ``set_id``, and ``n_shared``: a close upper
    bound on the number of its shingles that occur in other sets. Shingles are shuffled as packed
    31-bit fingerprints, and a collision can only increase the count. Each block deduplicates its
    shingles before the shuffle.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    buckets = max(
        parallelism, math.ceil(total_text_bytes(docs) / TEXT_BYTES_PER_BUCKET)
    )
    doc_partitions = max(parallelism, buckets // _BUCKETS_PER_DOC_PARTITION)
    partition = partial(
        _partition_block, width=width, buckets=buckets, homes=doc_partitions
    )
    packed = map_blocks(
        docs, partition, "bucket long, names binary, owners binary, tallies binary"
    )

    def count_shared(bucket_rows: pa.Table) -> pa.Table:
        return _count_shared_shingles(bucket_rows, doc_partitions)

    partial_counts = packed.groupBy("bucket").applyInArrow(
        count_shared, "bucket long, credits binary, tallies binary"
    )
    schema = ", ".join(f"{name} long" for name in _DOC_STATS_COLUMNS)
    totals = store(
        partial_counts.groupBy("bucket").applyInArrow(_sum_shared_counts, schema)
    )
    doc_stats = totals.filter(F.col("doc_id").isNotNull())
    shared_counts = totals.filter(F.col("doc_id").isNull()).select(
        DIGEST[0], F.col("n_shared").alias("credit")
    )
    sets = doc_stats.groupBy(*DIGEST, F.col("n_shingles").alias("size")).agg(
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
        F.min("n_shared").alias("n_shared"),
    )
    n_shared = F.col("n_shared") + F.zeroifnull("credit")
    sets = sets.join(large(shared_counts), DIGEST[0], "left").withColumn(
        "n_shared", n_shared
    )
    return doc_stats.drop("n_shared"), sets.drop("credit")


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingle sets of the texts as one flat array, and their offsets."""
    words = lower_case_words(texts)
    stream, text_starts = words.spaced(width - 1)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes(stream, list(range(width)))[
        arrays.concat_ranges(text_starts, counts)
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    run_offsets = arrays.find_run_offsets(
        shingles, arrays.lengths_to_segment_ids(counts)
    )
    return shingles[run_offsets[:-1]], np.searchsorted(run_offsets, offsets)


def _partition_block(
    block: pa.RecordBatch, width: int, buckets: int, homes: int
) -> pa.Table:
    """Pack a block's shingles and per-document statistics by shuffle bucket.

    One set containing a shingle becomes its owner, and the shingle's bucket determines whether it
    counts as shared for that set. Other sets in the block that contain it count it as shared
    locally, and the fingerprint's lowest bit flags to the bucket that they exist.
    """
    shingles, offsets = _distinct_shingles(block["text"], width)
    digest_bytes = b"".join(
        xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
    )
    digests = np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)
    sizes = np.diff(offsets)
    _, first_docs, doc_to_set = np.unique(
        digests, return_index=True, return_inverse=True, axis=0
    )

    unique_shingles, inverse = arrays.distinct(
        shingles[arrays.concat_ranges(offsets[first_docs], sizes[first_docs])]
    )
    owner_indices = arrays.lengths_to_segment_ids(sizes[first_docs])[
        arrays.representative_indices(inverse, len(unique_shingles))
    ]
    fingerprints = unique_shingles.astype(np.uint32) << 1 | (np.bincount(inverse) > 1)
    bucket_ids = (unique_shingles >> 32) * np.uint64(buckets) >> 32
    # Sort by owner within each bucket so the shuffle codec can compress runs of the same owner.
    order = np.argsort(bucket_ids << 32 | owner_indices.view(np.uint64))
    owners = digests[first_docs, 0][owner_indices[order]]
    packed = arrays.pack_by_bucket(bucket_ids, names=fingerprints[order], owners=owners)
    local_shared_counts = (
        sizes - np.bincount(owner_indices, minlength=len(first_docs))[doc_to_set]
    )
    doc_stats = np.column_stack(
        [block["doc_id"].to_numpy(), local_shared_counts, sizes, digests]
    )
    return pa.concat_tables(
        [packed, _partition_by_owner("tallies", doc_stats, homes)],
        promote_options="default",
    )


def _partition_by_owner(column: str, records: np.ndarray, homes: int) -> pa.Table:
    """Pack records into ``homes`` buckets, hash-partitioned on the owner in their first field."""
    bucket_ids = arrays.mix64(records[:, 0].view(np.uint64)) % np.uint64(homes)
    order = np.argsort(bucket_ids)
    packed = arrays.pack_by_bucket(bucket_ids[order], **{column: records[order]})
    return packed.cast(pa.schema({"bucket": pa.int64(), column: pa.binary()}))


def _count_shared_shingles(posted: pa.Table, homes: int) -> pa.Table:
    """Count a bucket's shared shingles per owner, and pass the document statistics through."""
    fingerprints = arrays.from_binary(posted["names"], np.uint32)
    _, shingle_ids = arrays.distinct((fingerprints >> 1).astype(np.uint64) << 33)
    owners = arrays.from_binary(posted["owners"], np.int64)
    # Deduplicate (owner, shingle) pairs, since copies of a set in other blocks emit the same pairs.
    pair_hashes, inverse = arrays.distinct(
        arrays.mix64((owners + shingle_ids).view(np.uint64))
    )
    pair_indices = arrays.representative_indices(inverse, len(pair_hashes))
    set_counts = np.bincount(shingle_ids[pair_indices]) + np.bincount(
        shingle_ids, fingerprints & 1
    )
    shared_indices = pair_indices[set_counts[shingle_ids[pair_indices]] > 1]
    shared_counts = _partition_by_owner(
        "credits", np.column_stack(np.unique_counts(owners[shared_indices])), homes
    )
    doc_stats = posted.select(["bucket", "tallies"]).drop_null()
    return pa.concat_tables([shared_counts, doc_stats], promote_options="default")


def _sum_shared_counts(posted: pa.Table) -> pa.Table:
    """Unpack document statistics, and sum each set's shared counts into a null-``doc_id`` row."""
    doc_stats = arrays.from_binary(posted["tallies"], np.int64).reshape(
        -1, len(_DOC_STATS_COLUMNS)
    )
    shared_counts = arrays.from_binary(posted["credits"], np.int64).reshape(-1, 2)
    owners, inverse = np.unique_inverse(shared_counts[:, 0])
    sums = {
        DIGEST[0]: owners,
        "n_shared": np.bincount(inverse, shared_counts[:, 1]).astype(np.int64),
    }
    tables = [pa.table(dict(zip(_DOC_STATS_COLUMNS, doc_stats.T))), pa.table(sums)]
    return pa.concat_tables(tables, promote_options="default")
