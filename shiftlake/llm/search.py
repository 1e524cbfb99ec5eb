"""Exact top-k vector search, using one KD-tree per shard of vectors.

Each query first searches one shard. Its kth best score there is a lower bound for all other shards,
which prunes bounding boxes early and keeps lower-scoring points out of the shuffle. A task holds
only one shard and one block of queries at a time, and nothing is broadcast.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.llm.kd_tree import EUCLIDEAN, INNER_PRODUCT, KdTree
from shiftlake.llm.rows import deduplicate_by_id
from shiftlake.llm.workers import prepare_workers
from shiftlake.operators.joins import large
from shiftlake.runtime import checkpoint

ROWS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 8192

_QUERY_BATCH_SIZE = 2048
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    rows_per_shard: int = ROWS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the inner product or the negative
    squared distance; for integer vectors it is exact up to 2^53. Ranks start at 1, and ties go to
    the smaller id. A query never matches its own id, and returns all candidates if it has fewer
    than ``k``.

    Rows are dropped if their id is null, or their vector is null, empty, or has a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by
    id. Other columns are ignored, and empty input produces empty output.
    """
    if k < 1 or metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(
            f"k must be positive, and metric {INNER_PRODUCT} or {EUCLIDEAN}"
        )
    prepare_workers(vectors.sparkSession)
    shards = max(1, math.ceil(vectors.count() / rows_per_shard))
    blocks = max(1, math.ceil(queries.count() / queries_per_block))
    shard_id = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    vectors, queries = (
        _filter_valid_vectors(df).withColumn("shard", shard_id)
        for df in (vectors, queries)
    )
    search = partial(_search_shards, vectors, k=k, metric=metric)

    unbounded = F.lit(-math.inf)
    initial_hits = checkpoint(
        search(queries.withColumn("floor", unbounded), math.ceil(blocks / shards))
    )
    lower_bounds = initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    visits = queries.join(large(lower_bounds), "vec_id", "left").select(
        "vec_id",
        "embedding",
        "length",
        F.coalesce("floor", unbounded).alias("floor"),
        F.explode(F.array_remove(_index_sequence(shards), F.col("shard"))).alias(
            "shard"
        ),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = initial_hits.union(search(visits, blocks)).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def is_finite_vector(vector: Column) -> Column:
    """Return whether every component is a finite number."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = deduplicate_by_id(
        df.select(F.col("vec_id").cast("long"), "embedding"), "vec_id"
    )
    df = df.withColumn("length", F.size("embedding"))
    return df.filter((F.col("length") > 0) & is_finite_vector(F.col("embedding")))


def _index_sequence(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))


def _search_shards(
    vectors: DataFrame, visits: DataFrame, blocks: int, k: int, metric: str
) -> DataFrame:
    """Search each query-shard pair in ``visits``, replicating the shard per block of queries."""

    def search_group(points: pa.Table, queries: pa.Table) -> pa.Table:
        if not points.num_rows or not queries.num_rows:
            return _HITS_SCHEMA.empty_table()
        tree = KdTree(
            points["vec_id"].to_numpy(),
            _to_matrix(points["embedding"].combine_chunks()),
            metric,
        )
        batches = queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
        return pa.Table.from_batches(
            [_search_tree(tree, batch, k) for batch in batches], _HITS_SCHEMA
        )

    keys = ["length", "shard", "block"]
    replicated = vectors.withColumn("block", F.explode(_index_sequence(blocks)))
    visits = visits.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks)))
    # toDF assigns new attribute ids, avoiding ambiguous columns when both sides share lineage.
    cogrouped = replicated.groupBy(keys).cogroup(
        visits.toDF(*visits.columns).groupBy(keys)
    )
    return cogrouped.applyInArrow(
        search_group, "query_id long, vec_id long, score double"
    )


def _search_tree(tree: KdTree, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    query_ids = queries["vec_id"].to_numpy()
    lower_bounds = queries["floor"].to_numpy()
    ids, scores = tree.search(
        query_ids, _to_matrix(queries["embedding"]), k, lower_bounds
    )
    hits = np.nonzero(scores > -np.inf)
    return pa.record_batch(
        [query_ids[hits[0]], ids[hits], scores[hits]], schema=_HITS_SCHEMA
    )


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
