"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The steps never
increase the edge count and converge in few iterations, even on long chains. Each is a ``min``
aggregate and a join, so a node's adjacency list is never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.operators.joins import join_on
from shiftlake.runtime import checkpoint


def components_by_shared_token(tokens: DataFrame) -> DataFrame:
    """Group nodes connected by a shared ``token``, directly or transitively.

    Returns ``node`` and ``component`` (the minimum node in its component), omitting the minimum
    nodes themselves. Nodes that share a token are linked to their minimum rather than pairwise.
    """
    min_nodes = tokens.groupBy("token").agg(F.min("node").alias("low"))
    edges = checkpoint(_edges(join_on(tokens, min_nodes, ["token"]), "node", "low"))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _edges(df: DataFrame, high_column: str, low_column: str) -> DataFrame:
    edges = df.select(F.col(high_column).alias("high"), F.col(low_column).alias("low"))
    return edges.filter(F.col("high") != F.col("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = join_on(
        edges, min_neighbours.withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _edges(
        join_on(edges, min_neighbours, ["high"]).withColumn("mover", source_node),
        "mover",
        "least",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("inner")
    )
    return nodes.filter(F.col("inner")).isEmpty()
