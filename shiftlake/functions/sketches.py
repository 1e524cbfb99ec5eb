"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 buckets give a standard error of about 0.8%, in at most 16 KB.
SKETCH_BITS = 14


def distinct_sketch(text: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return F.hll_sketch_agg(F.when(text.isNotNull(), F.xxhash64(text)), SKETCH_BITS)
