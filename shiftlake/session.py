"""Spark session builder with the configuration used by the CLI."""

from pyspark.sql import SparkSession

# These settings only tune query plans and scratch space usage; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A file stream otherwise lists each micro-batch with one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # One refresh has more stages than the default cache holds, so streams would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the recommended defaults."""
    builder = SparkSession.builder.appName("shiftlake")
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()
