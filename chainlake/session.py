"""SparkSession settings tuned for these jobs. Job results do not depend on them."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge join when partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One micro-batch generates more classes than the default codegen cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "chainlake") -> SparkSession.Builder:
    """Return a preconfigured builder. Callers can add the master, memory and other settings."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
