"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# These settings only reduce planning time, which adds up over the dozens of queries in a refresh.
FAST_PLANNING_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_or_create_session() -> SparkSession:
    """Return the active session, or create one that inherits other ``spark-submit`` settings."""
    return (
        SparkSession.builder.appName("rentmart")
        .config(map=FAST_PLANNING_CONF)
        .getOrCreate()
    )
