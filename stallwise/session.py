"""SparkSession setup and default tuning settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect performance only, never results.
PREFERRED_SETTINGS = {
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all of one side's partitions are small at
    # runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying any preferred settings that are not already set."""
    # Capturing the call site of every column expression doubles the time it takes to build plans.
    startup_conf = {
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("stallwise").config(map=startup_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
