"""SparkSession builder with defaults tuned for these jobs. Every job also works with a user-supplied session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Let Spark clean up unreferenced checkpoints, since a long-running stream creates new ones in every micro-batch.
STARTUP_SETTINGS = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}

SQL_DEFAULTS = {
    # Purchase lines compress to a few bytes each, so even 1 MB of Parquet justifies its own task.
    "spark.sql.files.openCostInBytes": str(512 << 10),
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``SQL_DEFAULTS`` apply only to keys not set by the caller or the cluster."""
    builder = SparkSession.builder.appName("aislewise").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
