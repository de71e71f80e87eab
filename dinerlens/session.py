"""A Spark session with the settings these jobs are tuned for.

Adaptive execution re-plans joins and coalesces small shuffle partitions at
run time and splits skewed join partitions; timestamps are read and shown
in UTC. Cluster-specific settings (shared warehouse and checkpoint folders,
executor sizes) come from the cluster's own configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "dinerlens", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
