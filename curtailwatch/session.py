"""Session settings the job is designed for.

Adaptive execution re-plans joins once their inputs are measured (small
per-station tables become broadcasts), coalesces small shuffle partitions
and splits skewed ones, so one station holding a large share of all
inverters does not hold up a stage.  These are applied only where the
caller has not set them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the recommended options that the session does not set itself."""
    conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED.items():
        if not conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_session(app_name: str = "curtailwatch") -> SparkSession:
    """The active session (or a new one), with the recommended options."""
    return apply_recommended(SparkSession.builder.appName(app_name).getOrCreate())
