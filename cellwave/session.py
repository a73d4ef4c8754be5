"""Spark session setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_AT_START = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Recommended settings, applied unless the cluster or spark-submit overrides them.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # If every lookup partition fits this limit, a shuffled hash join avoids sorting the estimates.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Estimates take about ten bytes per row in Parquet, so a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming state holds every key in a cycle, which is too much for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def open_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master, memory and partition counts are left to the cluster."""
    builder = SparkSession.builder.appName(f"cellwave {name}")
    spark = builder.config(map={**_AT_START, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
