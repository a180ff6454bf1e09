"""SparkSession factory with configuration tuned for these jobs. The settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs, which can only be set at session startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Each job compiles a few hundred classes, which thrashes the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied unless overridden by the cluster, spark-submit or the caller.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Cash and omnibus accounts are always hot keys, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge join when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Deduplication state never expires, so use RocksDB to let it grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tieout", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` takes precedence over all other configuration."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    existing_conf = spark.conf.getAll
    for key, value in _DEFAULT_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
