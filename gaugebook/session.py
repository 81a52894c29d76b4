"""Spark session setup with the recommended configuration for these jobs.

The settings affect performance only: the library gives the same results in any session, regardless of time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default encoding, this one has row-group statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Ingestion generates more classes than the default codegen cache holds, and streaming jobs reuse them.
    "spark.sql.codegen.cache.maxEntries": "4096",
    "spark.ui.enabled": "false",
}

# Spark's defaults assume that opening and listing files is slow, and leave most local cores idle.
LOCAL_MODE_CONFIG = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def get_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session for a submitted application; ``config`` overrides the recommended settings."""
    spark = (
        SparkSession.builder.appName("gaugebook")
        .config(map={**RECOMMENDED_CONFIG, **(config or {})})
        .getOrCreate()
    )
    tune_if_local(spark)
    return spark


def local_session(
    cores: int | str = "*", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8" if cores == "*" else str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session({**local_config, **(config or {})})


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune_if_local(spark: SparkSession) -> None:
    """In local mode, apply any ``LOCAL_MODE_CONFIG`` settings that are not already set on the session."""
    if is_local(spark):
        for name, value in LOCAL_MODE_CONFIG.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
