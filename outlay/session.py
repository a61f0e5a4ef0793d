"""SparkSession builder tuned for this library. Using it is optional; any session works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One job exceeds the default cache size of 100 classes, so streams would recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TUNING_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # A ledger row takes about 4 bytes in Parquet, so 1 MB holds enough rows to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
    # Report text is highly compressible, so even small shuffle partitions are expensive to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by year and state or function, giving only a few hundred small groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and cluster config override tuning defaults."""
    builder = SparkSession.builder.appName("outlay").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
