"""SparkSession setup for the CLI and tests. The library itself accepts any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Otherwise Parquet filter pushdown uses Java's legacy hybrid calendar, which skips ten days of October 1582.
    "spark.sql.datetime.java8API.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every Column makes building a plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation enabled, every streaming query gets its own class loader and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # One run generates more classes than the default cache size of 100, which would force recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default Spark launches one task per file in a micro-batch just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Listing ten years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(
    app_name: str = "playa",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit`` by default."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
