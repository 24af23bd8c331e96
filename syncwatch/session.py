"""Recommended SparkSession configuration. The jobs also run with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column triples the time to build a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Artifact isolation would recompile code and launch new Python workers on every stream start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Cap listing parallelism to avoid one task per file for batches of small snapshot files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Clean up checkpoints so long-running streams do not accumulate intermediate results.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Spark tasks already use every core, so limit OpenBLAS to one thread to avoid oversubscription.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
}


def create_session_builder(app_name: str = "syncwatch") -> SparkSession.Builder:
    """Create a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SPARK_CONF)
