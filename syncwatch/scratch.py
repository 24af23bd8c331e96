"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from syncwatch.files import is_subpath, create_temp_directory

# Parquet v2 uses delta encoding for timestamps, IDs and counts.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not (current and is_subpath(spark, current, configured)):
        sc.setCheckpointDir(configured)
    elif not current:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            create_temp_directory(spark, tempfile.gettempdir(), "syncwatch")
        )
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a subdirectory of the shared directory that lasts until the application exits."""
    return create_temp_directory(spark, get_shared_dir(spark), prefix)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, preserving order and partitioning."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back. Row order is not preserved.

    This uses much less storage than a checkpoint and allows column pruning on read.
    """
    spark = rows.sparkSession
    staging_path = f"{create_scratch_dir(spark, 'staged')}/rows"
    rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions. Lost blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
