"""Helpers for `foreachBatch` processing and for replaying stored rows through a stream."""

from collections.abc import Callable
from posixpath import basename

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from syncwatch.files import glob, create_directory, move_directory
from syncwatch.functions.rows import repartition_small_scan
from syncwatch.scratch import COMPACT_PARQUET_OPTIONS, create_scratch_dir
from syncwatch.sources.inputs import read_parquet_stream
from syncwatch.sources.warehouse import Warehouse

REPLAY_BATCHES = 3


def create_foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Create a writer that calls `process_batch(batch_df, run_id)` for each micro-batch.

    The caller sets the trigger and starts the query. Spark retries an incomplete batch with the
    same rows and run ID, so an idempotent `process_batch` gives exactly-once semantics.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint. A new checkpoint restarts batch IDs from 0.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{name}-{query_id}-{batch_id}")

    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.stream_checkpoint(name)
    )
    return writer.foreachBatch(run_batch)


def assign_batch_number(
    df: DataFrame, arrival_col: str, num_batches: int = REPLAY_BATCHES
) -> Column:
    """Assign rows to batches of roughly equal size by arrival time. Ties go in the same batch."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    arrival_micros = F.unix_micros(arrival_col)
    upper_bounds = (
        df.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0] or []
    )
    return sum(
        ((arrival_micros > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )


def replay(
    df: DataFrame,
    arrival_col: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job by replaying stored rows in `arrival_col` order.

    Each batch is moved into a watched directory, and the job then resumes from its checkpoint to
    process it.
    """
    spark = df.sparkSession
    replay_dir = create_scratch_dir(spark, "replay")
    batched_df = repartition_small_scan(df, arrival_col).withColumn(
        "batch", assign_batch_number(df, arrival_col, num_batches)
    )
    batched_df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
        f"{replay_dir}/waiting", partitionBy="batch"
    )

    create_directory(spark, f"{replay_dir}/arrived")
    writer = build_writer(
        read_parquet_stream(spark, f"{replay_dir}/arrived", df.schema)
    )
    for batch_number in range(num_batches):
        for batch_dir in glob(spark, f"{replay_dir}/waiting/batch={batch_number}"):
            move_directory(
                spark, batch_dir, f"{replay_dir}/arrived/{basename(batch_dir)}"
            )
            writer.trigger(availableNow=True).start().awaitTermination()
