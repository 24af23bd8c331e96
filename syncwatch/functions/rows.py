"""DataFrame helpers for deduplication, row numbering, partitioning and schema alignment."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwatch.schemas import ROW_KEY, Schema
from syncwatch.scratch import checkpoint_dataframe


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str | Column],
    order: Sequence[str | Column],
    n: int = 1,
) -> DataFrame:
    """Return the first `n` rows for each key, ranked by `order`.

    Spark also applies the limit within each input partition, so hot keys are reduced before
    the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def current_rows(
    versions_df: DataFrame, key: Sequence[str] = tuple(ROW_KEY)
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version`."""
    return top_n_per_key(versions_df, key, [F.desc("version")]).drop("version")


def partition_and_sort_by_time(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Partition by key, sort by key and time, and add a 1-based row number per key as `place`.

    The window only shuffles if the input is not already partitioned by the key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy("sync_time"))
    return df.withColumn("place", row_number).sortWithinPartitions(*key, "sync_time")


def with_global_row_number(
    df: DataFrame, order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add consecutive 1-based row numbers without moving all rows to a single partition.

    Rows are range-partitioned, sorted and checkpointed. A row's number is its position in its
    partition plus the sizes of all earlier partitions, so only per-partition counts are collected.
    """
    # Checkpoint first so that the sort's sampling pass does not recompute the input.
    sorted_df = checkpoint_dataframe(df).orderBy(*order)
    indexed_df = checkpoint_dataframe(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = indexed_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.min("_place").alias("first")
    )
    partition_stats = sorted(partition_stats.collect())
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    for stats, start in zip(
        partition_stats,
        accumulate((stats.rows for stats in partition_stats), initial=1),
    ):
        offsets[stats["_range"]] = start - stats.first
    row_number = F.col("_place") + F.get(F.lit(offsets), "_range")
    return indexed_df.withColumn(name, row_number).drop("_range", "_place")


def with_group_row_number(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a 0-based row number per key, using a distributed sort to support any group size."""
    numbered_df = with_global_row_number(df, [*key, *order], name)
    # Spark can split skewed partitions when joining with a checkpoint, but not with an aggregate.
    group_starts_df = checkpoint_dataframe(
        numbered_df.groupBy(*key).agg(F.min(name).alias("_first"))
    )
    result_df = numbered_df.join(group_starts_df, list(key)).withColumn(
        name, F.col(name) - F.col("_first")
    )
    return result_df.drop("_first")


def repartition_small_scan(
    scan_df: DataFrame, partition_col: str, task_rows: int | None = None
) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row processing.

    Snapshots compress so well that a single row group, which only one task can read, may take
    minutes to process. Inputs with enough splits or files to use all cores are not shuffled,
    unless they average more than `task_rows` rows per task.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_splits = scan_df.rdd.getNumPartitions()
    if task_rows and (num_tasks := ceil(scan_df.count() / task_rows)) > max(
        num_cores, num_splits
    ):
        return scan_df.repartition(num_tasks, partition_col)
    is_small = num_splits <= num_cores and len(scan_df.inputFiles()) < num_cores
    return scan_df.repartition(num_cores, partition_col) if is_small else scan_df


def repartition_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by key with a fixed count so AQE cannot coalesce small, CPU-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once per row, such as a parsed document.

    With a plain `withColumn`, Spark inlines the expression into every downstream filter that
    references it. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def union_preserving_partitioning(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union by name, filling missing columns with nulls and preserving any shared partitioning.

    Spark only detects the shared partitioning once table qualifiers are stripped from the columns.
    """
    left_df, right_df = (df.toDF(*df.columns) for df in (left_df, right_df))
    return left_df.unionByName(right_df, allowMissingColumns=True)


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select exactly the schema's columns, filling missing ones with typed nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            name if name in existing_columns else f"CAST(NULL AS {schema[name]}) {name}"
            for name in schema
        )
    )
