"""Skew handling with exact results for groups that are too large for a single task.

Most series have a few thousand rows and are cheapest to process in one task. Jobs therefore count
rows per group first, which shuffles at most one row per group and input partition, and split only
the oversized groups across tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from syncwatch.functions.rows import repartition_by_key, with_group_row_number
from syncwatch.scratch import checkpoint_dataframe

MAX_GROUP_ROWS_SETTING = "spark.syncwatch.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
MAX_BROADCAST_KEYS = 100_000

# A task can sort this many feature rows, or hold their forest models, without spilling.
TASK_ROWS = 400_000
MIN_TASK_ROWS = 10_000

# Number of hash buckets for the initial count. Buckets stay small enough at billions of rows.
KEY_POOLS = 2**15

# Use several time slices per task so that hash partitioning distributes them evenly.
SLICES_PER_PIECE = 16
MAX_SLICES = 8192
PROBES_PER_SLICE = 100

Transform = Callable[[DataFrame], DataFrame]
WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


def broadcast_if_small(keys_df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to `keys_df` if its row `count` is within the broadcast limit."""
    return F.broadcast(keys_df) if count <= MAX_BROADCAST_KEYS else keys_df


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count for `rows` rows: a multiple of the cores, except for small inputs."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        min(ceil(rows / MIN_TASK_ROWS), ceil(rows / TASK_ROWS / num_cores) * num_cores),
        2,
    )


@dataclass(frozen=True)
class GroupSizes:
    """Group size statistics that identify keys with too many rows for a single task.

    Attributes:
        oversized: Oversized keys and the number of splits (`pieces`) each needs, or None if none.
        pieces: Total number of splits across oversized groups.
        total: Total number of rows in oversized groups.
        tasks: Partition count for the remaining groups, or None to let Spark decide.
    """

    key: list[str]
    oversized: DataFrame | None = None
    pieces: int = 0
    total: int = 0
    tasks: int | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> "GroupSizes":
        """Count rows per key. The result is also valid for any subset of the rows.

        When every input partition contains most keys, a per-key count shuffles nearly all rows.
        Rows are therefore counted by hash bucket first, and per key only if a bucket is oversized.
        """
        limit = int(
            rows.sparkSession.conf.get(
                MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)
            )
        )
        bucket_counts_df = rows.groupBy(F.pmod(F.hash(*key), F.lit(KEY_POOLS))).count()
        max_bucket_rows, total_rows = (
            n or 0 for n in bucket_counts_df.agg(F.max("count"), F.sum("count")).first()
        )
        if max_bucket_rows <= limit:
            return cls(
                list(key), tasks=estimate_num_partitions(rows.sparkSession, total_rows)
            )
        counts_df, oversized_count = rows.groupBy(*key).count(), F.when(
            F.col("count") > limit, F.col("count")
        )
        counts_df = counts_df.withColumn("pieces", F.ceil(oversized_count / limit))
        aggs = (
            F.count("pieces"),
            F.sum("pieces"),
            F.sum(oversized_count),
            F.sum("count"),
        )
        num_oversized_keys, num_splits, oversized_rows, total_rows = (
            value or 0 for value in counts_df.agg(*aggs).first()
        )
        num_tasks = estimate_num_partitions(
            rows.sparkSession, total_rows - oversized_rows
        )
        if not num_oversized_keys:
            return cls(list(key), tasks=num_tasks)
        oversized_df = checkpoint_dataframe(
            counts_df.filter(oversized_count.isNotNull()).drop("count")
        )
        return cls(
            list(key),
            broadcast_if_small(oversized_df, num_oversized_keys),
            num_splits,
            oversized_rows,
            num_tasks,
        )

    @property
    def buckets(self) -> int | None:
        """Number of storage buckets, or None if any group is too large for a single bucket."""
        return self.tasks if self.oversized is None else None

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition regular groups by key. Spark skips the shuffle if the partitioning matches."""
        return rows.repartition(*([self.tasks] if self.tasks else []), *self.key)

    def process(
        self, rows: DataFrame, regular_fn: Transform, oversized_fn: Transform
    ) -> DataFrame:
        """Apply `regular_fn` to regular groups and `oversized_fn` to the rest, then union them."""
        if self.oversized is None:
            return regular_fn(rows)
        regular_df = regular_fn(rows.join(self.oversized, self.key, "left_anti"))
        return regular_df.unionByName(
            oversized_fn(rows.join(self.oversized, self.key, "left_semi"))
        )

    def sliced(self, rows: DataFrame, time: str = "sync_time") -> DataFrame:
        """Add a `slice` column that bins oversized groups into time ranges of similar row count."""
        num_slices = min(self.pieces * SLICES_PER_PIECE, MAX_SLICES)
        with_time_df = rows.withColumn("_time", F.unix_micros(time).cast("double"))
        # As in range partitioning, boundaries come from a sample. They do not affect the results.
        sample_df = with_time_df.sample(
            min(PROBES_PER_SLICE * num_slices / self.total, 1.0), seed=0
        )
        quantiles = sample_df.approxQuantile(
            "_time", [i / num_slices for i in range(num_slices)], 0.5 / num_slices
        )
        splits = [-inf, *sorted({0.0, *quantiles}), inf]
        binned_df = Bucketizer(
            splits=splits, inputCol="_time", outputCol="slice"
        ).transform(with_time_df)
        return binned_df.select(*rows.columns, F.col("slice").cast("int"))

    def numbered(
        self, rows: DataFrame, order: Sequence[str | Column], name: str
    ) -> DataFrame:
        """Add a 0-based row number within each group."""
        row_number = (
            F.row_number().over(Window.partitionBy(*self.key).orderBy(*order)) - 1
        )
        return self.process(
            rows,
            lambda regular_df: regular_df.withColumn(name, row_number.cast("long")),
            lambda oversized_df: with_group_row_number(
                oversized_df, self.key, order, name
            ),
        )

    def with_earlier_maxima(
        self, rows: DataFrame, time: str, **values: Column
    ) -> DataFrame:
        """Add a column per keyword with the running maximum over the group's preceding rows.

        Timestamps must be unique within a group. To get the latest value, pass a struct whose
        first field is the timestamp. Oversized groups are processed per time slice, and only the
        per-slice maxima are carried forward.
        """

        def preceding_window(*key: str, order_by: str) -> WindowSpec:
            return (
                Window.partitionBy(*key)
                .orderBy(order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )

        def add_running_max(df: DataFrame, *slice_key: str) -> DataFrame:
            window = preceding_window(*self.key, *slice_key, order_by=time)
            return df.withColumns(
                {name: F.max(v).over(window) for name, v in values.items()}
            )

        def add_running_max_by_slice(df: DataFrame) -> DataFrame:
            df = self.sliced(df, time)
            key = [*self.key, "slice"]
            slice_max_df = df.groupBy(*key).agg(
                *(F.max(v).alias(name) for name, v in values.items())
            )
            window = preceding_window(*self.key, order_by="slice")
            prior_max = F.struct(
                *(F.max(name).over(window).alias(name) for name in values)
            )
            prior_max_df = slice_max_df.select(*key, prior_max.alias("_carried"))
            joined_df = add_running_max(repartition_by_key(df, key), "slice").join(
                prior_max_df, key
            )
            combined_max = {
                name: F.greatest(name, f"_carried.{name}") for name in values
            }
            return joined_df.withColumns(combined_max).drop("slice", "_carried")

        return self.process(rows, add_running_max, add_running_max_by_slice)


def apply_with_single_shuffle(
    rows: DataFrame, key: Sequence[str], transform: Transform
) -> DataFrame:
    """Apply a transform whose steps all group by at least `key`, shuffling regular groups once.

    Oversized groups are not repartitioned, so each step can use map-side partial aggregation.
    """
    group_sizes = GroupSizes.of(rows, key)
    return group_sizes.process(
        rows, lambda df: transform(group_sizes.dealt(df)), transform
    )


def apply_sliced_window(
    rows: DataFrame,
    key: Sequence[str],
    window_fn: WindowTransform,
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Apply `window_fn` per key in `sync_time` order, without sending a whole key to one task.

    The `slice` column identifies time ranges, and timestamps must be unique within a key.
    `window_fn` may read at most `before` preceding and `after` following rows. Rows whose frame
    fits within their slice are computed there. Only the few rows near slice boundaries go through
    a second window partitioned by key.
    """
    slice_window = Window.partitionBy(*key, "slice").orderBy("sync_time")
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(slice_window)
    indexed_df = repartition_by_key(rows, [*key, "slice"]).withColumns(
        {
            "_behind": row_number - 1,
            "_ahead": F.count("*").over(full_slice_window) - row_number,
        }
    )
    frame_fits = (F.col("_behind") >= before) & (F.col("_ahead") >= after)
    near_boundary_df = indexed_df.filter(F.least("_behind", "_ahead") < before + after)

    interior_df = window_fn(indexed_df, slice_window).filter(frame_fits)
    boundary_df = window_fn(
        near_boundary_df, Window.partitionBy(*key).orderBy("sync_time")
    ).filter(~frame_fits)
    return interior_df.unionByName(boundary_df).drop("slice", "_behind", "_ahead")
