"""DataFrame helpers shared by the corpus operators."""

import json
import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwatch.functions.skew import broadcast_if_small
from syncwatch.scratch import checkpoint_dataframe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def default_num_partitions(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages that cannot be sized by input bytes."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


class _PickleByValueWrapper:
    """Wrapper that unpickles to the wrapped value, even where this package is not installed."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object so it is sent once per Python worker, not once per task."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with `df`'s columns, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def array_lookup(values: Sequence[int], index: str | Column) -> Column:
    """Look up an integer by index. The list is embedded in the query plan as a single literal."""
    return F.get(F.from_json(F.lit(json.dumps(list(values))), "array<bigint>"), index)


def prepare_join_side(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a narrow DataFrame for use in joins and return it with its row count.

    Small inputs are broadcast. Large ones are read from the checkpoint through a plain shuffle,
    which lets Spark split skewed partitions. It cannot do so when joining directly to an aggregate.
    """
    df = checkpoint_dataframe(df)
    count = df.count()
    return broadcast_if_small(df, count), count


def hash_sample(df: DataFrame, key_cols: Sequence[str], size: int) -> DataFrame:
    """Sample up to `size` rows with the smallest key hashes, independent of partitioning."""
    hash_range = 1 << 52
    key_hash = F.pmod(F.xxhash64(*key_cols), F.lit(hash_range))
    # Pre-filter so that each task does not send `size` rows to the final sort.
    fraction = min(1.0, 2 * size / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * hash_range))
        .orderBy(key_hash, *key_cols)
        .limit(size)
    )


def with_running_total(
    df: DataFrame,
    name: str,
    weight: Column,
    group_col: str,
    bucket: Column,
    order_by: Sequence,
) -> DataFrame:
    """Add an exclusive running total of `weight` per group, ordered by `bucket`, then `order_by`.

    Rows are sorted within each bucket and only bucket totals are combined per group, so groups can
    be arbitrarily large. The group and bucket must not be null. The input is scanned twice.
    """
    bucket_col = unique_column_name(df, f"{name}_stretch")
    offset_col = unique_column_name(df, f"{name}_start")
    df = df.withColumn(bucket_col, bucket)
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(group_col, bucket_col).agg(F.sum(weight).alias(offset_col))
    offsets = totals.withColumn(
        offset_col,
        F.sum(offset_col).over(preceding.partitionBy(group_col).orderBy(bucket_col)),
    )
    local_total = F.sum(weight).over(
        preceding.partitionBy(group_col, bucket_col).orderBy(*order_by)
    )
    total = F.zeroifnull(offset_col) + F.zeroifnull(local_total)
    return (
        df.join(offsets, [group_col, bucket_col])
        .withColumn(name, total)
        .drop(bucket_col, offset_col)
    )
