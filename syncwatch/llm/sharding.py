"""Partition documents into size-balanced shards clustered by metadata, using a k-d tree (Bentley, 1975).

Each metadata column is an axis with `NUM_BINS` bins. Numeric and temporal values use equal-width
bins between their min and max, other values are hashed, and nulls go to the first bin. A node that
needs multiple shards is split on its widest axis at the byte-weighted median, or at a nearby
quantile if the shard count is odd. Documents in the median bin are divided by a tiebreak hash, so
even a heavily skewed value, such as one shared by a third of all rows, splits like any other.

All nodes of a level are split together, using two histograms with map-side aggregation. Only the
splits, one per shard, are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from syncwatch.functions.rows import with_column_evaluated_once
from syncwatch.llm.frames import unique_column_name, array_lookup, with_running_total
from syncwatch.scratch import checkpoint_dataframe

NUM_BINS = 1024
NUM_TIEBREAK_BINS = 4096
NUM_SLOT_BUCKETS = 64
RECORD_OVERHEAD_BYTES = 16


def stored_size(text: str | Column = "text") -> Column:
    """Return a document's size in bytes: its UTF-8 text length (0 if null) plus a fixed overhead."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + RECORD_OVERHEAD_BYTES


def _to_numeric(docs: DataFrame, name: str) -> Column | None:
    """Cast a numeric or temporal column to finite doubles or nulls. Return None for other types."""
    data_type = docs.select(name).schema[0].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return F.col(name).cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        value = F.col(name).cast("double")
        return F.when(F.abs(value) < float("inf"), value)
    return None


class SplitDimension(NamedTuple):
    """A metadata column to split on, with its min and max if it is numeric or temporal."""

    column: str
    low: float = 0.0
    high: float = 0.0

    def cell(self, docs: DataFrame) -> Column:
        if (value := _to_numeric(docs, self.column)) is None:
            value = F.col(self.column)
            bin_index = F.pmod(F.xxhash64(value), F.lit(NUM_BINS - 1))
        else:
            normalized = (value / 2 - self.low / 2) / (
                self.high / 2 - self.low / 2 or 1.0
            )
            bin_index = F.floor(
                F.least(F.greatest(normalized, F.lit(0.0)), F.lit(1.0)) * (NUM_BINS - 2)
            )
        return F.when(value.isNull(), 0).otherwise(bin_index + 1)


class Split(NamedTuple):
    """A node's split: rows up to and including (`cell`, `tie`) go to child `left`, others to `left + 1`."""

    left: int
    axis: int = 0
    cell: int = NUM_BINS
    tie: int = 0


def _tiebreak_bin(point: Column, depth: int) -> Column:
    return F.pmod(F.xxhash64(point["identity"], F.lit(depth)), F.lit(NUM_TIEBREAK_BINS))


def _weighted_median(histogram: DataFrame, order_col: str) -> DataFrame:
    """Return each node's first row where cumulative `bytes` reach `wanted`, with the prior total as `before`."""
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("node").orderBy(order_col)
    )
    with_totals = histogram.withColumn("before", cumulative_bytes - F.col("bytes"))
    return with_totals.filter("before < wanted AND wanted <= before + bytes")


def _find_splits(
    points: DataFrame, shards: list[int], depth: int
) -> dict[int, tuple[int, int, int]]:
    """Return the split (axis, bin, tiebreak bin) for each non-empty node that needs multiple shards."""
    shard_count = array_lookup(shards, "node")
    points = points.filter(shard_count > 1)
    bins = points.select(
        "node", "bytes", F.posexplode("point.cells").alias("axis", "cell")
    )
    bins = bins.groupBy("node", "axis", "cell").agg(F.sum("bytes").alias("bytes"))
    node_window = Window.partitionBy("node")
    axis_window = Window.partitionBy("node", "axis")
    widest_axis_bins = (
        bins.repartition("node")
        .withColumn(
            "width", F.max("cell").over(axis_window) - F.min("cell").over(axis_window)
        )
        .withColumn(
            "widest",
            F.max_by("axis", F.struct("width", -F.col("axis"))).over(node_window),
        )
        .filter("axis = widest")
        .withColumn(
            "wanted",
            F.sum("bytes").over(node_window) * (F.floor(shard_count / 2) / shard_count),
        )
    )
    axes, medians, remaining_bytes = ([0] * len(shards) for _ in range(3))
    for row in _weighted_median(widest_axis_bins, "cell").collect():
        axes[row.node], medians[row.node] = row.axis, row.cell
        remaining_bytes[row.node] = max(1, round(row.wanted - row.before))

    in_median_bin = F.get("point.cells", array_lookup(axes, "node")) == array_lookup(
        medians, "node"
    )
    ties = points.filter(in_median_bin).groupBy(
        "node", _tiebreak_bin(F.col("point"), depth).alias("tie")
    )
    ties = ties.agg(F.sum("bytes").alias("bytes")).withColumn(
        "wanted", array_lookup(remaining_bytes, "node")
    )
    overshoots = (F.col("before") + F.col("bytes") / 2 > F.col("wanted")).cast("int")
    tie_thresholds = _weighted_median(ties, "tie").select(
        "node", F.col("tie") - overshoots
    )
    return {
        node: (axes[node], medians[node], tie) for node, tie in tie_thresholds.collect()
    }


@dataclass(frozen=True)
class ShardTree:
    """A k-d tree stored as splits per level. Its leaves are the shards, numbered left to right."""

    axes: tuple[SplitDimension, ...]
    identity: tuple[str, ...]
    shards: int = 1
    levels: tuple[tuple[Split, ...], ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        dimensions: Sequence[str],
        *,
        target_bytes: int = 1 << 30,
        shards: int | None = None,
        size: Column | None = None,
        identity: Sequence[str] = ("doc_id", "text"),
    ) -> "ShardTree":
        """Split until each leaf holds about `target_bytes`, or until there are `shards` leaves.

        Nulls and non-finite numbers sort first, and ties in axis width go to the first axis.
        Documents are never split, and rows with the same identity and metadata stay together, so
        a few very large ones can leave shards empty. A tree fitted on empty input assigns every
        row to shard 0.

        Args:
            dimensions: The metadata columns to split on. At least one is required.
            size: Row size in bytes, which must be positive. Defaults to `stored_size` of the text.
            identity: The columns hashed to break ties between rows with equal metadata.
        """
        if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
            raise ValueError("a tree needs a dimension, and positive bytes or shards")
        size = stored_size() if size is None else size
        numeric_cols = {
            name: col
            for name in dimensions
            if (col := _to_numeric(docs, name)) is not None
        }
        bounds_exprs = [
            F.array_compact(F.array(F.min(col), F.max(col)))
            for col in numeric_cols.values()
        ]
        total_bytes, *bounds = docs.agg(
            F.zeroifnull(F.sum(size)), *bounds_exprs
        ).first()
        bounds = dict(zip(numeric_cols, bounds))
        axes = tuple(SplitDimension(name, *bounds.get(name, ())) for name in dimensions)
        tree = cls(
            axes, tuple(identity), shards or max(1, -(-total_bytes // target_bytes))
        )

        points = checkpoint_dataframe(
            docs.select(tree._point(docs).alias("point"), size.alias("bytes"))
        )
        shard_counts = [tree.shards]
        while len(shard_counts) < tree.shards:
            splits_by_node = _find_splits(
                tree._descend(points, "point", "node"), shard_counts, len(tree.levels)
            )
            splits, child_counts = [], []
            for node, count in enumerate(shard_counts):
                splits.append(Split(len(child_counts), *splits_by_node.get(node, ())))
                child_counts += [count // 2, count - count // 2] if count > 1 else [1]
            tree = replace(tree, levels=(*tree.levels, tuple(splits)))
            shard_counts = child_counts
        return tree

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add a `shard` column without a shuffle. Also works for rows not seen during `fit`."""
        point_col = unique_column_name(docs, "point")
        node_col = unique_column_name(docs, "node")
        assigned = self._descend(
            docs.withColumn(point_col, self._point(docs)), point_col, node_col
        )
        return assigned.withColumn("shard", F.col(node_col)).drop(point_col, node_col)

    def place(self, docs: DataFrame) -> DataFrame:
        """Add `shard` and `slot`, a consecutive zero-based index within the shard, in hash order."""
        row_hash = F.xxhash64(*self.identity)
        bucket = F.pmod(row_hash, F.lit(NUM_SLOT_BUCKETS))
        sort_keys = [row_hash, *self.identity]
        return with_running_total(
            self.assign(docs), "slot", F.lit(1), "shard", bucket, sort_keys
        )

    def write(self, docs: DataFrame, path: str) -> None:
        """Write one Parquet file per shard to a new directory, with rows in slot order."""
        row_hash = F.xxhash64(*self.identity)
        sort_keys = [
            "shard",
            F.pmod(row_hash, F.lit(NUM_SLOT_BUCKETS)),
            row_hash,
            *self.identity,
        ]
        partitioned = self.assign(docs).repartitionById(self.shards, "shard")
        partitioned.sortWithinPartitions(*sort_keys).write.partitionBy("shard").parquet(
            path
        )

    def _point(self, docs: DataFrame) -> Column:
        bins = F.array(*(axis.cell(docs) for axis in self.axes)).cast("array<smallint>")
        return F.struct(
            bins.alias("cells"), F.xxhash64(*self.identity).alias("identity")
        )

    def _descend(self, df: DataFrame, point_col: str, node_col: str) -> DataFrame:
        df = df.withColumn(node_col, F.lit(0))
        for depth, splits in enumerate(self.levels):
            left, axis, split_bin, tie = (
                array_lookup(values, node_col) for values in zip(*splits)
            )
            row_bin = F.get(F.col(point_col)["cells"], axis)
            goes_right = (row_bin > split_bin) | (
                (row_bin == split_bin) & (_tiebreak_bin(F.col(point_col), depth) > tie)
            )
            df = with_column_evaluated_once(
                df, node_col, (left + goes_right.cast("int")).cast("int")
            )
        return df
