"""Mix sources by target weight into shards that are each a random sample of the mix.

Each source's documents are ordered by hash and repeated as needed to form a stream of words. The
stream is truncated at the source's target and divided into equal *blocks*. Documents are never
split: each belongs to the block containing its midpoint, so a source misses its target by at most
half a document. A splitting tree allocates each source's exact block count across the shards. Each
shard then samples its blocks from a permutation and shuffles its documents locally.

Planning uses only narrow metadata rows. Texts are not shuffled until the plan is applied.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwatch.functions.rows import top_n_per_key
from syncwatch.llm.batches import Batches, concat_ranges
from syncwatch.llm.frames import default_num_partitions, with_running_total, word_count
from syncwatch.llm.quotas import (
    MAX_BLOCKS,
    permute_indices,
    compute_shard_quotas,
    allocate_with_caps,
)
from syncwatch.scratch import checkpoint_dataframe

# Sources are collected to the driver and broadcast, so their number is limited.
MAX_SOURCES = 100_000

# Each source is sorted in hash-range buckets: at least one per task, and up to about this size.
ROWS_PER_BUCKET = 1_000_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixSettings:
    """Size and layout settings for a mix.

    Attributes:
        budget: Word count of the mix, as a multiple of the total input word count.
        max_epochs: Maximum passes over a source. Any shortfall is reallocated to other sources.
        block_words: Words per block. Increased as needed to stay under about a billion blocks.
        shard_words: Words per output shard.
    """

    budget: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 2048
    shard_words: int = 1 << 22
    seed: int = 0

    def __post_init__(self):
        if min(self.budget, self.max_epochs, self.seed) < 0:
            raise ValueError("budget, max_epochs and seed must not be negative")
        if not 0 < self.block_words <= self.shard_words:
            raise ValueError("a block must have words, and no more than a shard")


def _document_key() -> Column:
    """Build a null-safe join key from the document's id, source and text."""
    content_hash = F.xxhash64("source", F.isnull("source"), "text", F.isnull("text"))
    return F.concat_ws(":", "doc_id", content_hash)


def _build_source_table(
    doc_sizes: DataFrame, weights: Weights, settings: MixSettings
) -> pa.Table:
    """Compute each source's index, size, target, block quota and number of sort buckets."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    totals = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    names = totals["source"].to_pylist()
    word_counts = totals["words"].to_numpy()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if len(source_weights) != len(names) or not all(
        0 <= weight < np.inf for weight in source_weights
    ):
        raise ValueError("every source needs a finite weight that is not negative")
    targets = allocate_with_caps(
        settings.budget * word_counts.sum(),
        source_weights,
        settings.max_epochs * word_counts,
    )
    block_words = max(settings.block_words, targets.sum() / MAX_BLOCKS)
    num_partitions = default_num_partitions(doc_sizes.sparkSession)
    return pa.table(
        {
            "source": totals["source"],
            "source_no": np.arange(len(names)),
            "source_size": word_counts,
            "target": targets,
            "quota": np.ceil(targets / block_words).astype(np.int64),
            "stretches": np.maximum(
                totals["rows"].to_numpy() // ROWS_PER_BUCKET, num_partitions
            ),
        }
    )


def _sample_blocks(
    batches: Batches, quotas: np.ndarray, shards: int, seed: int
) -> Batches:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, counts = compute_shard_quotas(quotas, shards, shard, seed)
            sources = np.repeat(np.arange(len(quotas)), counts)
            blocks = permute_indices(
                concat_ranges(offsets, counts),
                quotas[sources],
                sources + seed * MAX_SOURCES,
            )
            shard = np.full(len(blocks), shard, np.int32)
            yield pa.record_batch(
                {"source_no": sources, "block": blocks, "shard": shard}
            )


def _assign_blocks_to_shards(
    spark: SparkSession, sources: pa.Table, settings: MixSettings
) -> DataFrame:
    """Assign a `shard` to each (`source_no`, `block`) pair."""
    num_shards = ceil(sources["target"].to_numpy().sum() / settings.shard_words)
    quotas = sources["quota"].to_numpy()
    sample_partition = partial(
        _sample_blocks, quotas=quotas, shards=num_shards, seed=settings.seed
    )
    shard_ids = spark.range(
        num_shards, numPartitions=max(1, min(num_shards, default_num_partitions(spark)))
    )
    blocks = shard_ids.mapInArrow(
        sample_partition, "source_no bigint, block bigint, shard int"
    )
    # Force a sort-merge join. Spark would estimate the size from the shard ids and broadcast this.
    return blocks.hint("merge")


@dataclass(frozen=True)
class Mix:
    """A sampling plan: which documents a mix includes, how often and at which positions.

    Attributes:
        documents: One row per input row, with a unique `row_no`, `doc_id`, `source`, `size` in
            words, and the source's `source_size` and `target`.
        draws: One row per sampled occurrence, with `row_no`, `doc_id`, `source`, `size`, `epoch`,
            `block`, `shard` and `position`, which is contiguous from 0 within each shard.
    """

    documents: DataFrame
    draws: DataFrame

    @classmethod
    def plan(
        cls, docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
    ) -> "Mix":
        """Plan a mix of documents with a `source` column. Deterministic across runs and clusters.

        Null is treated as a regular source. Null or empty texts have size 0 and are never sampled.
        Each row is counted separately, even with a duplicate or null id. Empty input produces an
        empty mix.

        Args:
            weights: A mapping of source to weight, defaulting to 0, or a function that returns the
                weights for the list of all sources, which is sorted by code point with null last.
        """
        spark = docs.sparkSession
        metadata_cols = [
            F.col("source").cast("string"),
            word_count("text").alias("size"),
        ]
        doc_sizes = docs.select("doc_id", *metadata_cols, _document_key().alias("key"))
        doc_sizes = checkpoint_dataframe(
            doc_sizes.withColumn("row_no", F.monotonically_increasing_id())
        )
        sources = _build_source_table(doc_sizes, weights, settings)
        sources_df = F.broadcast(
            spark.createDataFrame(sources).withColumnRenamed("source", "name")
        )
        documents = doc_sizes.join(
            sources_df, F.col("source").eqNullSafe(F.col("name"))
        ).drop("name")

        key_hash = F.shiftrightunsigned(F.xxhash64("key", F.lit(settings.seed)), 32)
        bucket = F.shiftright(key_hash * F.col("stretches"), 32)
        order_by = [key_hash, "key", "row_no"]
        doc_offsets = with_running_total(
            documents.filter("size > 0"),
            "before",
            F.col("size"),
            "source_no",
            bucket,
            order_by,
        )
        epochs = F.sequence(
            F.lit(0), F.floor(F.col("target") / F.col("source_size")).cast("int")
        )
        midpoint = F.expr("epoch * source_size + before + size / 2")
        block = F.least(
            F.floor(midpoint / F.col("target") * F.col("quota")), F.col("quota") - 1
        )
        sampled = doc_offsets.withColumn("epoch", F.explode(epochs)).filter(
            midpoint < F.col("target")
        )
        block_shards = _assign_blocks_to_shards(spark, sources, settings)
        sharded = sampled.withColumn("block", block).join(
            block_shards, ["source_no", "block"]
        )

        sample_key = ["source_no", "before", "epoch"]
        shard_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(key_hash, *sample_key), *sample_key
        )
        position = (
            (F.row_number().over(shard_window) - 1).cast("long").alias("position")
        )
        common_cols = ["row_no", "doc_id", "source", "size"]
        return cls(
            documents.select(*common_cols, "source_size", "target"),
            sharded.select(*common_cols, "key", "epoch", "block", "shard", position),
        )

    def usage(self) -> DataFrame:
        """Return `documents` with `taken`, the number of words sampled from each over all epochs."""
        sampled_words = self.draws.groupBy("row_no").agg(F.sum("size").alias("taken"))
        return (
            self.documents.join(sampled_words, "row_no", "left")
            .fillna(0, ["taken"])
            .drop("row_no")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return `shard`, `position`, `epoch` and the input row as `document` for each draw.

        Each shard is in a single partition, sorted by position. If several rows share an id,
        source and text, an arbitrary one supplies the remaining columns.
        """
        keyed_docs = docs.select(
            _document_key().alias("key"), F.struct("*").alias("document")
        )
        mixed = top_n_per_key(keyed_docs, ["key"], ["key"]).join(self.draws, "key")
        mixed = mixed.select("shard", "position", "epoch", "document")
        return mixed.repartition("shard").sortWithinPartitions("shard", "position")
