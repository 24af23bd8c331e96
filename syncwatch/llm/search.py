"""Exact top-k search: run each query block against each shard, then merge the shard results."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwatch.llm.frames import default_num_partitions
from syncwatch.llm.maxscore import ShardIndex
from syncwatch.scratch import checkpoint_dataframe

MIN_SHARD_ROWS = 2048
MAX_NORM = 3e9


def quantize(vector: str | Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x), or null if non-finite or out of range."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double") * scale
        return F.when(F.abs(value) < float(1 << 62), F.floor(value))

    return F.transform(vector, quantize_component)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with nulls or a norm that risks 64-bit overflow, then deduplicate by id."""
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    # A null component makes the sum null.
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x * x.cast("double")
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & (squared_norm < MAX_NORM**2)
    )
    return checkpoint_dataframe(
        valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_block(
    rows: pa.Table, queries: pa.Table, width: int, k: int, skip_own: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(rows) and len(queries):
        index = ShardIndex(rows["vec_id"].to_numpy(), _to_matrix(rows["vector"], width))
        for query_id, query in zip(
            queries["vec_id"].to_numpy(), _to_matrix(queries["vector"], width)
        ):
            ids, scores = index.search(query, k, query_id if skip_own else None)
            results.append([np.full(len(ids), query_id), ids, scores])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_components: int = 1 << 21,
) -> DataFrame:
    """Return each query's top-k inner products as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Ties are broken
    by ascending id, and a query with fewer than k candidates returns all of them. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Rows with a null id, vector or component are dropped, as are vectors with a norm of at least
    `MAX_NORM`, whose scores could overflow.

    Args:
        skip_own_id: Whether to exclude the row with the query's own id from its candidates.
        block_components: Approximate maximum number of vector components per shard or query block.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    shape_aggs = [F.count("*"), F.zeroifnull(F.max(F.size("vector")))]
    (n_rows, n_queries), widths = zip(
        vectors.agg(*shape_aggs).first(), queries.agg(*shape_aggs).first()
    )
    width = max(1, *widths)
    block_rows = max(1, block_components // width)
    n_blocks = n_queries // block_rows + 1
    # Larger shards prune better, so split them further only to keep all cores busy.
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        n_rows // block_rows + 1, min(n_cores // n_blocks, n_rows // MIN_SHARD_ROWS)
    )
    num_partitions = min(
        n_shards * n_blocks, max(default_num_partitions(vectors.sparkSession), n_shards)
    )

    def group_by_cell(
        df: DataFrame,
        n_buckets: int,
        bucket_stride: int,
        n_replicas: int,
        replica_stride: int,
    ):
        first_cell = F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)) * bucket_stride
        cell_ids = F.sequence(
            first_cell,
            first_cell + (n_replicas - 1) * replica_stride,
            F.lit(replica_stride).cast("long"),
        )
        replicated_df = df.withColumn("cell", F.explode(cell_ids))
        replicated_df = replicated_df.withColumn(
            "task", (F.col("cell") % num_partitions).cast("int")
        )
        return replicated_df.repartitionById(num_partitions, "task").groupBy(
            "task", "cell"
        )

    cogrouped = group_by_cell(vectors, n_shards, 1, n_blocks, n_shards).cogroup(
        group_by_cell(queries, n_blocks, n_shards, n_shards, 1)
    )
    search = partial(_search_block, width=width, k=k, skip_own=skip_own_id)
    candidates_df = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
