"""Link similar members within groups, without enumerating pairs or collecting large groups.

Each task runs a breadth-first search that compares members only with unvisited ones, so a
component of n duplicates takes about n comparisons and produces n - 1 edges.

A group too large for one task is hash-partitioned into blocks. Its first few members (*anchors*)
are replicated to every block so that the blocks can agree on a shared component. Members outside
the largest component are *unmatched* (`stray` in column names). A second pass compares each block
of unmatched members with every block of its group, so no edge is missed. A *tile* is a set of rows
compared together: one block in the first pass, or a pair of blocks in the second.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwatch.functions.rows import repartition_by_key, top_n_per_key
from syncwatch.llm.batches import Batches, lengths_to_offsets, chunks, map_batches
from syncwatch.llm.frames import prepare_join_side
from syncwatch.scratch import checkpoint_dataframe

NUM_ANCHORS = 4

# Takes a row index and candidate row indices in a batch; returns the candidates similar to the row.
SimilarityFn = Callable[[int, np.ndarray], np.ndarray]
SimilarityFnFactory = Callable[[pa.RecordBatch], SimilarityFn]


def _rebatch_by_tile(
    batches: Batches, limit: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of whole tiles, each weighing about `limit`, with their tile offsets."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group = batch["group"].to_numpy()
        tile = batch["tile"].to_numpy()
        starts = np.flatnonzero(
            np.r_[True, (group[1:] != group[:-1]) | (tile[1:] != tile[:-1])]
        )
        pending = [batch[starts[-1] :]]
        for first, stop in chunks(
            np.diff(lengths_to_offsets(batch["weight"].to_numpy())[starts]), limit
        ):
            yield batch[starts[first] : starts[stop]], starts[
                first : stop + 1
            ] - starts[first]
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def _merge_labels(
    labels: np.ndarray, unvisited: np.ndarray, find_similar: SimilarityFn
) -> None:
    """Relabel rows connected by equal labels or similarity with their minimum label, in place."""
    while len(unvisited) > 1:
        is_connected = labels[unvisited] == labels[unvisited[0]]
        component = unvisited[is_connected].tolist()
        unvisited = unvisited[~is_connected]
        for row in component:
            if not len(unvisited):
                break
            if len(matches := find_similar(row, unvisited)):
                is_connected = np.isin(labels[unvisited], labels[matches])
                component += unvisited[is_connected].tolist()
                unvisited = unvisited[~is_connected]
        if len(component) > 1:
            labels[component] = labels[component].min()


def _label_batches(
    batches: Batches, comparer: SimilarityFnFactory, limit: int
) -> Batches:
    for batch, offsets in _rebatch_by_tile(batches, limit):
        old_labels = batch["label"].to_numpy()
        labels = old_labels.copy()
        find_similar = comparer(batch)
        for start, stop in pairwise(offsets.tolist()):
            if stop - start > 1:
                _merge_labels(labels, np.arange(start, stop), find_similar)
        edges = pa.record_batch(
            {"group": batch["group"], "id": old_labels, "label": labels}
        )
        yield edges.filter(labels != old_labels)


def _link_tiles(
    members: DataFrame, comparer: SimilarityFnFactory, limit: int
) -> DataFrame:
    tiles = repartition_by_key(members, ["group", "tile"]).sortWithinPartitions(
        "group", "tile"
    )
    label_partition = partial(_label_batches, comparer=comparer, limit=limit)
    return map_batches(tiles, label_partition, "group bigint, id bigint, label bigint")


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "id"), F.col(num_blocks_col))


def _explode_blocks(num_blocks_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_blocks_col) - 1))


def _build_unmatched_tiles(members: DataFrame, limit: int) -> DataFrame | None:
    """Tile the labelled members of split groups so unmatched ones are compared with the full group.

    Returns None if there are no unmatched members.
    """
    components = members.groupBy("group", "label").agg(F.sum("weight").alias("weight"))
    largest_components = components.groupBy("group").agg(
        F.max(F.struct("weight", "label"))["label"].alias("core"),
        F.ceil((F.sum("weight") - F.max("weight")) / limit).alias("stray_blocks"),
    )
    largest_components, num_unresolved = prepare_join_side(
        largest_components.filter("stray_blocks > 0")
    )
    if not num_unresolved:
        return None
    members = members.join(largest_components, "group")
    candidates = members.withColumns(
        {
            "block": _assign_block("blocks"),
            "stray_block": _explode_blocks("stray_blocks"),
        }
    )
    unmatched = members.filter("label != core").withColumns(
        {
            "block": _explode_blocks("blocks"),
            "stray_block": _assign_block("stray_blocks"),
        }
    )
    replicated = candidates.unionByName(
        unmatched.filter(F.col("block") != _assign_block("blocks"))
    )
    tile = F.col("stray_block") * F.col("blocks") + F.col("block")
    return replicated.withColumn("tile", tile).drop(
        "core", "block", "stray_block", "stray_blocks"
    )


def link_within_groups(
    members: DataFrame, comparer: SimilarityFnFactory, block_weight: int
) -> DataFrame:
    """Return edges, from `id` to a smaller `label`, connecting all similar members of each group.

    Args:
        members: Rows with integer `group`, `id` and positive `weight` columns, plus any columns
            the comparer needs. Scanned multiple times.
        comparer: Builds the similarity function for a batch. Similarity must be symmetric.
        block_weight: Total weight of the members that one task compares at a time.
    """
    sizes = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    large_groups, num_large_groups = prepare_join_side(sizes.filter("blocks > 1"))
    singletons = members.withColumn("label", F.col("id"))
    tile = F.zeroifnull(_assign_block("blocks"))
    tiled = singletons.join(large_groups, "group", "left").withColumn("tile", tile)
    if not num_large_groups:
        return _link_tiles(tiled, comparer, block_weight).drop("group")

    anchors = top_n_per_key(
        singletons.join(large_groups, "group"), ["group"], members.columns, NUM_ANCHORS
    )
    anchor_replicas = anchors.withColumn("tile", _explode_blocks("blocks"))
    tiled = tiled.unionByName(
        anchor_replicas.filter(F.col("tile") != _assign_block("blocks"))
    )
    edges = checkpoint_dataframe(_link_tiles(tiled, comparer, block_weight))

    labels = (
        edges.join(large_groups, "group")
        .groupBy("group", "id")
        .agg(F.min("label").alias("label"))
    )
    split_members = members.join(large_groups, "group").join(
        labels, ["group", "id"], "left"
    )
    labelled = checkpoint_dataframe(
        split_members.withColumn("label", F.coalesce("label", "id"))
    )
    if (unmatched_tiles := _build_unmatched_tiles(labelled, block_weight)) is not None:
        edges = edges.unionByName(_link_tiles(unmatched_tiles, comparer, block_weight))
    return edges.drop("group")
