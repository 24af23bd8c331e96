"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

A document is split into pieces only if it exceeds the sequence length. Each sequence starts with
the longest remaining piece and is filled as tightly as possible by solving a subset-sum problem
over the remaining piece lengths.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.llm.batches import (
    BATCH_BYTES,
    Batches,
    to_binary_array,
    lengths_to_offsets,
    chunks,
    map_batches,
    concat_ranges,
    split_batches_by_bytes,
)
from syncwatch.llm.frames import broadcast_model, default_num_partitions
from syncwatch.llm.tokenizing import TOKENIZING_SLICE_BYTES, TextEncoder

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def solve_subset_sum(
    lengths: Sequence[int], counts: Mapping[int, int], capacity: int
) -> Counter:
    """Return the piece counts by length that best fill `capacity`, preferring longer pieces.

    `lengths` must be distinct and ascending. Bit s of the `reachable` bitset is set if the lengths
    processed so far can sum to s. The bitset is saved before each length so that the counts can
    be recovered by backtracking.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        history.append((length, reachable))
        remaining = min(counts[length], capacity // length)
        step = 1
        while remaining:
            # Binary splitting: groups of 1, 2, 4, ... pieces plus a remainder cover every count.
            step = min(step, remaining)
            reachable |= reachable << step * length & capacity_mask
            remaining, step = remaining - step, 2 * step
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected_counts = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected_counts[length] += 1
            total -= length
    return selected_counts


def pack_minimum_slack(sizes: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the indices of the pieces in each bin. Sizes must be between 1 and `capacity`."""
    indices_by_length = defaultdict(list)
    for index, size in enumerate(sizes):
        indices_by_length[size].append(index)
    lengths = sorted(indices_by_length)
    counts = Counter(sizes)
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        pattern = solve_subset_sum(lengths, counts, capacity - longest)
        counts[longest] += 1
        pattern[longest] += 1
        # Removing pieces cannot enable a better fill, so reuse the pattern until its pieces run out.
        repeats = min(counts[length] // count for length, count in pattern.items())
        layout = sorted(pattern.elements(), reverse=True)
        for _ in range(repeats):
            yield [indices_by_length[length].pop() for length in layout]
        for length, count in pattern.items():
            counts[length] -= repeats * count
            if not counts[length]:
                del lengths[bisect_left(lengths, length)]


def _tokenize_and_split(
    batches: Batches, encoder: TextEncoder, capacity: int
) -> Batches:
    for batch in split_batches_by_bytes(batches, TOKENIZING_SLICE_BYTES):
        token_ids, doc_offsets = encoder.encode(batch["text"])
        token_counts = np.diff(doc_offsets)
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        pieces = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": to_binary_array(
                token_ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
            ),
        }
        yield pa.record_batch(pieces)


def _rebatch_into_pools(batches: Batches, pool_tokens: int) -> Iterator[pa.RecordBatch]:
    """Regroup pieces into pools of about `pool_tokens` tokens, regardless of input batching."""
    buffer, current_pool_id, tokens_seen = [], 0, 0
    for batch in batches:
        offsets = tokens_seen + lengths_to_offsets(batch["length"].to_numpy())
        pool_ids, pool_starts = np.unique(
            offsets[:-1] // pool_tokens, return_index=True
        )
        for pool_id, start, stop in zip(
            pool_ids, pool_starts, [*pool_starts[1:], len(batch)]
        ):
            if pool_id != current_pool_id:
                yield pa.concat_batches(buffer)
                buffer, current_pool_id = [], pool_id
            buffer.append(batch[start:stop])
        tokens_seen = offsets[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_batches(
    batches: Batches, capacity: int, pool_tokens: int, tasks: int
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    n_sequences = 0
    for pool in _rebatch_into_pools(batches, pool_tokens):
        bins = list(pack_minimum_slack(pool["length"].to_pylist(), capacity))
        order = np.concatenate(bins)
        piece_counts = [*map(len, bins)]
        sequence_ids = (
            np.repeat(n_sequences + np.arange(len(bins)), piece_counts) * tasks
            + partition_id
        )
        lengths = pool["length"].to_numpy()[order]
        pool_offsets = lengths_to_offsets(lengths)[:-1]
        offsets = pool_offsets - np.repeat(
            pool_offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts
        )
        n_sequences += len(bins)
        for start, stop in chunks(4 * lengths, BATCH_BYTES):
            pieces = pool.take(order[start:stop])
            pieces = pieces.append_column(
                "sequence_id", pa.array(sequence_ids[start:stop])
            )
            yield pieces.append_column("offset", pa.array(offsets[start:stop]))


def _num_packing_partitions(texts_df: DataFrame, pool_tokens: int) -> int:
    """Choose a partition count that gives each task a sizeable fraction of a pool.

    A task with too few pieces can rarely fill its sequences.
    """
    (max_tokens,) = texts_df.agg(
        F.zeroifnull(F.sum(F.octet_length("text"))) + F.count("*")
    ).first()
    return min(
        default_num_partitions(texts_df.sparkSession), max_tokens // pool_tokens + 1
    )


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    *,
    pool_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenize each text without truncation and assign every token to exactly one sequence.

    Returns one row per piece: `doc_id`, `start` in the document, `length`, `doc_tokens`, `ids`
    (little-endian uint32), `sequence_id` and `offset` in the sequence.

    The input is scanned twice, because its size determines the number of partitions. Pieces are
    hash-partitioned to avoid skew from long documents and large sources. Sequence ids are unique
    but not consecutive, and the output is deterministic for a given partition count. A null or
    empty text yields only the end token. Every row is packed, including rows with a duplicate or
    null id. Other columns are ignored.

    Args:
        pool_tokens: Number of tokens each task buffers and packs at a time. Larger pools reduce
            padding and use 4 bytes of memory per token.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder_bc = broadcast_model(docs.sparkSession, encoder)
    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    num_partitions = _num_packing_partitions(texts_df, pool_tokens)
    pieces_df = map_batches(
        texts_df,
        lambda batches: _tokenize_and_split(batches, encoder_bc.value, capacity),
        PIECE_SCHEMA,
    )
    # Sort into a total order so that a retried task produces the same sequences.
    piece_hash = F.xxhash64("doc_id", "start", "ids")
    partitioned_df = pieces_df.repartition(
        num_partitions, piece_hash
    ).sortWithinPartitions(piece_hash, *pieces_df.columns)
    pack = partial(
        _pack_batches, capacity=capacity, pool_tokens=pool_tokens, tasks=num_partitions
    )
    return map_batches(
        partitioned_df, pack, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `ids`.

    `ids` is padded to `capacity`, unless the sequence length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.concat(token_ids, padding).alias("ids"),
    )
