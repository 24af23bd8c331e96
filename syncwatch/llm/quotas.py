"""Compute per-source quotas for a data mix and assign source blocks to output shards."""

from collections.abc import Sequence

import numpy as np

from syncwatch.llm.words import splitmix64_mix

# NumPy's hypergeometric sampler requires a population of less than one billion.
MAX_BLOCKS = 900_000_000
_FEISTEL_ROUNDS = 4


def allocate_with_caps(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess until no allocation exceeds its cap."""
    weights = np.asarray(weights, float)
    caps = np.asarray(caps, float)
    is_capped = np.zeros(len(caps), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum() or 1.0
        allocations = np.where(
            is_capped, caps, (total - caps[is_capped].sum()) * weights / uncapped_weight
        )
        if not (allocations > caps).any():
            return allocations
        is_capped |= allocations > caps


def compute_shard_quotas(
    quotas: np.ndarray, shards: int, shard_id: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts for all preceding shards combined and for this shard.

    Shards are the leaves of a binary tree. Each node splits its blocks with a multivariate
    hypergeometric sample: the left subtree gets exactly as many as its shards hold, and the right
    gets the rest. This matches the distribution of a global shuffle. Each sample depends only on
    the seed and the node, so shards can traverse the tree independently with consistent results.
    """
    total = int(quotas.sum())
    preceding_counts = np.zeros_like(quotas)
    node_counts = quotas
    low = 0
    high = shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // shards - total * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(node_counts, left_size)
        if shard_id < middle:
            node_counts, high = left_counts, middle
        else:
            preceding_counts = preceding_counts + left_counts
            node_counts = node_counts - left_counts
            low = middle
    return preceding_counts, node_counts


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` defined by its key.

    The permutation is never materialized. A Feistel network permutes the range up to the next
    power of four, with cycle walking for out-of-range values (Black and Rogaway, 2002).
    """
    values = indices.astype(np.uint64)
    keys = splitmix64_mix(keys.astype(np.uint64))
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            round_hash = splitmix64_mix(
                keys[pending] + right * _FEISTEL_ROUNDS + round_index
            )
            left, right = right, left ^ (round_hash & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
