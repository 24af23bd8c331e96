"""Bottom-k sketches of shingle sets (Broder, 1997) and executor-side similarity checks."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from syncwatch.llm.batches import lengths_to_offsets, concat_ranges
from syncwatch.llm.linking import SimilarityFn
from syncwatch.llm.words import Words, hash_strings, factorize_columns, splitmix64_mix

BITMAP_BITS = 512
_PAD_VALUE = np.iinfo(np.int64).max

SKETCH_COLUMNS = {
    "n_shingles": "bigint",
    "fingerprint": "binary",
    "sketch": "array<bigint>",
    "bitmap": "binary",
    "min_overlap": "bigint",
}


def _sorted_unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct values of each segment, in ascending order."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return np.split(values[is_first[:-1]], lengths_to_offsets(is_first)[offsets[1:-1]])


def _hash_shingles(words: Words, columns: list[np.ndarray]) -> np.ndarray:
    """Hash each shingle to 62 bits. This is the only hash function a bottom-k sketch needs."""
    word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = splitmix64_mix(hashes + word_hashes[column])
    return (hashes >> 2).view(np.int64)


def estimate_jaccard(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarities as the fraction of the union's k smallest values in both sets.

    Each sketch is a row of k values. Sketches of smaller sets are right-padded with `_PAD_VALUE`.
    """
    merged = np.sort(
        np.hstack([np.broadcast_to(sketch, other_sketches.shape), other_sketches]),
        axis=1,
    )
    is_valid = merged != _PAD_VALUE
    is_duplicate = np.diff(merged, axis=1, prepend=-1) == 0
    in_union = is_valid & (np.cumsum(~is_duplicate, axis=1) <= len(sketch))
    return (in_union & is_duplicate).sum(axis=1) / (in_union & ~is_duplicate).sum(
        axis=1
    )


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and accuracy settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity of the shingle sets, as a percentage.
        sketch_size: Number of smallest hashes retained in each sketch (k).
        miss_rate: Maximum false negative probability for a pair exactly at the threshold. The
            probability drops sharply above the threshold, and is 0 for short texts.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError("sizes must be positive, and percent from 1 to 100")

    def least_shared(self) -> int:
        """Return the minimum overlap of near duplicates in a full union sketch, up to `miss_rate`."""
        k, p = self.sketch_size, self.percent / 100
        binomial_cdf = accumulate(
            comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    def min_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum sketch overlap with a near duplicate, for each set size."""
        max_differing = sizes * (100 - self.percent) // self.percent
        full_sketch_overlap = np.maximum(
            self.least_shared(), self.sketch_size - max_differing
        )
        return np.minimum(-(-sizes * self.percent // 100), full_sketch_overlap)

    def sketch(self, texts: pa.Array) -> dict:
        """Compute the `SKETCH_COLUMNS` for each text.

        The fingerprint is a 128-bit hash of the full shingle set. The bitmap has a bit set for
        each value in the sketch.
        """
        words = Words.of(pc.ascii_lower(texts))
        columns, offsets = words.shingles(self.shingle_words)
        shingle_sets = _sorted_unique_per_segment(
            _hash_shingles(words, columns), offsets
        )
        sizes = np.array([len(values) for values in shingle_sets])
        sketch_lengths = np.minimum(sizes, self.sketch_size)
        sketch_values = np.concatenate(
            [values[: self.sketch_size] for values in shingle_sets]
        )
        bits = np.zeros((len(shingle_sets), BITMAP_BITS), bool)
        bits[
            np.repeat(np.arange(len(shingle_sets)), sketch_lengths),
            sketch_values % BITMAP_BITS,
        ] = True
        return {
            "n_shingles": sizes,
            "fingerprint": [xxhash.xxh3_128_digest(values) for values in shingle_sets],
            "sketch": pa.ListArray.from_arrays(
                lengths_to_offsets(sketch_lengths), sketch_values
            ),
            "bitmap": [row.tobytes() for row in np.packbits(bits, axis=1)],
            "min_overlap": self.min_overlap(sizes),
        }

    def may_overlap(self, postings: pa.RecordBatch) -> SimilarityFn:
        """Build a size and bitmap prefilter. Each differing bit implies a value missing from one sketch."""
        bitmaps = np.frombuffer(b"".join(postings["bitmap"].to_numpy(False)), np.uint64)
        bitmaps, sizes = (
            bitmaps.reshape(len(postings), -1),
            postings["n_shingles"].to_numpy(),
        )
        sketch_lengths = np.minimum(sizes, self.sketch_size)
        min_overlaps = self.min_overlap(sizes)
        min_match_sizes = -(-sizes * self.percent // 100)

        def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            size_mask = (sizes[candidates] >= min_match_sizes[row]) & (
                min_match_sizes[candidates] <= sizes[row]
            )
            if not len(candidates := candidates[size_mask]):
                return candidates
            hamming_distance = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = (
                sketch_lengths[candidates] + sketch_lengths[row] - hamming_distance
            ) // 2
            return candidates[
                max_overlap >= np.maximum(min_overlaps[candidates], min_overlaps[row])
            ]

        return filter_candidates

    def verify(self, members: pa.RecordBatch) -> SimilarityFn:
        """Build a filter that checks estimated Jaccard similarity first, then exact similarity.

        The exact check uses shingle ids factorized from the words, so hash collisions cannot
        cause false positives.
        """
        words = Words.of(pc.ascii_lower(members["text"]))
        columns, offsets = words.shingles(self.shingle_words)
        sketches = np.full((len(members), self.sketch_size), _PAD_VALUE)
        for sketch, values in zip(
            sketches,
            _sorted_unique_per_segment(_hash_shingles(words, columns), offsets),
        ):
            sketch[: len(values)] = values[: self.sketch_size]
        min_estimate = min(self.least_shared() / self.sketch_size, self.percent / 100)

        shingle_sets = _sorted_unique_per_segment(factorize_columns(columns), offsets)
        shingles = np.concatenate(shingle_sets)
        sizes = np.array([len(values) for values in shingle_sets])
        starts = lengths_to_offsets(sizes)[:-1]
        # Shingles unique to one text in this batch cannot be in any intersection.
        shared_counts = np.add.reduceat(np.bincount(shingles)[shingles] > 1, starts)
        last_row_by_shingle = np.full(len(shingles), -1)

        def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            def filter_by_overlap(overlap: np.ndarray) -> np.ndarray:
                return candidates[
                    100 * overlap
                    >= self.percent * (sizes[candidates] + sizes[row] - overlap)
                ]

            if not len(
                candidates := filter_by_overlap(
                    np.minimum(shared_counts[candidates], shared_counts[row])
                )
            ):
                return candidates
            candidates = candidates[
                estimate_jaccard(sketches[row], sketches[candidates]) >= min_estimate
            ]
            last_row_by_shingle[shingle_sets[row]] = row
            is_shared = (
                last_row_by_shingle[
                    shingles[concat_ranges(starts[candidates], sizes[candidates])]
                ]
                == row
            )
            return filter_by_overlap(
                np.add.reduceat(is_shared, lengths_to_offsets(sizes[candidates])[:-1])
            )

        return filter_candidates
