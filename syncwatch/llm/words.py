"""Words and word n-grams for a batch of texts, stored as flat NumPy arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from syncwatch.llm.batches import lengths_to_offsets, concat_ranges


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    hashes = map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False))
    return np.fromiter(hashes, np.uint64, len(strings))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def factorize_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Assign a dense zero-based code to each distinct row. Columns must be non-negative."""

    def factorize(values: np.ndarray) -> np.ndarray:
        return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)

    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * base >= 1 << 63:
            codes = factorize(codes)
        codes = codes * base + column
    return factorize(codes)


@dataclass(frozen=True)
class Words:
    """A batch of texts split on ASCII whitespace and dictionary-encoded. Null texts have no words.

    Attributes:
        vocabulary: The distinct words, possibly including an unused empty string.
        ids: The vocabulary index of each word, concatenated across texts.
        owners: The index of the text that each word belongs to.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
        encoded = parts.flatten().dictionary_encode()
        text_indices = pc.list_parent_indices(parts).to_numpy()[is_word]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            text_indices,
            counts,
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values within each text."""
        return np.diff(lengths_to_offsets(values)[lengths_to_offsets(self.counts)])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of `width` words within a single text."""
        return concat_ranges(
            lengths_to_offsets(self.counts)[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def shingles(self, width: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the word ids of all shingles, one array per position, and per-text offsets.

        A non-empty text with fewer than `width` words has one shingle, padded with the id
        `len(vocabulary)`.
        """
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = concat_ranges(lengths_to_offsets(self.counts)[:-1], shingle_counts)
        text_lengths = np.repeat(self.counts, shingle_counts)
        pad_id = len(self.vocabulary)
        columns = [
            np.where(
                shift < text_lengths, self.ids.take(starts + shift, mode="clip"), pad_id
            )
            for shift in range(width)
        ]
        return columns, lengths_to_offsets(shingle_counts)
