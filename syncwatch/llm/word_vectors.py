"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed, sparse, random *index vector* derived from its hash. Its *context vector*
is the sum of its neighbours' index vectors over all occurrences in the corpus. Words used in
similar contexts get similar vectors, and training is a single pass of additions.

Each word is looked up by both spelling and word shape (`Word,` has the shape `Aa,`), so rare words
still get a meaningful vector. Both tables use feature hashing into a fixed number of rows, which
bounds their size regardless of the vocabulary.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from syncwatch.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    split_batches_by_bytes,
    to_utf8_buffer,
)
from syncwatch.llm.frames import default_num_partitions
from syncwatch.llm.words import Words, hash_strings

SPELLING_ROWS = 1 << 16
SHAPE_ROWS = 1 << 12
ROWS = SPELLING_ROWS + SHAPE_ROWS
DIMENSIONS = 32
BLOCKS = 256
POOLED_WORDS = 4096
FEATURES = 2 * DIMENSIONS + 4

# Each run of a character class collapses to one shape symbol. Non-ASCII bytes count as lowercase.
SHAPE_SIGNS = {
    b"a": ascii_lowercase.encode() + bytes(range(128, 256)),
    b"A": ascii_uppercase.encode(),
    b"0": digits.encode(),
}


def _word_shapes(vocabulary: pa.Array) -> pa.Array:
    data, offsets = to_utf8_buffer(vocabulary)
    table = bytes.maketrans(
        b"".join(SHAPE_SIGNS.values()),
        b"".join(symbol * len(chars) for symbol, chars in SHAPE_SIGNS.items()),
    )
    symbols = np.frombuffer(data.tobytes().translate(table), np.uint8)
    is_collapsible = np.logical_or.reduce(
        [symbols == ord(symbol) for symbol in SHAPE_SIGNS]
    )
    keep_mask = np.ones(len(symbols) + 1, bool)
    keep_mask[1:-1] = (symbols[1:] != symbols[:-1]) | ~is_collapsible[1:]
    keep_mask[offsets] = True
    positions = np.flatnonzero(keep_mask)
    return to_binary_array(symbols[positions[:-1]], np.searchsorted(positions, offsets))


def _hash_vocabulary(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hash and table row of each vocabulary entry, first by spelling, then by shape."""
    shapes = _word_shapes(words.vocabulary).dictionary_encode()
    spelling_hashes = hash_strings(words.vocabulary)
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]
    return [
        (spelling_hashes, (spelling_hashes % SPELLING_ROWS).astype(np.int64)),
        (shape_hashes, (shape_hashes % SHAPE_ROWS).astype(np.int64) + SPELLING_ROWS),
    ]


def _accumulate_context_vectors(sums: np.ndarray, words: Words) -> None:
    """Add the index vectors of the previous and next word to each word's row, in place.

    An index vector has one +1 and one -1. Left and right contexts derive those positions from
    different bits of the neighbour's hash, which makes the result sensitive to word order.
    """
    starts = words.window_starts(2)
    left = words.ids[starts]
    right = words.ids[starts + 1]
    for hashes, rows in _hash_vocabulary(words):
        for word, neighbour, shift in ((left, right, 32), (right, left, 48)):
            row_offsets = rows[word] * DIMENSIONS
            plus_dim = (hashes >> shift) % DIMENSIONS
            minus_dim = (
                plus_dim + 1 + (hashes >> shift + 8) % (DIMENSIONS - 1)
            ) % DIMENSIONS
            np.add.at(sums, row_offsets + plus_dim.astype(np.uint8)[neighbour], 1)
            np.add.at(sums, row_offsets + minus_dim.astype(np.uint8)[neighbour], -1)


def _compute_partial_sums(batches: Batches) -> Batches:
    sums = np.zeros(ROWS * DIMENSIONS, np.int64)
    for batch in split_batches_by_bytes(batches):
        _accumulate_context_vectors(sums, Words.of(batch["text"]))
    for block_id, block in enumerate(sums.reshape(BLOCKS, -1)):
        if block.any():
            yield pa.record_batch({"block": [block_id], "sums": [block.tobytes()]})


def _merge_partial_sums(batches: Batches) -> Batches:
    totals = {}
    for batch in batches:
        for block_id, sums in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block_id] = totals.get(block_id, 0) + np.frombuffer(
                sums.as_buffer(), np.int64
            )
    for block_id, block in totals.items():
        yield pa.record_batch({"block": [block_id], "sums": [block.tobytes()]})


@dataclass(frozen=True)
class WordVectors:
    """L2-normalized context vectors, with zeros for unused rows. The table is always 8.9 MB."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> "WordVectors":
        """Train unsupervised word vectors by summing the contexts of every word in the corpus.

        Each task pre-aggregates into its own table and the tables are merged by block, so frequent
        words cause no skew. Integer sums make the result independent of order and partitioning.
        """
        schema = "block bigint, sums binary"
        texts = docs.select("text").coalesce(default_num_partitions(docs.sparkSession))
        partial_sums = map_batches(texts, _compute_partial_sums, schema).repartition(
            "block"
        )
        blocks = np.zeros((BLOCKS, ROWS * DIMENSIONS // BLOCKS), np.float32)
        for block_id, sums in map_batches(
            partial_sums, _merge_partial_sums, schema
        ).collect():
            blocks[block_id] = np.frombuffer(sums, np.int64)
        table = blocks.reshape(ROWS, DIMENSIONS)
        return cls(table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1))

    def pool(self, words: Words) -> np.ndarray:
        """Pool each text's word vectors into one feature vector of length `FEATURES`.

        For both spellings and shapes, the features are the mean vector and the mean similarity of
        words one and two positions apart. The mean vector alone would not capture repetition.
        """
        rows = np.stack([rows for _, rows in _hash_vocabulary(words)], axis=1)[
            words.ids
        ]
        offsets = lengths_to_offsets(words.counts)
        pooled = np.zeros((len(words.counts), FEATURES), np.float32)
        for sums, text_start, text_end in zip(pooled, offsets, offsets[1:]):
            for start in range(text_start, text_end, POOLED_WORDS):
                vectors = self.table.take(
                    rows[start : min(start + POOLED_WORDS + 2, text_end)], axis=0
                )
                features = [vectors[:POOLED_WORDS].sum(axis=0).ravel()]
                for lag in (1, 2):
                    shifted = vectors[lag : POOLED_WORDS + lag]
                    features.append(
                        np.einsum("wkd,wkd->k", vectors[: len(shifted)], shifted)
                    )
                sums += np.concatenate(features)
        return pooled / np.maximum(words.counts, 1)[:, None]
