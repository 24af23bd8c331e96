"""Tests for sequence packing with the minimum bin slack heuristic."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from syncwatch.llm import queries
from syncwatch.llm.packing import assemble_sequences, pack_minimum_slack, pack_documents
from syncwatch.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    token_ids_to_bytes,
    records,
    read_sample_documents,
    encode_with_end_token,
)
from tests.support import rows

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "ids_crc32")


def expected_pieces(documents: list[dict], capacity: int) -> Counter:
    pieces = Counter()
    for row in documents:
        ids = encode_with_end_token(TOKENIZER_FILE, row["text"], 1)
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            pieces[
                row["doc_id"],
                start,
                len(chunk),
                len(ids),
                zlib.crc32(token_ids_to_bytes(chunk)),
            ] += 1
    return pieces


def get_sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return [sum(length for _, length in spans) for spans in sequences.values()]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_has_minimum_slack_for_remaining_pieces(sizes):
    remaining = dict(enumerate(sizes))
    for bin_indices in pack_minimum_slack(sizes, 20):
        longest, *others = sorted(remaining.values(), reverse=True)
        totals = (
            longest + sum(subset)
            for n in range(len(remaining))
            for subset in combinations(others, n)
        )
        assert sizes[bin_indices[0]] == longest
        assert sum(sizes[index] for index in bin_indices) == max(
            total for total in totals if total <= 20
        )
        for index in bin_indices:
            del remaining[index]
    assert not remaining


def test_packs_all_sample_tokens_with_little_padding(spark, folder):
    pieces = records(queries.packed_pieces(spark, folder))
    actual = Counter(tuple(piece[name] for name in PIECE_COLUMNS) for piece in pieces)
    assert actual == expected_pieces(read_sample_documents(folder), 2048)
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)


def test_many_shuffle_partitions_add_no_padding(spark, folder, session_setting):
    session_setting("spark.sql.shuffle.partitions", 200)
    lengths = get_sequence_lengths(records(queries.packed_pieces(spark, folder)))
    assert sum(lengths) > 0.995 * 2048 * len(lengths)


def test_edge_case_packing_is_independent_of_batch_size(spark, session_setting):
    encoder = TextEncoder(get_tokenizer_path(TOKENIZER_FILE), end_id=1)
    docs_df = make_corpus_df(
        spark, EDGE_CASE_DOCUMENTS, "start", "length", "ids", "offset"
    )

    def pack(df):
        packed_df = pack_documents(df, encoder, 100, pool_tokens=5000)
        return packed_df.selectExpr("*", "crc32(ids) AS ids_crc32").drop("ids")

    pieces = records(pack(docs_df))
    actual = Counter(tuple(piece[name] for name in PIECE_COLUMNS) for piece in pieces)
    assert (
        actual == expected_pieces(EDGE_CASE_DOCUMENTS, 100)
        and max(get_sequence_lengths(pieces)) == 100
    )

    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert rows(
        pack(docs_df.coalesce(1)), "sequence_id", "offset", "ids_crc32"
    ) == sorted(
        (piece["sequence_id"], piece["offset"], piece["ids_crc32"]) for piece in pieces
    )
    assert pack(make_corpus_df(spark, [])).count() == 0


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [(0, 2, 7, [3]), (0, 0, 8, [1, 2]), (1, 0, 9, [4, 5, 6, 7])]
    pieces_df = spark.createDataFrame(
        [(*fields, len(ids), token_ids_to_bytes(ids)) for *fields, ids in pieces],
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary",
    )
    assert rows(assemble_sequences(pieces_df, capacity=8, pad_id=300)) == [
        (0, 3, [8, 7], [0, 2], token_ids_to_bytes([1, 2, 3] + [300] * 5)),
        (1, 4, [9], [0], token_ids_to_bytes([4, 5, 6, 7])),
    ]
