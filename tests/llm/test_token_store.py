"""Tests for writing token IDs to a token store and reading them back."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard

from syncwatch.llm import queries
from syncwatch.llm.token_store import TokenStore
from syncwatch.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    token_ids_to_bytes,
    make_documents,
    generate_text,
    read_sample_documents,
    encode_with_end_token,
)
from tests.support import get_single_row, rows

TOKENIZER_FILE = "byte_bpe_50k.json"
SHORT_DOCUMENTS = make_documents(generate_text(30, seed) for seed in range(600))


def write(spark, documents, path, end_id=2) -> TokenStore:
    encoder = TextEncoder(get_tokenizer_path(TOKENIZER_FILE), end_id)
    docs_df = make_corpus_df(spark, documents, "start", "ids", "part")
    return TokenStore.write(docs_df, str(path), encoder, training_documents=300)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return write(
        spark,
        SHORT_DOCUMENTS + EDGE_CASE_DOCUMENTS,
        tmp_path_factory.mktemp("stores") / "a store",
    )


def test_sample_round_trips_in_doc_id_order(spark, folder):
    documents = sorted(
        (row["doc_id"], row["text"]) for row in read_sample_documents(folder)
    )
    ids = {
        doc_id: encode_with_end_token(TOKENIZER_FILE, text, 2)
        for doc_id, text in documents
    }
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (n, start, len(ids[n]), zlib.crc32(token_ids_to_bytes(ids[n])))
        for n, start in zip(ids, starts)
    ]
    assert rows(queries.stored_tokens(spark, folder)) == expected


def test_edge_case_rows_round_trip_despite_orphaned_file(spark, store):
    Path(store.path, "tokens", "000000-lost.bin").write_bytes(b"half a file")
    reopened = TokenStore.open(store.path)
    actual = rows(
        reopened.read(reopened.index(spark)), "start", "n_tokens", "doc_id", "ids"
    )
    starts, lengths, doc_ids, _ = zip(*actual)
    assert list(starts) == [0, *accumulate(lengths)][:-1]
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None]
    expected = [
        (
            row["doc_id"],
            token_ids_to_bytes(encode_with_end_token(TOKENIZER_FILE, row["text"], 2)),
        )
        for row in SHORT_DOCUMENTS + EDGE_CASE_DOCUMENTS
    ]
    assert sorted((row[2:] for row in actual), key=repr) == sorted(expected, key=repr)


def test_reads_individual_documents_by_offset(spark, store):
    actual = rows(
        store.read(store.index(spark).filter("doc_id IN (5, 6, 9, 400)")),
        "doc_id",
        "ids",
    )
    ids = {
        n: encode_with_end_token(TOKENIZER_FILE, SHORT_DOCUMENTS[n]["text"], 2)
        for n in (5, 6, 9, 400)
    }
    assert actual == [(n, token_ids_to_bytes(ids[n])) for n in ids]


def test_dictionary_improves_compression_of_short_documents(spark, store):
    stored_bytes = (
        store.index(spark).filter("doc_id >= 0").groupBy().sum("n_bytes").first()[0]
    )
    arrays = (
        np.array(encode_with_end_token(TOKENIZER_FILE, row["text"], 2), "<u2")
        for row in SHORT_DOCUMENTS
    )
    assert stored_bytes < 0.8 * sum(
        len(zstandard.compress(array.tobytes())) for array in arrays
    )


def test_supports_large_ids_and_rejects_overwrite_or_dictionary_mismatch(
    spark, tmp_path
):
    store = write(spark, make_documents([None]), tmp_path, end_id=70_000)
    assert get_single_row(store.read(store.index(spark)))["ids"] == token_ids_to_bytes(
        [70_000]
    )
    with pytest.raises(FileExistsError):
        write(spark, [], tmp_path)
    (tmp_path / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="does not match"):
        TokenStore.open(store.path)


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write(spark, [], tmp_path)
    assert store.read(store.index(spark)).count() == 0
