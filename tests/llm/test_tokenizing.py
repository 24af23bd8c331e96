"""Tests that encoding with cached pieces yields the same token IDs as encoding the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from syncwatch.llm import tokenizing
from syncwatch.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.corpus import generate_text, encode_with_end_token

FRAGMENTS = [
    *" \n\t\r.,'sa9Σé\u0301\u0085\u00a0\u2003\u2028\u3000\x1c😀",
    "  ",
    "<|endoftext|>",
]
TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


def encode_texts(encoder: TextEncoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    return request.param, TextEncoder(get_tokenizer_path(request.param), end_id=7)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, max_size=5))
def test_encoder_matches_reference_tokenizer(vocabulary, texts):
    tokenizer_file, encoder = vocabulary
    assert encode_texts(encoder, texts) == [
        encode_with_end_token(tokenizer_file, text, 7) for text in texts
    ]


def test_cache_eviction_does_not_change_ids(vocabulary, monkeypatch):
    tokenizer_file, encoder = vocabulary
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_PIECES", 700)
    for seed in range(8):
        assert encode_texts(encoder, [generate_text(400, seed)]) == [
            encode_with_end_token(tokenizer_file, generate_text(400, seed), 7)
        ]


def test_prefix_space_tokenizer_encodes_full_text(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    tokenizer.encode_special_tokens = True
    text = f"{generate_text(60)}<|endoftext|>"
    encoder = TextEncoder(path, end_id=7, special_tokens_as_text=True)
    assert encode_texts(encoder, [text]) == [[*tokenizer.encode(text).ids, 7]]
