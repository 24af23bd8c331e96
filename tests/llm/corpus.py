"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from syncwatch.llm.tokenizing import get_tokenizer_path

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = "ba ko mi ré su ta lo ne vi dö ga pu".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate `num_words` random words, with nine per sentence and three sentences per line."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        word = rng.choice(VOCABULARY)
        separator = ".\n" if i % 27 == 26 else ". " if i % 9 == 8 else " "
        words.append((word if i % 9 else word.title()) + separator)
    return "".join(words).rstrip(". \n") + "."


def document(doc_id: int | None, text: str | None, source="web", lang="en") -> dict:
    length = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": length,
    }


def make_documents(texts, start_id: int = 0) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


EDGE_CASE_DOCUMENTS = [
    document(-1, None, None, None),
    document(-2, ""),
    document(-3, " \t\r\n\x0b\x0c"),
    document(-4, "one"),
    document(
        -5, "nul\x00 wide\u00a0space\u2003😀 \x1cİSTANBUL <|endoftext|>\r\n\r\nEnd."
    ),
    document(-6, generate_text(200_000, seed=1006), "books"),
    document(-7, generate_text(40, seed=1007)),
    document(-7, generate_text(40, seed=1007)),
    document(-7, generate_text(50, seed=1008)),
    document(None, generate_text(30, seed=1009)),
]


def make_corpus_df(
    spark: SparkSession, documents: list[dict], *conflicting_cols: str
) -> DataFrame:
    """Build a three-partition DataFrame of documents, with dummy columns to test name collisions."""
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist(documents, SCHEMA)
    ).repartition(3)
    return docs_df.withColumns({name: F.lit("junk") for name in conflicting_cols})


def read_sample_documents(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the documents and embeddings tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_with_end_token(
    tokenizer_name: str, text: str | None, end_token_id: int
) -> list[int]:
    """Encode the whole text in a single tokenizer call and append the end token ID."""
    return [
        *_tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids,
        end_token_id,
    ]


def token_ids_to_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
