"""Tests for word vectors, the MLP and the quality classifier built on them."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from syncwatch.llm import queries, word_vectors
from syncwatch.llm.network import fit_temperature, fit_mlp, sigmoid
from syncwatch.llm.quality_classifier import QualityClassifier
from syncwatch.llm.word_vectors import WordVectors
from syncwatch.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    make_documents,
    generate_text,
    records,
    split_words,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def to_noisy_uppercase(text: str) -> str:
    return " ".join(f"{word.upper()}!!" for word in text.split())


def test_classifies_held_out_documents_accurately(spark, folder):
    scores = queries.quality_scores(spark, folder).toPandas()
    assert len(scores) == 1000 and scores["score"].between(0, 1).all()
    expected = scores["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    assert (scores["held_out"] == expected).all()
    held_out = scores.query("held_out").merge(
        pq.read_table(f"{folder}/labels.parquet").to_pandas()
    )
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() > 0.95
    assert ((held_out["score"] - held_out["quality"]) ** 2).mean() < 0.01


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, data_root, tmp_path):
    original_dir = data_root / "sf0.001"
    docs = pq.read_table(original_dir / "documents.parquet").to_pandas()
    labels = pq.read_table(original_dir / "labels.parquet").to_pandas()
    is_held_out = labels["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.loc[is_held_out, "quality"] = 0
    labels.to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang="xx", source=None)[::-1].to_parquet(tmp_path / "documents.parquet")
    before_df, after_df = (
        queries.quality_scores(spark, str(path)) for path in (original_dir, tmp_path)
    )
    assert rows(before_df) == rows(after_df)


def test_words_with_same_context_get_same_vector(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "a cat eats",
        "a dog eats",
        "very blue indeed",
    ]
    vectors = WordVectors.learn(make_corpus_df(spark, make_documents(texts)))
    pooled = vectors.pool(Words.of(pa.array(["cat", "dog", "blue", "unseen"])))
    cat, dog, blue, unseen = pooled[:, : word_vectors.DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and cat @ blue < 0.6 and not unseen.any()


def test_pooling_is_independent_of_chunk_size(monkeypatch):
    shape = word_vectors.ROWS, word_vectors.DIMENSIONS
    vectors = WordVectors(np.random.default_rng(1).random(shape, np.float32))
    words = Words.of(pa.array([generate_text(100), None, "one"]))
    expected = vectors.pool(words)
    monkeypatch.setattr(word_vectors, "POOLED_WORDS", 7)
    np.testing.assert_allclose(vectors.pool(words), expected, rtol=1e-5)


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    model = fit_mlp(points[:2000], labels[:2000])
    assert ((model.probabilities(points[2000:]) >= 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scores_edge_case_rows_and_preserves_columns(spark):
    texts = [
        (
            generate_text(60, seed)
            if seed % 2
            else to_noisy_uppercase(generate_text(60, seed))
        )
        for seed in range(60)
    ]
    docs_df = make_corpus_df(
        spark, make_documents(texts) + EDGE_CASE_DOCUMENTS, "score", "quality", "label"
    )
    edge_case_labels = [
        (0, 0),
        (1, 0),
        (None, 1),
        (-1, 1),
        (-4, None),
        (-7, 1),
        (999, 0),
    ]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(40)] + edge_case_labels, LABELS_SCHEMA
    )
    classifier = QualityClassifier.fit(docs_df, labels_df, max_examples=30)

    scored = records(classifier.score(docs_df))
    assert len(scored) == len(texts) + len(EDGE_CASE_DOCUMENTS)
    assert all((row["score"] == 0) == (not split_words(row["text"])) for row in scored)
    filtered_df = classifier.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    actual = rows(filtered_df.where("doc_id >= 0 OR doc_id = -6"), "doc_id", "score")
    assert actual == [(doc_id, "junk") for doc_id in (-6, *range(1, 60, 2))]


@pytest.mark.parametrize("texts, expected", [([], []), (["Some words."], [(0.5,)])])
def test_scores_are_neutral_without_labels(spark, texts, expected):
    docs_df = make_corpus_df(spark, make_documents(texts))
    classifier = QualityClassifier.fit(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert rows(classifier.score(docs_df), "score") == expected
