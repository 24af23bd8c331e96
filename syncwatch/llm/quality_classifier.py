"""Document quality classifier: a calibrated MLP over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.llm.batches import with_text_columns
from syncwatch.llm.frames import (
    broadcast_model,
    unique_column_name,
    hash_sample,
    prepare_join_side,
)
from syncwatch.llm.network import MLPClassifier, fit_mlp
from syncwatch.llm.word_vectors import FEATURES, WordVectors
from syncwatch.llm.words import Words


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the pooled vectors and labels of up to `limit` documents, sorted by id."""
    valid_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample_df, _ = prepare_join_side(
        hash_sample(valid_labels_df.select("doc_id", "label"), ["doc_id"], limit)
    )
    vectors_bc = broadcast_model(docs.sparkSession, vectors)

    def embed_batch(texts: pa.Array) -> dict:
        words = Words.of(texts)
        return {
            "pooled": [row.tobytes() for row in vectors_bc.value.pool(words)],
            "n": words.counts,
        }

    labelled_df = docs.select("doc_id", "text").join(sample_df, "doc_id")
    pooled_df = with_text_columns(
        labelled_df, embed_batch, {"pooled": "binary", "n": "bigint"}
    ).filter("n > 0")
    examples_df = pooled_df.groupBy("doc_id", "label").agg(
        F.min("pooled").alias("pooled")
    )
    table = examples_df.toArrow().sort_by("doc_id")
    features = np.frombuffer(b"".join(table["pooled"].to_pylist())).reshape(
        -1, FEATURES
    )
    return features, table["label"].to_numpy()


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a document is high quality, using only its text."""

    vectors: WordVectors
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 20_000,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit word vectors on all documents and train the MLP on the labelled ones.

        Labels that are null, conflicting or match no document with words are ignored, and
        examples are deduplicated by id. If either class has no examples, every text with words
        is scored with the smoothed positive rate, which is 0.5 for an empty training set.

        Args:
            labels: DataFrame with `doc_id` and `quality` (1 for good, 0 for bad).
            max_examples: Maximum number of training documents, sampled by id hash. Their pooled
                vectors, 544 bytes each, are collected to the driver.
        """
        vectors = WordVectors.learn(docs)
        return cls(
            vectors,
            fit_mlp(
                *_collect_training_examples(docs, labels, vectors, max_examples), seed
            ),
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the positive-class probability, computed from the full text without a shuffle.

        Every row is scored, including duplicates. Texts that are null or have no words score 0.
        """
        model_bc = broadcast_model(docs.sparkSession, self)

        def score_batch(texts: pa.Array) -> dict:
            model, words = model_bc.value, Words.of(texts)
            probabilities = model.network.probabilities(model.vectors.pool(words))
            return {output_col: np.where(words.counts > 0, probabilities, 0.0)}

        return with_text_columns(docs, score_batch, {output_col: "double"})

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving the input schema."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(F.col(score_col) >= threshold)
            .drop(score_col)
        )
