"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from syncwatch.llm import queries
from syncwatch.llm.components import connected_components
from syncwatch.llm.linking import link_within_groups
from syncwatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from syncwatch.llm.queries_sql import NEAR_DUPLICATES_SQL
from syncwatch.llm.sketches import SimilaritySettings, estimate_jaccard
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    document,
    make_documents,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def find_connected_components(ids, edges) -> dict[int, int]:
    labels = {node: node for node in ids}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_near_duplicates(documents: list[dict], width: int) -> list[tuple]:
    shingle_sets = [(row["doc_id"], shingles(row["text"], width)) for row in documents]
    sets_with_id = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(sets_with_id, 2)
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    labels = find_connected_components(dict(sets_with_id), edges)
    return [
        (i, len(shingle_set), labels.get(i), labels.get(i) == i)
        for i, shingle_set in shingle_sets
    ]


def make_text_variant(text: str, num_changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[dict]:
    """Build near-threshold variants, a transitive chain, texts sharing a passage and exact ties."""
    base_text = generate_text(150, 1)
    long_words = generate_text(900, 2).split()
    variants = [make_text_variant(base_text, seed % 14, seed) for seed in range(70)]
    chain = [" ".join(long_words[start : start + 200]) for start in range(0, 700, 20)]
    shared_passage = [
        f"{generate_text(60, 3)} {generate_text(seed, seed)}" for seed in range(4, 40)
    ]
    ties = ["a b c d e", "A b  c\nd e f", "a b c d x", "solo", "SOLO", "É x", "é x"]
    texts = variants + chain + shared_passage + ties + [base_text] * 20
    random.Random(1).shuffle(texts)
    return (
        make_documents(texts)
        + EDGE_CASE_DOCUMENTS
        + [document(-9, generate_text(50, seed=1008))]
    )


def test_near_duplicates_query_matches_reference_sql(spark, folder):
    actual = queries.near_duplicates(spark, folder).toArrow()
    assert_same_rows(actual, run_sql(folder, NEAR_DUPLICATES_SQL))
    assert actual["kept"].to_pylist().count(False) > 50


@pytest.mark.parametrize(
    "width, block_shingles", [(5, 400_000), (2, 3000)], ids=["whole", "split"]
)
def test_components_match_brute_force(spark, width, block_shingles):
    documents = make_edge_case_documents()
    docs_df = make_corpus_df(
        spark, documents, "id", "label", "group", "n_shingles", "kept"
    )
    actual = rows(
        find_near_duplicates(docs_df, SimilaritySettings(width), block_shingles)
    )
    assert sorted(actual, key=repr) == sorted(
        brute_force_near_duplicates(documents, width), key=repr
    )


def test_keeps_one_row_per_component(spark):
    text = generate_text(300)
    copies = make_documents(
        [make_text_variant(text, 2, 1), text, text.upper().lower(), None, None]
    )
    duplicate_ids = [
        document(7, "b"),
        document(7, "a"),
        document(7, "a"),
        *[document(None, text)] * 2,
    ]
    docs_df = make_corpus_df(spark, copies + duplicate_ids, "kept", "count")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df.selectExpr("doc_id", "n_chars = 1 AND text = 'a'")) == [
        (None, False),
        (None, False),
        (0, False),
        (3, None),
        (4, None),
        (7, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus_df(spark, [])).count() == 0


def test_pairs_at_threshold_pass_both_sketch_filters():
    settings = SimilaritySettings(shingle_words=1)
    estimates = []
    for trial in range(300):
        words = [f"w{trial}x{n}" for n in range(1000)]
        sketches = settings.sketch(
            pa.array([" ".join(words[:900]), " ".join(words[100:])])
        )
        sketch_a, sketch_b = np.array(sketches["sketch"].to_pylist())
        assert len(np.intersect1d(sketch_a, sketch_b)) >= sketches["min_overlap"].max()
        estimates += estimate_jaccard(sketch_a, sketch_b[None]).tolist()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert min(estimates) >= settings.least_shared() / settings.sketch_size


def test_large_group_is_linked_in_bounded_batches_without_emitting_all_pairs(spark):
    def make_matcher(batch):
        assert len(batch) < 700
        kinds = batch["kind"].to_numpy()
        return lambda row, candidates: candidates[kinds[candidates] == kinds[row]]

    kind_expr = "if(id % 100 = 50, 1 + id % 1000, 0) AS kind"
    members_df = spark.range(3000).selectExpr(
        "0L AS group", "id", "1L AS weight", kind_expr
    )
    edges_df = link_within_groups(
        members_df, make_matcher, block_weight=200
    ).checkpoint()
    assert edges_df.count() < 2 * 3000
    labels = [(n, n % 1000 if n % 100 == 50 else 0) for n in range(3000)]
    assert rows(connected_components(edges_df)) == [
        (n, label) for n, label in labels if n != label
    ]
