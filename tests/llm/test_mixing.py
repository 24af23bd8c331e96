"""Tests for per-source targets, shard quotas and data mixing."""

import re
from collections import Counter

import numpy as np
import pytest

from syncwatch.llm import queries
from syncwatch.llm.mixing import Mix, MixSettings
from syncwatch.llm.quotas import (
    permute_indices,
    compute_shard_quotas,
    allocate_with_caps,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    document,
    generate_text,
    records,
    read_sample_documents,
    split_words,
)
from tests.support import rows


def test_allocation_redistributes_excess_over_cap():
    assert list(allocate_with_caps(120, [3, 1, 2, 0], [10, 500, 70, 9])) == [
        10,
        40,
        70,
        0,
    ]
    assert list(allocate_with_caps(120, [1, 1], [10, 0])) == [10, 0]


def test_shard_quotas_assign_each_block_once_and_evenly():
    quotas = np.array([700, 0, 1, 64, 236])
    assigned_blocks = []
    for shard in range(7):
        offsets, counts = compute_shard_quotas(quotas, 7, shard, seed=1)
        assert counts.sum() == 143
        sources = np.repeat(np.arange(5), counts)
        ranks = np.concatenate(
            [np.arange(start, start + n) for start, n in zip(offsets, counts)]
        )
        assigned_blocks += zip(
            sources, permute_indices(ranks, quotas[sources], sources)
        )
    all_blocks = [
        (source, block) for source, n in enumerate(quotas) for block in range(n)
    ]
    assert (
        sorted(assigned_blocks) == all_blocks
        and assigned_blocks[:50] != all_blocks[:50]
    )


def test_shard_quotas_follow_hypergeometric_distribution():
    counts = [
        compute_shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(60, rel=0.01)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_source_mix_is_within_half_a_document_of_each_target(spark, folder):
    usage = queries.source_mix(spark, folder).toPandas()
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_sample_documents(folder)
    }
    assert (
        len(usage) == len(sizes) and dict(zip(usage["doc_id"], usage["size"])) == sizes
    )
    assert set(usage["taken"] / usage["size"]) == {0, 1, 2}

    by_source = usage.groupby("source")
    targets = by_source["target"].first()
    caps = 2 * by_source["size"].sum()
    assert targets.sum() == pytest.approx(1.5 * sum(sizes.values()))
    weights = np.resize([3, 1, 2], len(targets))
    np.testing.assert_allclose(
        targets, np.minimum(caps, (targets / weights).max() * weights)
    )
    assert (
        (by_source["taken"].sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()


def test_shards_are_shuffled_and_independent_of_partitioning(spark, session_setting):
    documents = [
        document(n, generate_text(10, n), "hot" if n % 4 else "rare")
        for n in range(2000)
    ]
    settings = MixSettings(max_epochs=2, block_words=20, shard_words=5000)

    def run_mix(docs_df):
        mixed_df = Mix.plan(docs_df, {"hot": 1, "rare": 1}, settings).apply(docs_df)
        return rows(
            mixed_df, "shard", "position", "document.source", "document.doc_id", "epoch"
        )

    actual = run_mix(make_corpus_df(spark, documents))
    assert [row[:2] for row in actual] == [
        (shard, n) for shard in range(4) for n in range(500)
    ]
    assert len({row[3:] for row in actual}) == 2000
    for start in range(0, 2000, 250):
        assert 90 < sum(row[2] == "rare" for row in actual[start : start + 250]) < 160

    session_setting("spark.sql.shuffle.partitions", 13)
    assert run_mix(make_corpus_df(spark, documents[::-1]).coalesce(1)) == actual


def test_block_join_is_not_broadcast(spark, capsys):
    Mix.plan(make_corpus_df(spark, [document(1, "one")]), {"web": 1}).draws.explain()
    assert re.search(r"SortMergeJoin \[source_no#\w+, block#", capsys.readouterr().out)


@pytest.mark.parametrize("documents", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_rows_are_sampled_individually(spark, documents):
    documents = documents and [
        *documents,
        document(1, "no source", None),
        document(2, "a", "Z"),
    ]
    docs_df = make_corpus_df(spark, documents, "size", "key", "shard")
    seen_sources = []

    def get_weights(names):
        seen_sources.extend(names)
        return [1] * len(names)

    mix = Mix.plan(docs_df, get_weights, MixSettings(budget=2, max_epochs=2))
    assert seen_sources == (documents and ["Z", "books", "web", None])
    usage = records(mix.usage())
    assert len(usage) == len(documents) and all(
        row["taken"] == 2 * row["size"] for row in usage
    )
    sampled = Counter(
        rows(mix.apply(docs_df), "document.doc_id", "document.text", "document.shard")
    )
    non_empty = [
        (row["doc_id"], row["text"], "junk")
        for row in documents
        if split_words(row["text"])
    ]
    assert sampled == Counter(2 * non_empty)
