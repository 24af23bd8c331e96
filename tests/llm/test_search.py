"""Tests for top-k search, checked against brute-force scoring."""

import numpy as np
import pytest

from syncwatch.llm import queries
from syncwatch.llm.maxscore import ShardIndex
from syncwatch.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from syncwatch.llm.search import quantize, top_inner_products
from tests.llm.corpus import run_sql
from tests.support import assert_same_rows, rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"

# Cases: dense and signed, sparse, many ties, and large enough that summed bounds overflow 64 bits.
VALUE_RANGES = [(-99, 99, 1), (0, 50, 0.1), (-1, 2, 0.3), (-(8 * 10**8), 8 * 10**8, 1)]


def brute_force_top_k(
    vectors: dict[int, list[int]], query_id: int, k: int
) -> list[tuple]:
    scores = {
        vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]


def test_nearest_embeddings_query_matches_reference_sql(spark, folder):
    assert_same_rows(
        queries.nearest_embeddings(spark, folder),
        run_sql(folder, NEAREST_EMBEDDINGS_SQL),
    )


@pytest.mark.parametrize("low, high, density", VALUE_RANGES)
@pytest.mark.parametrize("count", [1, 4, 300])
def test_pruned_search_matches_brute_force(low, high, density, count):
    rng = np.random.default_rng(1)
    matrix = rng.integers(low, high, (count, 24)) * (rng.random((count, 24)) < density)
    ids = rng.permutation(count)
    index = ShardIndex(ids, matrix)
    vectors = dict(zip(ids.tolist(), matrix.tolist()))
    for query_id, query in zip(ids[:40], matrix):
        assert list(zip(*index.search(query, 5, query_id))) == brute_force_top_k(
            vectors, query_id, 5
        )


def test_skips_postings_of_non_essential_terms():
    matrix = np.ones((100, 3), np.int64)
    matrix[:, 0] = np.arange(100) * 10
    index = ShardIndex(np.arange(100), matrix)
    index.postings[1:] = [None, None]
    assert list(zip(*index.search(np.array([1, 1, 1]), 2))) == [(99, 992), (98, 982)]


def test_results_merged_across_shards_and_blocks_match_brute_force(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-3, 4, (90, 4)).tolist())
    )
    vectors |= dict.fromkeys(range(100, 130), [3, 3, 3, 3]) | {
        -1: [],
        -2: [5],
        -3: [0, 0, 0, 0],
    }
    edge_cases = [
        (None, [9] * 4),
        (200, None),
        (201, [9, None]),
        (202, [2**40]),
        (-2, [4]),
        (-2, [5]),
    ]
    vectors_df = spark.createDataFrame([*vectors.items(), *edge_cases], VECTORS_SCHEMA)
    vectors_df = vectors_df.selectExpr("*", "'junk' AS score", "'junk' AS cell")
    assert rows(
        top_inner_products(vectors_df, vectors_df, 3, block_components=160)
    ) == [
        (query_id, rank, *hit)
        for query_id in sorted(vectors)
        for rank, hit in enumerate(brute_force_top_k(vectors, query_id, 3), 1)
    ]


def test_empty_candidates_or_queries_return_no_rows(spark):
    single_df = spark.createDataFrame([(1, [2])], VECTORS_SCHEMA)
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert (
        rows(top_inner_products(empty_df, single_df, 5))
        == rows(top_inner_products(single_df, empty_df, 5))
        == []
    )
    assert rows(top_inner_products(single_df, single_df, 5, skip_own_id=False)) == [
        (1, 1, 1, 4)
    ]


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    values = [0.5, -0.001, None, float("nan"), float("-inf"), 1e30]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert df.select(quantize("embedding")).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
