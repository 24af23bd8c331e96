"""Tests for k-d tree sharding."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from syncwatch.llm import queries
from syncwatch.llm.sharding import ShardTree, stored_size
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    document,
    read_sample_documents,
)
from tests.support import rows


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_sample_is_balanced_across_forty_shards(spark, folder):
    assignments = queries.metadata_shards(spark, folder).toPandas()
    sizes = {
        row["doc_id"]: len(row["text"].encode()) + 16
        for row in read_sample_documents(folder)
    }
    assert (
        len(assignments) == len(sizes)
        and dict(zip(assignments["doc_id"], assignments["size"])) == sizes
    )
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(40))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= max(sizes.values())
    assert_contiguous_slots(assignments)


def test_splits_skewed_key_and_writes_rows_in_slot_order(spark, tmp_path):
    rng = random.Random(1)
    documents = [
        document(n, "x" * (84 if n % 2 else rng.randrange(169))) for n in range(3000)
    ]
    docs_df = make_corpus_df(spark, documents, "node", "point", "shard")
    tree = ShardTree.fit(docs_df, ["source", "n_chars"], target_bytes=65_000)
    assignments = tree.place(docs_df).withColumn("size", stored_size()).toPandas()
    assert_contiguous_slots(assignments)
    assert set(assignments["node"]) == set(assignments["point"]) == {"junk"}

    shards = assignments.groupby("shard")
    assert list(shards["size"].sum()) == pytest.approx(
        [assignments["size"].sum() / 5] * 5, rel=0.01
    )
    # Of the sharding columns only n_chars varies, so the shards cover consecutive ranges of it.
    assert (
        shards["n_chars"].max().values[:-1] <= shards["n_chars"].min().values[1:]
    ).all()

    tree.write(docs_df, str(tmp_path / "shards"))
    for shard, shard_rows in shards:
        (file,) = tmp_path.glob(f"shards/shard={shard}/*.parquet")
        assert pq.read_table(file)["doc_id"].to_pylist() == [
            *shard_rows.sort_values("slot")["doc_id"]
        ]


def test_splits_each_node_on_widest_axis(spark):
    day = F.date_add(F.lit(date(2025, 1, 1)), (F.col("id") / 20).cast("int"))
    grid_df = spark.range(400).select(
        "id", (F.col("id") % 20).alias("x"), day.alias("day")
    )
    tree = ShardTree.fit(
        grid_df, ["x", "day"], shards=4, size=F.lit(1), identity=["id"]
    )
    shard_stats_df = (
        tree.assign(grid_df)
        .groupBy("shard")
        .agg(F.min("x"), F.min(F.day("day")), F.count("*"))
    )
    assert rows(shard_stats_df) == [
        (0, 0, 1, 100),
        (1, 0, 11, 100),
        (2, 10, 1, 100),
        (3, 10, 11, 100),
    ]


@pytest.mark.parametrize("documents", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_assigns_one_slot_per_edge_case_row(spark, documents):
    docs_df = make_corpus_df(spark, documents, "slot").withColumn(
        "ratio", F.lit(float("nan"))
    )
    assignments = (
        ShardTree.fit(docs_df, ["ratio", "lang", "n_chars"], shards=3)
        .place(docs_df)
        .toPandas()
    )
    assert (
        len(assignments) == len(documents) and assignments["shard"].between(0, 2).all()
    )
    assert_contiguous_slots(assignments)
