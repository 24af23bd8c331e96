"""Tests for the physical plans of queries that must scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from syncwatch.functions.skew import GroupSizes
from syncwatch.functions.throttle import throttle
from syncwatch.operators.features import compute_series_features
from syncwatch.queries.catalog import QUERIES
from tests.builders import (
    time_at,
    make_df,
    make_hourly_records,
    make_record,
    make_reports_df,
)
from tests.support import rows


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys, session_setting):
    """Return a function that gives a DataFrame's physical plan with auto-broadcast disabled."""
    session_setting("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("listing_flatten", 0),
        ("health_alerts", 0),
        ("sync_pair_diff", 0),
        ("volume_alerts", 1),
        ("sync_fact_dedup", 1),
        ("sync_features", 1),
        ("latest_features", 1),
        ("feature_standardize", 1),
        ("forest_score_history", 1),
    ],
)
def test_number_of_shuffles(spark, folder, plan_of, name, shuffles):
    plan = plan_of(QUERIES[name](spark, folder))
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert "SinglePartition" not in plan and not count_plan_nodes(
        plan, "BroadcastExchange"
    )


def test_predicate_pushdown_and_column_pruning(spark, folder, plan_of):
    totals_plan = plan_of(QUERIES["connector_totals"](spark, folder))
    assert (
        "EqualTo(sync_status,SUCCESSFUL)" in totals_plan
        and "connector_name" not in totals_plan
    )
    assert "history" not in plan_of(QUERIES["health_alerts"](spark, folder))
    assert "GreaterThanOrEqual(scored_at" in plan_of(
        QUERIES["pending_ml_alerts"](spark, folder)
    )


def test_skewed_series_is_split_across_tasks(spark, max_group_rows):
    max_group_rows(5000)
    skewed_records = [make_record(time_at(seconds=-n), n) for n in range(20_000)]
    features_df = compute_series_features(
        make_reports_df(
            spark, skewed_records + make_hourly_records(range(50), "ordinary")
        )
    )
    task_counts_df = (
        features_df.selectExpr("spark_partition_id() task").groupBy("task").count()
    )
    assert max(rows(task_counts_df, "count"))[0] < len(skewed_records) / 3


def test_throttle_splits_hot_key_across_tasks(spark, max_group_rows, session_setting):
    max_group_rows(5000)
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    session_setting("spark.sql.autoBroadcastJoinThreshold", -1)
    runs_df = spark.range(20_000).selectExpr(
        "'only' AS key", "timestamp_seconds(id) AS time", "id"
    )
    cooldown_micros = F.lit(4999 * 10**6)
    throttled_df = throttle(
        runs_df, GroupSizes.of(runs_df, ["key"]), ["key"], "time", cooldown_micros, "id"
    )
    actual = throttled_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert actual["task"].value_counts().max() < len(actual) / 3
    assert (actual["last_passed"] == actual["id"] // 5000 * 5000).all()


def test_unseen_rows_are_scored_without_extra_shuffle(spark, tmp_path, plan_of):
    records_df = make_df(spark, "sync_records", make_hourly_records(range(24 * 12)))
    records_df.write.parquet(str(tmp_path / "sync_records.parquet"))
    scored_df = QUERIES["forest_score_unseen"](spark, str(tmp_path))
    assert not count_plan_nodes(plan_of(scored_df), "Exchange")
    assert set(rows(scored_df, "has_model")) == {(True,)}
