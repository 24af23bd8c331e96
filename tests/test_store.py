"""Tests for stored tables and scratch directories."""

import shutil
from dataclasses import replace
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from syncwatch.functions.times import utc_date
from syncwatch.scratch import create_scratch_dir, get_shared_dir
from syncwatch.sources.store import KeyedTable, RunLog
from syncwatch.sources.warehouse import Warehouse
from tests.builders import time_at, make_df
from tests.support import rows

SCHEMA = {"time": "timestamp", "value": "string"}


def make_daily_df(spark, values_by_day: dict[int, str | None]):
    return make_df(
        spark,
        SCHEMA,
        [{"time": time_at(days=d), "value": v} for d, v in values_by_day.items()],
    )


def content(table, **time_range) -> dict[int, str | None]:
    stored_rows = rows(table.read(**time_range))
    assert len(stored_rows) == len(dict(stored_rows))
    return {(time - time_at()).days: value for time, value in stored_rows}


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "a table"), SCHEMA, utc_date("time"), key=["time"]
    )


def test_last_upsert_wins_and_reads_are_snapshot_isolated(spark, table):
    assert content(table) == {}
    table.fill(make_daily_df(spark, {0: "a", 1: "a", 2: "a"}))
    before_df = table.read()
    table.upsert(make_daily_df(spark, {1: "b", 2: "b"}))
    table.upsert(make_daily_df(spark, {2: None, 3: "c"}))
    table.fill(make_daily_df(spark, {9: "too late"}))
    assert content(table) == {0: "a", 1: "b", 2: None, 3: "c"}
    assert rows(before_df, "value") == [("a",)] * 3


def test_compaction_rewrites_only_changed_partitions_and_supersedes_old_folders(
    spark, table
):
    table = replace(table, max_patches=1)
    table.fill(make_daily_df(spark, {0: "a", 1: "a"}))
    for changes in ({1: "b"}, {1: "c", 2: "c"}, {2: "d"}):
        table.upsert(make_daily_df(spark, changes))

    superseded = [urlparse(folder).path for folder in table.superseded_folders()]
    assert [folder.removeprefix(table.path) for folder in superseded] == [
        "/00000001-filled/dt=2025-03-11",
        "/00000002-patch",
        "/00000003-patch",
    ]
    for folder in superseded:
        shutil.rmtree(folder)
    assert content(table) == {0: "a", 1: "c", 2: "d"}


def test_time_range_read_prunes_partitions(spark, table):
    table.fill(make_daily_df(spark, dict.fromkeys(range(5), "a")))
    assert list(content(table, since=time_at(days=1), until=time_at(days=3))) == [
        1,
        2,
        3,
    ]


def test_uncommitted_writes_are_ignored(spark, tmp_path, table):
    table.fill(make_daily_df(spark, {0: "a"}))
    table.upsert(make_daily_df(spark, {0: "unfinished"}), run="x")
    (tmp_path / "a table" / "00000002-patch-x" / "_SUCCESS").unlink()
    failing_df = table.read().withColumn("value", F.raise_error("stop").cast("string"))
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert content(table) == {0: "a"}

    table.upsert(make_daily_df(spark, {0: "b"}), run="x")
    assert content(table) == {0: "b"}


def test_writes_with_same_run_id_are_idempotent(spark, tmp_path, table):
    log = RunLog(spark, str(tmp_path / "log"), SCHEMA)
    for value in ("first", "second"):
        changes_df = make_daily_df(spark, {0: value}).withColumn("why", F.lit(value))
        assert rows(table.upsert(changes_df, run="x"), "value", "why") == [
            ("first", "first")
        ]
        assert rows(log.append("x", changes_df), "value") == [("first",)]
    log.append("y", make_daily_df(spark, {1: "other"}))
    assert content(log) == {0: "first", 1: "other"}


def test_warehouse_partitioning_is_persisted_and_immutable(spark, tmp_path):
    Warehouse(spark, str(tmp_path), partition_days=1)
    assert Warehouse(spark, str(tmp_path)).partition_days == 1
    with pytest.raises(ValueError, match="partitions of 1 days"):
        Warehouse(spark, str(tmp_path), partition_days=7)


def test_scratch_dir_is_under_checkpoint_dir(spark):
    scratch_dir = urlparse(create_scratch_dir(spark, "trial")).path
    assert scratch_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
