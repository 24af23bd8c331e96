"""Tests for relational database loads, using Spark's embedded database so no server is needed."""

import pytest
from py4j.protocol import Py4JJavaError
from syncwatch.sources.relational import Database
from tests.builders import (
    NOW,
    time_at,
    make_df,
)
from tests.support import rows

SCHEMA = {"name": "string", "sync_time": "timestamp", "first": "int", "second": "int"}


@pytest.fixture(scope="module")
def database(spark):
    return Database.from_session(spark)


def upsert(database, table, *input_rows):
    records = [
        dict(zip(SCHEMA, (name, NOW, *numbers))) for name, *numbers in input_rows
    ]
    return database.upsert(table, make_df(database.spark, SCHEMA, records), ["name"])


def content(database, table):
    return rows(
        database.read_period(table, time_at(days=-1), NOW), "name", "first", "second"
    )


def test_upsert_matches_keys_exactly_and_writes_only_changed_rows(database):
    assert upsert(database, "exact", ("a", 1, None), ("a ", 2, 2), ("A", 3, 3)) == 3
    assert upsert(database, "exact", ("a", None, 1), ("A", 3, 3), ("注'", 4, 4)) == 2
    assert content(database, "exact") == [
        ("A", 3, 3),
        ("a", None, 1),
        ("a ", 2, 2),
        ("注'", 4, 4),
    ]


def test_task_retry_does_not_duplicate_rows(database, monkeypatch):
    original_write = Database._write
    pending_retries = [True]

    def write_with_one_retry(self, df, table, mode):
        original_write(self, df, table, mode)
        if mode == "overwrite" and pending_retries and pending_retries.pop():
            original_write(self, df, table, "append")

    monkeypatch.setattr(Database, "_write", write_with_one_retry)
    upsert(database, "retried", ("a", 1, 1))
    assert not pending_retries and content(database, "retried") == [("a", 1, 1)]


def test_failed_upsert_leaves_table_unchanged(database):
    upsert(database, "guarded", ("a", 1, 1))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        upsert(database, "guarded", ("a", 2, 2), ("a", 3, 3))
    assert content(database, "guarded") == [("a", 1, 1)]
