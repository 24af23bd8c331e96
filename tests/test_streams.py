"""Streaming jobs match the batch results regardless of micro-batch boundaries and failures."""

import os
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from syncwatch.schemas import FEATURE_ROW
from syncwatch.sources.inputs import read_input_stream, write_snapshot_folder
from syncwatch.streaming import alerts, health, tables
from tests import brute_force
from tests.builders import (
    NOW,
    make_arrow_table,
    time_at,
    entry,
    make_df,
    make_hourly_records,
    make_prediction,
    make_record,
    make_snapshot,
    make_snapshot_file,
)
from tests.support import assert_same_rows, rows, fail_before_write


@pytest.fixture
def start(spark, warehouse, tmp_path):
    """Return a factory that sets up a streaming job and returns a function to process one batch.

    Each call to that function first makes Spark replay the previous batch, as if the job had
    crashed just before committing it. With `fail_at`, the first attempt at the new batch fails
    before writing to that table, and is then retried.
    """
    source_dir = tmp_path / "source"
    batch_ids = count()
    source_dir.mkdir()

    def set_up_job(job, table_name):
        def run_query():
            writer = job(
                read_input_stream(spark, str(source_dir), table_name), warehouse
            )
            writer.trigger(availableNow=True).start().awaitTermination()

        def process_batch(batch, fail_at=None):
            if batch_id := next(batch_ids):
                (commits_dir,) = tmp_path.glob("warehouse/checkpoints/*/commits")
                for name in (f"{batch_id - 1}", f".{batch_id - 1}.crc"):
                    (commits_dir / name).unlink()
                run_query()
            pq.write_table(
                make_arrow_table(table_name, batch), source_dir / f"{batch_id}.parquet"
            )
            # Set each file's mtime a month before the previous one, as if copied from an archive.
            os.utime(
                source_dir / f"{batch_id}.parquet",
                (time_at(days=-30 * batch_id).timestamp(),) * 2,
            )
            if fail_at:
                with fail_before_write(fail_at), pytest.raises(StreamingQueryException):
                    run_query()
            run_query()

        return process_batch

    return set_up_job


def test_late_records_correct_stored_features(warehouse, start):
    records = sorted(
        brute_force.generate_messy_records(seed=5), key=lambda row: row["ingested_at"]
    )
    process_batch = start(tables.features_from_records, "sync_records")
    process_batch(records[:250])
    process_batch(records[250:], fail_at="features")
    assert_same_rows(
        warehouse.features.read().select(*FEATURE_ROW), brute_force.features(records)
    )


def test_record_arriving_weeks_late_does_not_scan_older_partitions(
    warehouse, start, tmp_path
):
    records = make_hourly_records(n % 17 for n in range(24 * 7 * 8))
    process_batch = start(tables.features_from_records, "sync_records")
    process_batch(records[:-1])
    process_batch(records[-1:])
    older_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("*/features/*/dt=2025-01-*/part*")
    }
    for path, content in older_files.items():
        # Deliberately corrupt these files so that reading any of them would fail the batch.
        path.write_bytes(bytes(len(content)))
    process_batch([late_record := make_record(time_at(days=-20, minutes=1), 99)])

    for path, content in older_files.items():
        path.write_bytes(content)
    expected = brute_force.features([*records, late_record])
    assert len(older_files) >= 3
    assert_same_rows(warehouse.features.read().select(*FEATURE_ROW), expected)


def test_restated_report_replaces_previous_value_in_daily_totals(warehouse, start):
    old_time = time_at(days=-30)
    process_batch = start(tables.connector_volumes, "sync_records")
    process_batch(
        [
            make_record(old_time, 1),
            make_record(old_time, 10, "other", ingested_at=NOW),
            make_record(NOW, 100),
        ]
    )
    process_batch(
        [make_record(old_time, 2, ingested_at=NOW), make_record(old_time, 20, "other")],
        fail_at="daily_totals",
    )
    actual = rows(
        warehouse.daily_totals.read(), "sync_date", "facts", "syncs", "rows_total"
    )
    assert actual == [(old_time.date(), 2, 1, 12), (NOW.date(), 1, 1, 100)]


def test_prediction_upsert_keeps_row_count_from_first_batch(warehouse, start):
    process_batch = start(tables.predictions_from_scores, "score_feed")
    process_batch([make_prediction(rows_updated=1)])
    process_batch(
        [make_prediction(rows_updated=2, anomaly_score=None, scored_at=NOW)],
        fail_at="predictions",
    )
    actual = rows(
        warehouse.predictions.read(), "rows_updated", "anomaly_score", "scored_at"
    )
    assert actual == [(1, None, NOW)]


def test_cooldown_persists_across_batches(warehouse, start):
    candidates = brute_force.generate_messy_candidates(seed=6)
    process_batch = start(alerts.log_candidates, "alert_candidates")
    process_batch([row for row in candidates if row["fired_at"] < time_at(-600)])
    process_batch(
        [row for row in candidates if row["fired_at"] >= time_at(-600)],
        fail_at="alert_log",
    )
    fired_ids = [
        (source_id,)
        for source_id, suppressed_by in brute_force.find_suppressing_alerts(
            candidates
        ).items()
        if suppressed_by is None
    ]
    assert rows(warehouse.alert_log.read(), "source_id") == sorted(fired_ids)


def test_rules_alert_again_only_after_cooldown(warehouse, start):
    unhealthy_fields = {"paused": True, "history": [entry(orders=0), entry(orders=9)]}
    process_batch = start(alerts.log_rule_alerts, "connector_snapshots")
    process_batch([make_snapshot(time=time_at(0), paused=True)])
    process_batch(
        [
            make_snapshot(time=time_at(minute), **unhealthy_fields)
            for minute in (61, 60)
        ],
        fail_at="outbox/email",
    )
    for table in (warehouse.alert_log, warehouse.push_outbox, warehouse.email_outbox):
        actual = rows(table.read(), "fired_at", "issue")
        assert actual == [
            (time_at(0), "paused"),
            (time_at(60), "zero"),
            (time_at(61), "paused"),
        ]


@pytest.mark.parametrize("limit", [100_000, 1], ids=["whole", "split"])
def test_health_changes_include_recoveries(warehouse, start, max_group_rows, limit):
    max_group_rows(limit)
    process_batch = start(health.store_health_changes, "connector_snapshots")
    process_batch(
        [
            make_snapshot(time=time_at(1)),
            make_snapshot(time=time_at(1), paused=True),
            make_snapshot(time=time_at(0)),
        ]
    )
    second_batch = [
        make_snapshot(time=time_at(3)),
        make_snapshot(time=time_at(2), paused=True),
        make_snapshot(time=time_at(-9)),
    ]
    process_batch(second_batch, fail_at="known_health")
    changes_df = warehouse.health_changes.read()
    assert rows(
        changes_df, "changed_at", "health", "previous_health", "previous_since"
    ) == [
        (time_at(0), "healthy", None, None),
        (time_at(1), "paused", "healthy", time_at(0)),
        (time_at(3), "healthy", "paused", time_at(1)),
    ]


def test_ingests_backdated_overwritten_and_empty_snapshot_files(
    spark, warehouse, tmp_path
):
    root = tmp_path / "raw"
    sync_time = time_at(hours=-3)

    def upload_and_ingest(*files, modified_at=None) -> list[tuple]:
        write_snapshot_folder(make_df(spark, "snapshot_files", list(files)), str(root))
        for file in files if modified_at else []:
            os.utime(root / file["object_key"], (modified_at.timestamp(),) * 2)
        tables.ingest_snapshot_folder(warehouse, str(root))
        return rows(warehouse.features.read(), "rows_updated", "rows_lag1")

    def make_newer_file(row_count: int) -> dict:
        return make_snapshot_file(
            history=[entry(orders=7), entry(time=sync_time, orders=row_count)]
        )

    older_file = make_snapshot_file(
        time=time_at(-60), history=[entry(orders=5), entry(time=sync_time, orders=1)]
    )
    # Synthetic invalid files.
    malformed_file = make_snapshot_file("_damaged: 100%", payload="upload aborted")
    empty_file = make_snapshot_file("empty + void", payload="")
    assert upload_and_ingest(make_newer_file(2), malformed_file, empty_file) == [
        (2, 0),
        (7, 2),
    ]
    assert upload_and_ingest(older_file, modified_at=time_at(days=-30)) == [
        (2, 0),
        (5, 2),
        (7, 5),
    ]
    assert upload_and_ingest(make_newer_file(99)) == [(5, 99), (7, 5), (99, 0)]
    assert rows(
        warehouse.rejected_files.read(), "object_key", "payload", "verdict"
    ) == [
        (malformed_file["object_key"], "upload aborted", "malformed"),
        (empty_file["object_key"], None, "empty"),
    ]

    version = warehouse.seen_files.last_version()
    upload_and_ingest()
    assert warehouse.seen_files.last_version() == version
