"""Tests for sync facts, feature computation and the feature tables."""

import json
import random
import re
import shutil
from urllib.parse import urlparse

import numpy as np
import pytest

from syncwatch.operators import facts, features, training
from syncwatch.plans.features import (
    merge_reports,
    run_feature_merge,
    run_hourly_features,
)
from syncwatch.plans.ingest import land_files
from syncwatch.plans.upkeep import run_compaction
from syncwatch.schemas import FEATURE_ROW, HOURLY_FEATURES
from syncwatch.sources.store import read_parquet_or_empty
from syncwatch.sources.warehouse import Warehouse
from tests import brute_force
from tests.builders import (
    NOW,
    time_at,
    entry,
    make_df,
    make_hourly_records,
    make_record,
    make_reports_df,
    make_snapshot,
    make_snapshot_file,
    make_snapshots_df,
)
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    get_single_row,
    rows,
    fail_before_write,
)

PARAMETRIZE_SPLIT_LIMIT = pytest.mark.parametrize(
    "limit", [100_000, 60], ids=["whole", "split"]
)


def ingest_snapshot_files(warehouse, *files):
    land_files(warehouse, make_df(warehouse.spark, "snapshot_files", list(files)))


def test_later_failure_report_does_not_remove_fact(spark):
    first = make_record(NOW, None)
    second = make_record(NOW, 7)
    failure = make_record(NOW, 9, ingested_at=time_at(5), sync_status="FAILURE")
    reports_df = make_reports_df(spark, [second, first, first, failure])
    fact = get_single_row(facts.facts_with_restatements(reports_df))
    assert (fact["rows_updated"], fact["reports"], fact["restated"]) == (7, 2, True)


def test_snapshot_counts_use_first_non_null_value(spark):
    counts = {
        "zero": {"rows_updated": 0, "rows_inserted": 5},
        "new": {"rows_inserted": 5},
    }
    history = [entry(**counts, blank=None), entry(zero=8), entry("successful", other=1)]
    reports_df = facts.reports_from_snapshots(
        make_snapshots_df(spark, [make_snapshot(history=history)])
    )
    facts_df = facts.facts_with_occurrence_counts(reports_df)
    assert rows(facts_df, "table_name", "sync_time", "rows_updated", "sightings") == [
        ("blank", NOW, 0, 1),
        ("new", NOW, 5, 1),
        ("zero", NOW, 0, 2),
    ]


@PARAMETRIZE_SPLIT_LIMIT
def test_features_match_brute_force(spark, max_group_rows, limit):
    max_group_rows(limit)
    records = brute_force.generate_messy_records(seed=1)
    expected = brute_force.features(records)
    reports_df = make_reports_df(spark, records)
    assert_same_rows(
        features.compute_series_features(reports_df).select(*FEATURE_ROW), expected
    )

    last_index_by_table = {
        name: i for i, name in enumerate(expected["table_name"].to_pylist())
    }
    latest_df = features.compute_latest_features(reports_df).select(*FEATURE_ROW)
    assert_same_rows(latest_df, expected.take(list(last_index_by_table.values())))


def test_sync_burst_is_split_into_slices_longer_than_window_frames(
    spark, max_group_rows
):
    max_group_rows(2000)
    rng = random.Random(2)
    burst = [
        make_record(time_at(microseconds=n), rng.randrange(1000)) for n in range(3500)
    ]
    records = [
        *burst,
        make_record(time_at(days=-4000), 1),
        *make_hourly_records(range(40), "ordinary"),
    ]
    features_df = features.compute_series_features(make_reports_df(spark, records))
    assert_same_rows(features_df.select(*FEATURE_ROW), brute_force.features(records))


def test_z_score_is_zero_after_constant_values(spark):
    reports_df = make_reports_df(spark, make_hourly_records([10**15 + 1] * 31 + [5]))
    latest_row = get_single_row(features.compute_latest_features(reports_df))
    assert (latest_row["rolling_std_30d"], latest_row["z_score"]) == (0, 0)


@PARAMETRIZE_SPLIT_LIMIT
def test_standardized_features_have_unit_variance_or_are_zero(
    spark, max_group_rows, limit
):
    max_group_rows(limit)
    features_df = spark.createDataFrame(
        brute_force.features(brute_force.generate_messy_records(seed=3))
    )
    scaled = (
        training.standardize_features(features_df)
        .toPandas()
        .groupby("table_name")[training.MODEL_FEATURE_COLUMNS]
    )
    stddevs = scaled.std(ddof=0)
    assert sorted(stddevs.index) == ["A.B", "a.b", "a_b"]
    np.testing.assert_allclose(scaled.mean(), 0, atol=1e-9)
    np.testing.assert_allclose(stddevs.loc["a.b"], 1)
    assert not scaled.get_group("a_b")[["rows_updated", "z_score"]].any(axis=None)


@PARAMETRIZE_SPLIT_LIMIT
def test_incremental_merges_match_full_recompute(
    spark, warehouse, max_group_rows, limit
):
    max_group_rows(limit)
    records = brute_force.generate_messy_records(seed=4)
    for batch in (records[:300], records[300:-3], records[-3:]):
        merge_reports(warehouse, make_reports_df(spark, batch))
    assert merge_reports(warehouse, make_reports_df(spark, records[250:350])).isEmpty()
    assert_same_rows(
        warehouse.features.read().select(*FEATURE_ROW), brute_force.features(records)
    )


def test_merge_writes_only_affected_rows(spark, warehouse):
    existing_records = [
        *make_hourly_records(range(200)),
        *make_hourly_records(range(50), "untouched"),
    ]
    merge_reports(warehouse, make_reports_df(spark, existing_records))
    late_records = [
        make_record(existing_records[40]["sync_time"], 999, ingested_at=NOW),
        make_record(existing_records[100]["sync_time"], 100, ingested_at=NOW),
        make_record(
            existing_records[120]["sync_time"], 999, ingested_at=time_at(days=-99)
        ),
        make_record(time_at(hours=-5.5), 1),
    ]
    changes_df = merge_reports(warehouse, make_reports_df(spark, late_records))
    counts_by_kind = dict(rows(changes_df.groupBy("change_kind").count()))
    assert counts_by_kind == {
        "restated": 1,
        "confirmed": 1,
        "inserted": 1,
        "follower": 30 + 5,
    }
    assert (
        get_single_row(changes_df.where("change_kind = 'restated'"))["old_rows_updated"]
        == 40
    )
    expected = brute_force.features(existing_records + late_records)
    assert_same_rows(warehouse.features.read().select(*FEATURE_ROW), expected)


def test_history_is_scanned_only_for_reports_not_covered_by_tails(spark, warehouse):
    store = warehouse.features
    records = [
        *make_hourly_records(range(200)),
        *make_hourly_records(range(90), "idle", end=time_at(days=-300)),
    ]
    merge_reports(warehouse, make_reports_df(spark, records))

    def merge_and_detect_history_scan(*batch) -> bool:
        reports_df = make_reports_df(spark, list(batch))
        scanned_files = store.around(reports_df).inputFiles()
        merge_reports(warehouse, reports_df)
        records.extend(batch)
        assert_same_rows(
            store.read().select(*FEATURE_ROW), brute_force.features(records)
        )
        return any("/features/" in file and "/dt=" in file for file in scanned_files)

    run_compaction(warehouse)
    assert not merge_and_detect_history_scan(
        make_record(time_at(hours=-store.reach), 5), make_record(NOW, 6, "idle")
    )
    assert merge_and_detect_history_scan(
        make_record(time_at(hours=-150), 7), make_record(NOW, 8, "new")
    )

    def run_interrupted_compaction() -> None:
        with fail_before_write("features_tails"), pytest.raises(SimulatedJobFailure):
            store.compact()

    # Rewriting only the partitions must not supersede patches that are not yet in the tails table.
    for compact in (run_interrupted_compaction, store.compact):
        compact()
        for folder in store.superseded_folders():
            shutil.rmtree(urlparse(folder).path)
        sync_time = time_at(len(records))
        assert not merge_and_detect_history_scan(
            *(make_record(sync_time, 9, table) for table in ("orders", "idle", "new"))
        )


@pytest.mark.parametrize(
    "compacted", [False, True], ids=["without tails", "with tails"]
)
def test_late_report_scans_only_neighbouring_partitions(spark, warehouse, compacted):
    # Each weekly partition has 21 rows, so the 30 rows on either side span two partitions.
    records = make_hourly_records(n % 17 for n in range(24 * 7 * 12))[::8]
    merge_reports(warehouse, make_reports_df(spark, records))
    if compacted:
        run_compaction(warehouse)
    late_records = [make_record(time_at(days=-33, minutes=1), 99)]
    scanned_paths = " ".join(
        warehouse.features.around(make_reports_df(spark, late_records)).inputFiles()
    )
    weeks = set(re.findall(r"dt=2025-([\d-]+)", scanned_paths))
    assert (
        weeks == {"01-16", "01-23", "01-30", "02-06", "02-13"}
        and "dt=2024" not in scanned_paths
    )

    merge_reports(warehouse, make_reports_df(spark, late_records))
    expected = brute_force.features(records + late_records)
    assert_same_rows(warehouse.features.read().select(*FEATURE_ROW), expected)


@pytest.mark.parametrize("hours", [("22", "23"), ("23", "22", "23")])
def test_hours_can_be_merged_in_any_order(spark, tmp_path, hours):
    warehouse = Warehouse(spark, str(tmp_path), partition_days=1)
    old_time = time_at(days=-200)
    recent_time = time_at(hours=-3)
    merge_reports(
        warehouse,
        make_reports_df(spark, [make_record(old_time, 1, ingested_at=time_at(-60))]),
    )
    earlier_history = [
        entry(time=recent_time, orders=5),
        entry(time=old_time, orders=2),
    ]
    later_history = [entry(time=recent_time, orders=6)]
    ingest_snapshot_files(
        warehouse,
        make_snapshot_file(time=time_at(-60), history=earlier_history),
        make_snapshot_file(history=later_history),
    )
    for hour in hours:
        run_feature_merge(warehouse, f"2025/03/10/{hour}")
    actual = rows(warehouse.features.read(), "sync_time", "rows_updated", "rows_lag1")
    assert actual == [(old_time, 2, 0), (recent_time, 6, 2)]


def test_hourly_run_overwrites_only_its_own_partition(spark, warehouse):
    def read_hourly_features():
        hourly_df = read_parquet_or_empty(
            spark, warehouse.hourly_features_path, HOURLY_FEATURES
        )
        return rows(hourly_df, "dt", "rows_updated", "rows_lag1")

    ingest_snapshot_files(
        warehouse,
        make_snapshot_file(time=time_at(-60), history=[entry(orders=1)]),
        make_snapshot_file(
            history=[entry(orders=3), entry(time=time_at(-30), orders=2)]
        ),
        # Synthetic malformed file.
        make_snapshot_file("bad", payload="{oops"),
    )
    report = run_hourly_features(warehouse)
    lines = json.loads(report.to_json())["lines"]
    assert [(line["rows_written"], line["rejected"]) for line in lines] == [
        (1, 0),
        (2, 1),
    ]
    assert lines[1]["path"].endswith("hourly_features/dt=2025-03-10-23")
    assert read_hourly_features() == [
        ("2025-03-10-22", 1, 0),
        ("2025-03-10-23", 2, 0),
        ("2025-03-10-23", 3, 2),
    ]

    for history, expected in [([entry(orders=4)], [("2025-03-10-23", 4, 0)]), ([], [])]:
        ingest_snapshot_files(warehouse, make_snapshot_file(history=history))
        run_hourly_features(warehouse, "2025/03/10/23")
        assert read_hourly_features() == [("2025-03-10-22", 1, 0), *expected]
    assert rows(warehouse.rejected_files.read(), "payload", "verdict") == [
        ("{oops", "malformed")
    ]
