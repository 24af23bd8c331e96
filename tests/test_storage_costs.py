"""Jobs avoid shuffling stored rows and models, and keep their intermediate results small."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from syncwatch.functions import skew
from syncwatch.functions.rows import repartition_small_scan
from syncwatch.operators import features, scoring
from syncwatch.operators.features import (
    compute_latest_features,
    compute_latest_features_as_of,
    compute_series_features,
)
from syncwatch.operators.totals import aggregate_sync_totals
from syncwatch.plans.features import merge_reports
from syncwatch.plans.ingest import land_files
from syncwatch.schemas import FEATURE_ROW, SERIES_KEY
from syncwatch.sources.inputs import write_snapshot_folder
from syncwatch.sources.store import Table
from syncwatch.streaming import tables
from syncwatch.streaming.batches import replay
from tests.builders import (
    time_at,
    entry,
    make_df,
    make_hourly_records,
    make_record,
    make_reports_df,
    make_snapshot_file,
)
from tests.support import assert_same_rows, rows


def history(num_tables: int = 6) -> list[dict]:
    return [
        row
        for n in range(num_tables)
        for row in make_hourly_records(range(n, n + 40), f"table{n}")
    ]


def make_incremental_batch() -> list[dict]:
    """Return records for a new sync, a restated sync and a late-arriving sync."""
    return [
        make_record(time_at(), 7, "table0"),
        make_record(time_at(hours=-5), 900, "table1", ingested_at=time_at(hours=1)),
        make_record(time_at(30, hours=-39), 5, "table2", ingested_at=time_at(hours=3)),
    ]


@pytest.fixture
def shuffles(capsys, session_setting):
    """Disable automatic broadcast joins and return a function listing each shuffle's input columns."""
    session_setting("spark.sql.autoBroadcastJoinThreshold", -1)

    def get_shuffle_columns(df) -> list[str]:
        df.explain("formatted")
        return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)

    return get_shuffle_columns


@pytest.fixture
def moved(shuffles):
    """Map each table name to the columns shuffled by its latest write."""
    shuffled_columns, original_save = {}, Table._save

    def spy_save(table, df, *args):
        shuffled_columns[table.path.rpartition("/")[2]] = " ".join(shuffles(df))
        original_save(table, df, *args)

    with patch.object(Table, "_save", spy_save):
        yield shuffled_columns


@pytest.fixture
def filled(spark, warehouse):
    merge_reports(warehouse, make_reports_df(spark, history()))
    return warehouse


def test_computed_features_are_written_without_another_shuffle(moved, filled):
    assert "rows_updated" in moved["features"] and "z_score" not in moved["features"]


def test_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 10_000)
    series_df = spark.range(2_000_000).selectExpr("id % 1000", "0").toDF(*SERIES_KEY)
    assert skew.GroupSizes.of(series_df, SERIES_KEY).tasks == 200


@pytest.mark.parametrize("limit", [20, 1000])
def test_replay_does_not_shuffle_facts_per_as_of_time(
    spark, shuffles, max_group_rows, limit
):
    max_group_rows(limit)
    reports_df = make_reports_df(
        spark, history(3) + make_incremental_batch()
    ).withColumn("known_at", F.col("ingested_at"))
    as_of_times = [time_at(hours=hours) for hours in (-2, 0, 2, 2.5)]
    latest_df = compute_latest_features_as_of(reports_df, as_of_times)
    assert "as_of" not in " ".join(shuffles(latest_df))
    latest_df = latest_df.checkpoint()
    max_group_rows(1000)
    for as_of in as_of_times:
        expected = compute_latest_features(
            reports_df.filter(F.col("known_at") <= as_of)
        )
        actual = latest_df.filter(F.col("as_of") == as_of)
        assert_same_rows(actual.select(*FEATURE_ROW), expected.select(*FEATURE_ROW))


def test_merge_does_not_shuffle_stored_features(spark, filled, moved, shuffles):
    merge_reports(
        filled, make_reports_df(spark, make_incremental_batch()), run="late, restated"
    )
    assert "z_score" not in moved["features"] and not shuffles(filled.features.read())
    expected = compute_series_features(
        make_reports_df(spark, history() + make_incremental_batch())
    )
    assert_same_rows(
        filled.features.read().select(*FEATURE_ROW), expected.select(*FEATURE_ROW)
    )


@pytest.mark.parametrize("group_rows, buckets", [(1000, 13), (30, None)])
def test_compaction_rewrites_store_with_oversized_buckets(
    spark, filled, monkeypatch, max_group_rows, group_rows, buckets
):
    merge_reports(
        filled, make_reports_df(spark, [make_record(time_at(days=30), 1, "table0")])
    )
    before_df = filled.features.read()
    monkeypatch.setattr(skew, "TASK_ROWS", 20)
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 20)
    max_group_rows(group_rows)
    filled.features.compact()
    assert filled.features.buckets() == buckets
    assert_same_rows(filled.features.read(), before_df)


def test_landed_snapshots_are_smaller_than_raw_payloads(spark, warehouse, tmp_path):
    files = [
        make_snapshot_file(f"shop{n}", history=[entry(orders=n)] * 20)
        for n in range(50)
    ]
    land_files(warehouse, make_df(spark, "snapshot_files", files))
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("part-*"))
    assert stored_bytes < sum(len(file["payload"]) for file in files) / 5
    assert_same_rows(
        warehouse.snapshots.read(), make_df(spark, "snapshot_files", files)
    )


def test_stream_ingests_bundled_and_single_snapshots(spark, warehouse, tmp_path):
    def make_orders_file(row_count: int, name: str, **fields) -> dict:
        return make_snapshot_file(
            name, history=[entry(time=time_at(-5), orders=row_count)], **fields
        )

    root = tmp_path / "snapshots"
    bundle = [make_orders_file(1, f"shop{n}") for n in range(200)] + [
        make_orders_file(2, "shop0", modified_at=time_at(1))
    ]
    # Synthetic malformed file.
    bundle.append(make_snapshot_file("damaged", payload="{"))
    for files, bundled in [(bundle, True), ([make_orders_file(3, "single")], False)]:
        files_df = make_df(spark, "snapshot_files", files).coalesce(1)
        write_snapshot_folder(files_df, str(root), bundled=bundled)
        tables.ingest_snapshot_folder(warehouse, str(root))
    assert len(list(root.rglob("[!.]*.json*"))) == 2
    assert rows(warehouse.features.read(), "rows_updated") == [(1,)] * 199 + [
        (2,),
        (3,),
    ]
    assert rows(warehouse.rejected_files.read(), "verdict") == [("malformed",)]


def test_merging_and_scoring_do_not_shuffle_series_tails(
    spark, filled, moved, shuffles
):
    filled.features.compact()
    merge_reports(filled, make_reports_df(spark, make_incremental_batch()))
    latest_df = features.get_latest_stored_features(filled.features.ends()).select(
        *FEATURE_ROW
    )
    assert not moved["features_tails"] and "z_score" not in moved["features"]
    assert not shuffles(latest_df)
    expected = compute_latest_features(
        make_reports_df(spark, history() + make_incremental_batch())
    )
    assert_same_rows(latest_df, expected.select(*FEATURE_ROW))


def test_totals_stream_writes_facts_with_zstd_compression(spark, warehouse):
    records_df = make_df(spark, "sync_records", history() + make_incremental_batch())
    replay(
        records_df,
        "ingested_at",
        lambda stream: tables.connector_volumes(stream, warehouse),
        2,
    )
    assert all(
        path.endswith(".zstd.parquet") for path in warehouse.facts.read().inputFiles()
    )
    assert rows(warehouse.daily_totals.read().agg(F.sum("facts"))) == [(242,)]


def test_large_scan_gets_more_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(
            spark.range(30 * cores), "id", task_rows=10
        ).rdd.getNumPartitions()
        == 3 * cores
    )


def test_ratios_are_not_stored_and_are_recomputed_exactly_on_read(spark, filled):
    merge_reports(filled, make_reports_df(spark, make_incremental_batch()))
    stored_df = filled.features.read()
    parquet_columns = spark.read.parquet(
        *stored_df.inputFiles(), mergeSchema=True
    ).columns
    assert not {"rows_pct_change", "z_score"}.intersection(parquet_columns)
    expected = compute_series_features(
        make_reports_df(spark, history() + make_incremental_batch())
    )
    assert rows(stored_df, *FEATURE_ROW) == rows(expected, *FEATURE_ROW)


def test_stream_shuffles_each_report_once(spark, filled, shuffles):
    report_shuffles, original_save = [], Table._save

    def spy_save(table, df, *args):
        report_shuffles.extend(
            columns for columns in shuffles(df) if "sync_time#" in columns
        )
        original_save(table, df, *args)

    records_df = make_df(spark, "sync_records", make_incremental_batch())
    with patch.object(Table, "_save", spy_save):
        replay(
            records_df,
            "ingested_at",
            lambda stream: tables.features_from_records(stream, filled),
            1,
        )
    assert len(report_shuffles) == 1
    expected = compute_series_features(
        make_reports_df(spark, history() + make_incremental_batch())
    )
    assert_same_rows(
        filled.features.read().select(*FEATURE_ROW), expected.select(*FEATURE_ROW)
    )


def test_prefilter_by_syncs_does_not_shuffle_stored_features(spark, filled, shuffles):
    merge_reports(filled, make_reports_df(spark, make_hourly_records(range(40), None)))
    stored_df = filled.features.versions()
    latest_df = stored_df.filter(
        "table_name = 'table0' AND rows_updated = 39"
    ).checkpoint()
    prefiltered_df = scoring.prefilter_by_syncs(stored_df, latest_df)
    assert "rows_updated" not in " ".join(shuffles(prefiltered_df))
    assert prefiltered_df.filter("table_name IS NOT NULL").count() <= 24
    totals_df = aggregate_sync_totals(
        prefiltered_df.join(latest_df, ["connector_id", "sync_time"], "left_semi")
    )
    assert rows(totals_df, "table_count", "rows_total") == [
        (7, sum(range(39, 45)) + 39)
    ]


def test_base_and_patch_files_use_delta_encoding_for_counts(spark, filled, tmp_path):
    merge_reports(filled, make_reports_df(spark, make_incremental_batch()))
    footers = [
        pq.read_metadata(path) for path in tmp_path.glob("warehouse/features/**/part-*")
    ]
    row_groups = [
        footer.row_group(0).to_dict() for footer in footers if footer.num_rows
    ]
    lag_columns = [
        c
        for group in row_groups
        for c in group["columns"]
        if c["path_in_schema"] == "rows_lag1"
    ]
    assert {column["encodings"] for column in lag_columns} == {("DELTA_BINARY_PACKED",)}


def test_unskewed_series_are_counted_without_shuffling_keys(
    spark, shuffles, max_group_rows
):
    series_df = spark.range(4000).selectExpr("id % 2000", "0").toDF(*SERIES_KEY)
    with patch.object(
        type(series_df), "first", autospec=True, side_effect=type(series_df).head
    ) as mock_first:
        assert skew.GroupSizes.of(series_df, SERIES_KEY).oversized is None
    assert mock_first.call_count == 1 and "connector_id#" not in " ".join(
        shuffles(*mock_first.call_args.args)
    )
    max_group_rows(2)
    assert skew.GroupSizes.of(series_df, SERIES_KEY).oversized is None
    skewed_df = series_df.union(series_df.filter("connector_id = 7"))
    assert rows(skew.GroupSizes.of(skewed_df, SERIES_KEY).oversized) == [(7, 0, 2)]
