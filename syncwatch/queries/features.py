"""Row count queries: sync facts, features, totals and their stores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.functions.rows import repartition_small_scan
from syncwatch.operators import facts, features, totals, training
from syncwatch.plans.features import (
    merge_reports,
    run_feature_merge,
    run_hourly_features,
)
from syncwatch.plans.training import training_rows
from syncwatch.plans.upkeep import run_compaction
from syncwatch.queries.common import (
    AS_OF,
    is_late,
    read_facts,
    read_features_with_sizes,
    read_reports,
    read_snapshots,
    create_scratch_warehouse,
)
from syncwatch.schemas import FEATURE_ROW, ROW_KEY
from syncwatch.settings import DEFAULT_MODEL_SETTINGS
from syncwatch.sources.warehouse import Warehouse


def snapshot_sync_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate overlapping snapshot histories to one row count per successful sync and table."""
    reports = facts.reports_from_snapshots(
        repartition_small_scan(read_snapshots(spark, folder), "snapshot_id")
    )
    return facts.facts_with_occurrence_counts(reports).withColumnRenamed(
        "source_id", "snapshot_id"
    )


def sync_fact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate repeated, restated and late-arriving records to one fact per sync and table."""
    return facts.facts_with_restatements(read_reports(spark, folder)).select(
        *ROW_KEY,
        F.col("source_id").alias("record_id"),
        "ingested_at",
        "connector_name",
        "sync_frequency",
        "rows_updated",
        "reports",
        "restated",
    )


def sync_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lag, rolling, z-score and calendar features over each table's full history."""
    return features.compute_series_features(read_reports(spark, folder)).select(
        *FEATURE_ROW
    )


def latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest feature row for each table, which is the input to scoring."""
    return features.compute_latest_features(read_reports(spark, folder)).select(
        *FEATURE_ROW
    )


def hourly_feature_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly feature job on every hour of raw snapshots and return its output table."""
    return run_hourly_features(
        create_scratch_warehouse(spark, folder, "snapshot_files")
    ).outputs["features"]


def feature_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all raw snapshots into a feature store seeded from `sync_records` and return it."""
    warehouse = create_scratch_warehouse(
        spark, folder, "sync_records", "snapshot_files"
    )
    run_feature_merge(warehouse)
    return warehouse.features.read().select(*FEATURE_ROW)


def merged_latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw snapshots into a compacted store and return the latest features for scoring.

    As in the hourly runs, both the merge and the read use the trailing rows of each series.
    """
    warehouse = create_scratch_warehouse(
        spark, folder, "sync_records", "snapshot_files"
    )
    run_compaction(warehouse)
    run_feature_merge(warehouse)
    return features.get_latest_stored_features(warehouse.features.ends()).select(
        *FEATURE_ROW
    )


def late_feature_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored feature rows changed by merging records that arrived over a day late."""
    warehouse = Warehouse.scratch(spark)
    reports = read_reports(spark, folder)
    merge_reports(warehouse, reports.filter(~is_late()))
    corrections = merge_reports(warehouse, reports.filter(is_late()))
    return corrections.filter(F.col("change_kind") != "confirmed").select(
        *ROW_KEY,
        "change_kind",
        "old_rows_updated",
        "rows_updated",
        "rows_lag1",
        "rolling_mean_30d",
        "old_z_score",
        "z_score",
    )


def training_window(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Read the training inputs for the lookback window from the feature store."""
    return training_rows(create_scratch_warehouse(spark, folder, "sync_records"), as_of)


def feature_standardize(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the training matrix by standardizing the lookback window's features per series."""
    features_df, sizes = read_features_with_sizes(
        spark, folder, since=as_of - DEFAULT_MODEL_SETTINGS.lookback
    )
    return training.standardize_features(features_df, sizes=sizes)


def training_eligibility(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report, per connector, the models the next training run can fit and those it must skip."""
    return training.compute_training_eligibility(read_reports(spark, folder), as_of)


def connector_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum row counts per connector and sync, producing the series used to train forecasts."""
    return totals.aggregate_sync_totals(read_facts(spark, folder))


def calendar_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each connector's sync volume by day of week and hour."""
    return totals.build_calendar_profiles(connector_totals(spark, folder))


def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each connector's approximate quantiles of row counts per table and sync."""
    return totals.compute_volume_quantiles(read_facts(spark, folder))


def approx_active_series(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct connectors and tables that synced per day and per trailing week."""
    return totals.estimate_daily_activity(read_reports(spark, folder))
