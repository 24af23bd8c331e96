"""Queries that evaluate the health and volume rules on current and historical data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.operators import health, volume
from syncwatch.operators.connectors import display_name
from syncwatch.operators.snapshots import get_latest_snapshots
from syncwatch.queries.common import (
    AS_OF,
    at_hour,
    read_facts,
    read_reports,
    read_snapshots,
)
from syncwatch.schemas import ROW_KEY, SERIES_KEY
from syncwatch.settings import DEFAULT_ALERT_SETTINGS, AlertSettings

# Broken states as unnormalized user input, for comparison with the default list.
TRIAL_BROKEN_STATES = " Degraded, auth_expired,,ERROR "
TRIAL_DROP_PCTS = (10, 20, 30, 50)
TRIAL_SPIKE_PCTS = (100, 200, 400)

_VERDICT = ["issue", "severity", "previous_rows", "current_rows", "pct_change"]


def connector_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot's normalized state, failure duration and time since last success."""
    return health.normalize_states(read_snapshots(spark, folder)).select(
        "snapshot_id",
        "connector_id",
        "connector_name",
        "sync_state",
        "update_state",
        "paused",
        F.col("success_time").alias("succeeded_at"),
        F.col("failure_time").alias("failed_at"),
        "hours_failing",
        "minutes_since_success",
    )


def broken_state_match(
    spark: SparkSession, folder: str, broken_states: str = TRIAL_BROKEN_STATES
) -> DataFrame:
    """Return the snapshots classified as broken by `broken_states`, the default list, or both."""
    matches = health.normalize_states(read_snapshots(spark, folder)).select(
        "snapshot_id",
        "connector_id",
        "ingested_at",
        "sync_state",
        "update_state",
        health.is_broken(AlertSettings(broken_states=broken_states)).alias(
            "by_setting"
        ),
        health.is_broken(DEFAULT_ALERT_SETTINGS).alias("by_default"),
    )
    return matches.filter(F.col("by_setting") | F.col("by_default"))


def health_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot's broken, paused, rescheduled and delayed alerts, with reasons."""
    alerts = health.build_health_alerts(read_snapshots(spark, folder))
    connector_columns = ["connector_id", "connector_name"]
    return alerts.select(
        "snapshot_id", "issue", *connector_columns, "ingested_at", "severity", "reason"
    )


def health_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge consecutive health alerts into outages with a start, end and duration."""
    return health.find_outages(read_snapshots(spark, folder))


def fleet_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count monitored, unhealthy and healthy connectors per hour."""
    return health.summarize_hourly_health(read_snapshots(spark, folder))


def sync_delay_replay(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find every interval in which a connector was overdue, up to the start of the `as_of` day."""
    return health.find_past_delays(read_facts(spark, folder), until=at_hour(as_of, 0))


def sync_pair_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare per-table row counts between the last two valid syncs of each snapshot."""
    return volume.compare_latest_syncs(read_snapshots(spark, folder)).select(
        "snapshot_id",
        "table_name",
        "connector_id",
        "presence",
        "previous_rows",
        "current_rows",
        "rows_delta",
        "pct_change",
    )


def volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables whose row count fell to zero, dropped or spiked in their latest sync."""
    recent_history = F.slice("history", 1, DEFAULT_ALERT_SETTINGS.history_depth)
    latest_df = get_latest_snapshots(
        read_snapshots(spark, folder).withColumn("history", recent_history)
    )
    return volume.latest_volume_alerts(latest_df).select(
        *SERIES_KEY,
        display_name().alias("connector_name"),
        *_VERDICT,
        "reason",
        "details"
    )


def volume_alert_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the volume rules to every pair of consecutive syncs in `sync_records`."""
    sync_pairs = volume.compare_consecutive_syncs(read_reports(spark, folder))
    return volume.raise_volume_alerts(sync_pairs).select(
        *ROW_KEY, "previous_sync_time", *_VERDICT
    )


def volume_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the volume alerts the full history would raise under alternative thresholds."""
    sync_pairs = volume.compare_consecutive_syncs(read_reports(spark, folder))
    return volume.sweep_thresholds(sync_pairs, TRIAL_DROP_PCTS, TRIAL_SPIKE_PCTS)
