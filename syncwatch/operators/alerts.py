"""Combine and summarize health, volume and model alerts."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwatch.functions.rows import (
    conform_to_schema,
    with_global_row_number,
    with_column_evaluated_once,
)
from syncwatch.functions.times import instant
from syncwatch.operators import health, predictions, volume
from syncwatch.operators.connectors import display_name, parse_connector_listings
from syncwatch.operators.histories import deciding_responses
from syncwatch.operators.snapshots import get_latest_snapshots
from syncwatch.schemas import (
    ALERT_KEY,
    HISTORY_ENTRY_JSON,
    LOGGED_ALERTS,
    POLL_KEY,
    RAISED_ALERTS,
    Schema,
)
from syncwatch.settings import DEFAULT_ALERT_SETTINGS, AlertSettings

# Alert types in dispatch order.
ALERT_TYPES = [health.ALERT_TYPE, volume.ALERT_TYPE, predictions.ALERT_TYPE]


def is_critical() -> Column:
    """Return whether the severity is exactly `critical`."""
    return F.col("severity") == "critical"


def _union_with_schema(dfs: Sequence[DataFrame], schema: Schema) -> DataFrame:
    return reduce(DataFrame.unionByName, (conform_to_schema(df, schema) for df in dfs))


def build_poll_alerts(
    pages: DataFrame,
    responses: DataFrame,
    stored_predictions: DataFrame,
    as_of: datetime,
    settings: AlertSettings = DEFAULT_ALERT_SETTINGS,
    poll_time: datetime | None = None,
) -> DataFrame:
    """Return a poll's health and volume alerts at `as_of`, plus the pending model alerts.

    `poll_time` defaults to `as_of`. Alerts are not suppressed or deduplicated, so a connector
    that is listed twice raises its alerts twice.
    """
    in_poll = F.col("polled_at") == instant(poll_time or as_of)
    listings = parse_connector_listings(pages.filter(in_poll)).withColumns(
        {
            "connector_name": display_name(),
            "ingested_at": instant(as_of),
            "fired_at": instant(as_of),
        }
    )
    selected_responses = deciding_responses(
        responses.filter(in_poll), settings.history_depth
    )
    entries = F.transform(
        "history_json", lambda text: F.from_json(text, HISTORY_ENTRY_JSON)
    )
    histories = with_column_evaluated_once(
        selected_responses, "history", entries
    ).select(*POLL_KEY, "history")
    alert_dfs = [
        health.build_health_alerts(listings, settings),
        listings.join(volume.latest_volume_alerts(histories, settings), POLL_KEY),
        predictions.build_model_alerts(stored_predictions, as_of, settings),
    ]
    return _union_with_schema(alert_dfs, RAISED_ALERTS)


def build_snapshot_alerts(
    snapshots: DataFrame, settings: AlertSettings = DEFAULT_ALERT_SETTINGS
) -> DataFrame:
    """Return each snapshot's health and volume alerts, evaluated at its ingestion time."""
    enriched = snapshots.withColumns(
        {
            "connector_name": display_name(),
            "source_id": F.col("snapshot_id"),
            "fired_at": F.col("ingested_at"),
        }
    )
    alert_dfs = [
        health.build_health_alerts(enriched, settings),
        volume.latest_volume_alerts(enriched, settings),
    ]
    return _union_with_schema(alert_dfs, LOGGED_ALERTS)


def tiebreak_order() -> list[Column]:
    """Return the sort keys that break ties between otherwise equal alerts in a poll."""
    return [F.desc("sync_time"), F.asc("page_id"), F.asc("item_pos")]


def with_dispatch_order(alerts: DataFrame) -> DataFrame:
    """Add `dispatch_order`, ranking by type, then critical first, then latest score, then name."""
    order = [
        F.array_position(F.lit(ALERT_TYPES), F.col("alert_type")),
        is_critical().desc(),
        F.desc("scored_at"),
        "connector_id",
        "issue",
        "table_name",
        *tiebreak_order(),
    ]
    return with_global_row_number(alerts, order, "dispatch_order")


def find_noisy_keys(candidates: DataFrame, min_share: float) -> DataFrame:
    """Return the alert keys that account for at least `min_share` of all distinct candidates.

    Deduplication already requires a shuffle by id, after which exact counts cost no more than an
    approximate sketch.
    """
    deduplicated = candidates.select("source_id", *ALERT_KEY).distinct()
    counts = deduplicated.groupBy(*ALERT_KEY).agg(F.count("*").alias("candidates"))
    share = F.col("candidates") / counts.agg(F.sum("candidates")).scalar()
    return counts.withColumn("share", share).filter(F.col("share") >= min_share)


def build_status_board(
    snapshots: DataFrame,
    stored_predictions: DataFrame,
    alert_log: DataFrame,
    groups: DataFrame,
    as_of: datetime,
    settings: AlertSettings = DEFAULT_ALERT_SETTINGS,
) -> DataFrame:
    """Return one row per connector with its open issues, recent alerts and traffic-light status.

    `light` is red if a health or volume alert is critical, green if there are no open alerts, and
    amber otherwise.
    """
    latest_snapshots = get_latest_snapshots(snapshots)
    volume_alerts = (
        volume.latest_volume_alerts(latest_snapshots, settings)
        .groupBy("connector_id")
        .agg(
            F.count("*").alias("volume_alert_count"),
            F.bool_or(is_critical()).alias("critical"),
        )
    )
    model_alerts = (
        predictions.build_model_alerts(stored_predictions, as_of, settings)
        .groupBy("connector_id")
        .agg(F.count("*").alias("pending_model_alerts"))
    )
    sent_alerts = alert_log.groupBy("connector_id").agg(
        F.count_if(F.col("fired_at") >= instant(as_of - timedelta(days=1))).alias(
            "sent_last_day"
        ),
        F.max("fired_at").alias("last_sent_at"),
    )
    count_columns = ["volume_alert_count", "pending_model_alerts", "sent_last_day"]
    open_alert_count = (
        F.size("issues") + F.col("volume_alert_count") + F.col("pending_model_alerts")
    )
    status_color = (
        F.when(F.array_contains("issues", "broken") | F.col("critical"), "red")
        .when(open_alert_count == 0, "green")
        .otherwise("amber")
    )
    return (
        health.with_health_issues(latest_snapshots, settings)
        .join(volume_alerts, "connector_id", "left")
        .join(model_alerts, "connector_id", "left")
        .join(sent_alerts, "connector_id", "left")
        .join(groups.select("group_id", "group_name"), "group_id", "left")
        .fillna(0, count_columns)
        .select(
            "connector_id",
            "connector_name",
            "group_name",
            F.col("ingested_at").alias("last_seen_at"),
            F.array_join("issues", ",").alias("health_issues"),
            *count_columns,
            "last_sent_at",
            status_color.alias("light"),
        )
    )
