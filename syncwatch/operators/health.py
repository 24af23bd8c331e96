"""Health rules: broken, paused, rescheduled and delayed connectors.

The operators take flattened connector rows, from listings or snapshots, and evaluate each row as
of its `ingested_at`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwatch.functions.skew import GroupSizes
from syncwatch.functions.text import fill
from syncwatch.functions.times import (
    HOUR,
    MINUTE,
    instant,
    micros_between,
    parse_connector_time,
    period_start,
    floor_to_units,
)
from syncwatch.operators.connectors import display_name
from syncwatch.operators.facts import with_next_sync
from syncwatch.operators.snapshots import get_latest_snapshots
from syncwatch.schemas import SYNC_KEY
from syncwatch.settings import DEFAULT_ALERT_SETTINGS, AlertSettings

ALERT_TYPE = "connector_health"
HEALTHY = "healthy"

# Alert reason templates, keyed by issue.
REASON_TEMPLATES = {
    "broken": "Connector in '{sync_state}'{failing}. Last success: {last_success}",
    "paused": "Connector paused. Last sync: {last_success}",
    "rescheduled": "Sync rescheduled by {source}. Last sync: {last_success}",
    "delayed": "Last sync {minutes_since_success} min ago; expected every {sync_frequency} min",
}
FAILING_NOTE_TEMPLATE = " (failing ~{hours_failing}h)"


def normalize_states(connectors: DataFrame) -> DataFrame:
    """Normalize the name, states and paused flag, and add the time since the last success and failure.

    `success_time` and `failure_time` are the timestamps parsed from `succeeded_at` and `failed_at`.
    """
    normalized = connectors.withColumns(
        {
            "connector_name": display_name(),
            "sync_state": F.lower(F.coalesce("sync_state", F.lit(""))),
            "update_state": F.lower(F.coalesce("update_state", F.lit(""))),
            "paused": F.coalesce("paused", F.lit(False)),
            "success_time": parse_connector_time("succeeded_at"),
            "failure_time": parse_connector_time("failed_at"),
        }
    )
    micros_since_failure = micros_between("failure_time", "ingested_at")
    micros_since_success = micros_between("success_time", "ingested_at")
    return normalized.withColumns(
        {
            "hours_failing": floor_to_units(micros_since_failure, HOUR),
            "minutes_since_success": floor_to_units(micros_since_success, MINUTE),
        }
    )


def is_broken(settings: AlertSettings) -> Column:
    """Return whether the normalized `sync_state` or `update_state` is a broken state."""
    broken_states = settings.all_broken_states
    return F.col("sync_state").isin(broken_states) | F.col("update_state").isin(
        broken_states
    )


def _max_success_gap(settings: AlertSettings) -> Column:
    """Return the maximum allowed time without a successful sync, in microseconds."""
    return F.col("sync_frequency").cast("bigint") * round(
        settings.delay_multiplier * MINUTE
    )


def _detect_issues(settings: AlertSettings) -> Column:
    """Return the issues array: at most one of broken, paused or rescheduled, plus delayed if it applies."""
    state = F.col("sync_state")
    is_paused = F.col("paused")
    state_issue = (
        F.when(is_broken(settings), "broken")
        .when(is_paused | (state == "paused"), "paused")
        .when(state == "rescheduled", "rescheduled")
    )
    should_sync = (
        (F.col("sync_frequency") != 0)
        & ~is_paused
        & ~state.isin(settings.all_broken_states)
    )
    is_overdue = micros_between("success_time", "ingested_at") > _max_success_gap(
        settings
    )
    delay_issue = F.when(should_sync & is_overdue, "delayed")
    return F.sort_array(F.array_compact(F.array(state_issue, delay_issue)))


def with_health_issues(
    connectors: DataFrame, settings: AlertSettings = DEFAULT_ALERT_SETTINGS
) -> DataFrame:
    """Normalize the rows and add an `issues` array of zero to two entries, sorted alphabetically."""
    return normalize_states(connectors).withColumn("issues", _detect_issues(settings))


def build_health_alerts(
    connectors: DataFrame, settings: AlertSettings = DEFAULT_ALERT_SETTINGS
) -> DataFrame:
    """Build one alert per row and issue. Only the `broken` issue is critical."""
    issue = F.col("issue")
    template_args = {
        "failing": F.coalesce(fill(FAILING_NOTE_TEMPLATE), F.lit("")),
        "last_success": F.coalesce(F.nullif("succeeded_at", F.lit("")), F.lit("never")),
        "source": F.lit(settings.source_label),
    }
    reasons = [
        F.when(issue == name, fill(template, **template_args))
        for name, template in REASON_TEMPLATES.items()
    ]
    return (
        normalize_states(connectors)
        .withColumn("issue", F.explode(_detect_issues(settings)))
        .withColumns(
            {
                "alert_type": F.lit(ALERT_TYPE),
                "severity": F.when(issue == "broken", "critical").otherwise("warning"),
                "reason": F.coalesce(*reasons),
                "details": F.lit("{}"),
            }
        )
    )


def summarize_hourly_health(
    snapshots: DataFrame, settings: AlertSettings = DEFAULT_ALERT_SETTINGS
) -> DataFrame:
    """Count connectors per hour: in total, by issue and healthy."""
    with_issues = with_health_issues(snapshots, settings)
    hourly = with_issues.withColumn("hour_start", period_start("ingested_at", HOUR))
    return (
        get_latest_snapshots(hourly, per=["hour_start"])
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("connectors"),
            *(
                F.count_if(F.array_contains("issues", issue)).alias(issue)
                for issue in REASON_TEMPLATES
            ),
            F.count_if(F.size("issues") == 0).alias("healthy"),
        )
    )


def find_outages(
    snapshots: DataFrame, settings: AlertSettings = DEFAULT_ALERT_SETTINGS
) -> DataFrame:
    """Return one row per outage: a connector's consecutive snapshots with the same issue.

    Missing hours do not end an outage. It is resolved by the next snapshot without the issue.
    """
    deduplicated = get_latest_snapshots(
        with_health_issues(snapshots, settings), per=["ingested_at"]
    )
    ingested_at = F.col("ingested_at")
    # Gaps and islands: an outage and its resolving snapshot share the last earlier issue-free time.
    issue_free_times = {
        issue: F.when(~F.array_contains("issues", issue), ingested_at)
        for issue in REASON_TEMPLATES
    }
    with_previous = GroupSizes.of(snapshots, ["connector_id"]).with_earlier_maxima(
        deduplicated.select("connector_id", ingested_at, "issues"),
        "ingested_at",
        previous=ingested_at,
        **issue_free_times,
    )
    last_clear_by_issue = F.map_from_arrays(
        F.lit(list(issue_free_times)), F.array(*issue_free_times)
    )
    by_issue = with_previous.select(
        "*", F.explode(last_clear_by_issue).alias("issue", "last_clear")
    )
    has_issue = F.array_contains("issues", F.col("issue"))
    duration = micros_between("started_at", F.coalesce("resolved_at", "last_seen_at"))
    return (
        by_issue.filter(has_issue | ~F.col("last_clear").eqNullSafe(F.col("previous")))
        .groupBy("connector_id", "issue", "last_clear")
        .agg(
            F.min(ingested_at).alias("started_at"),
            F.max(F.when(has_issue, ingested_at)).alias("last_seen_at"),
            F.max(F.when(~has_issue, ingested_at)).alias("resolved_at"),
            F.count_if(has_issue).alias("snapshots"),
        )
        .withColumn("duration_minutes", floor_to_units(duration, MINUTE))
        .drop("last_clear")
    )


def compute_health_readings(
    snapshots: DataFrame,
    stored_health: DataFrame,
    settings: AlertSettings = DEFAULT_ALERT_SETTINGS,
) -> DataFrame:
    """Return each connector's `health` and `previous_health` per ingest run.

    `stored_health` holds each connector's `health` as of `last_seen_at`, and when it began (`since`).
    Snapshots at or before `last_seen_at` cannot change the current health and are dropped.
    """
    ingested_at = F.col("ingested_at")
    health = F.coalesce(
        F.nullif(F.array_join("issues", ","), F.lit("")), F.lit(HEALTHY)
    )
    deduplicated = get_latest_snapshots(
        with_health_issues(snapshots, settings), per=["ingested_at"]
    )
    readings = (
        deduplicated.select(
            "connector_id", ingested_at, "snapshot_id", health.alias("health")
        )
        .join(
            stored_health.withColumnRenamed("health", "known_health"),
            "connector_id",
            "left",
        )
        .filter(F.col("last_seen_at").isNull() | (ingested_at > F.col("last_seen_at")))
    )
    with_previous = GroupSizes.of(snapshots, ["connector_id"]).with_earlier_maxima(
        readings, "ingested_at", previous=F.struct(ingested_at, "health")
    )
    previous_health = F.coalesce("previous.health", "known_health").alias(
        "previous_health"
    )
    return with_previous.select(
        "connector_id", ingested_at, "snapshot_id", "health", previous_health, "since"
    )


def _is_health_changed() -> Column:
    return ~F.col("health").eqNullSafe(F.col("previous_health"))


def health_changes(readings: DataFrame) -> DataFrame:
    """Return each connector's initial health and every later transition, including recoveries."""
    changes = readings.filter(_is_health_changed()).withColumnRenamed(
        "ingested_at", "changed_at"
    )
    with_previous = GroupSizes.of(changes, ["connector_id"]).with_earlier_maxima(
        changes, "changed_at", previous_since=F.col("changed_at")
    )
    return with_previous.withColumn(
        "previous_since", F.coalesce("previous_since", "since")
    ).drop("since")


def get_latest_health(readings: DataFrame) -> DataFrame:
    """Return each connector's latest health, when it began and when the connector was last seen."""
    ingested_at = F.col("ingested_at")
    return readings.groupBy("connector_id").agg(
        F.max_by("health", ingested_at).alias("health"),
        F.max(
            F.when(_is_health_changed(), ingested_at).otherwise(F.col("since"))
        ).alias("since"),
        F.max(ingested_at).alias("last_seen_at"),
    )


def find_past_delays(
    facts: DataFrame, until: datetime, settings: AlertSettings = DEFAULT_ALERT_SETTINGS
) -> DataFrame:
    """Return the gaps between successful syncs that exceed the allowed delay. The last gap ends at `until`."""
    successes = facts.groupBy(*SYNC_KEY).agg(
        F.max("sync_frequency").alias("sync_frequency")
    )
    gaps = with_next_sync(successes)
    gap = micros_between("sync_time", F.coalesce("next_sync", instant(until)))
    max_gap = _max_success_gap(settings)
    return gaps.filter((F.col("sync_frequency") > 0) & (gap > max_gap)).select(
        "connector_id",
        F.col("sync_time").alias("last_success_at"),
        F.col("next_sync").alias("next_success_at"),
        F.timestamp_micros(F.unix_micros("sync_time") + max_gap).alias("delayed_from"),
        "sync_frequency",
        floor_to_units(gap, MINUTE).alias("gap_minutes"),
    )
