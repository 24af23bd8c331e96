"""Queries for raising, suppressing, logging and formatting alerts."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.functions.times import from_micros, instant
from syncwatch.operators import alerts, cooldown, messages
from syncwatch.plans.cycle import run_cycle
from syncwatch.plans.dispatch import (
    dispatch_polls,
    log_run,
    run_dispatch,
    write_digests,
)
from syncwatch.queries.common import (
    AS_OF,
    read_candidates,
    read_snapshots,
    create_scratch_warehouse,
)
from syncwatch.schemas import ALERT_KEY, EMAIL_MESSAGE, LOGGED_ALERTS, PUSH_MESSAGE
from syncwatch.settings import DEFAULT_ALERT_SETTINGS
from syncwatch.sources.inputs import read_polls, read_table
from syncwatch.sources.store import empty_dataframe
from syncwatch.sources.warehouse import Warehouse

COOLDOWN_MINUTES = DEFAULT_ALERT_SETTINGS.cooldown_minutes
TRIAL_COOLDOWN_MINUTES = (30, 60, 120, 360, 720, 1440)
NOISY_SHARE = 0.002

# Offset of each dispatch run from `as_of`, in minutes: five hourly runs and one manual run.
SCHEDULE_MINUTES = (-120, -60, -35, 0, 60, 120)

_CANDIDATE = ["candidate_id", *ALERT_KEY, "severity", "table_name", "fired_at"]
_WORDING = ["connector_name", "severity", "reason", "table_name", "sync_time"]
_FIRED = [*ALERT_KEY, *_WORDING, "fired_at"]


def alert_union(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Union one run's health, volume and model alerts, and number them in dispatch order."""
    predictions_df = read_table(spark, folder, "ml_predictions")
    raised_df = alerts.build_poll_alerts(
        *read_polls(spark, folder), predictions_df, as_of
    )
    return alerts.with_dispatch_order(raised_df.drop("details")).select(
        "dispatch_order",
        "connector_id",
        "connector_name",
        "alert_type",
        "issue",
        "severity",
        "reason",
        "table_name",
        "sync_time",
        "scored_at",
    )


def _distinct_candidate_outcomes(outcomes_df: DataFrame, *columns: str) -> DataFrame:
    renamed_df = outcomes_df.withColumnRenamed("source_id", "candidate_id")
    return renamed_df.select(*_CANDIDATE, *columns).distinct()


def alert_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each run's candidates that duplicate a logged alert or another candidate in the run."""
    log_df = read_table(spark, folder, "alert_log")
    outcomes_df = cooldown.check_against_log(
        read_candidates(spark, folder), log_df, COOLDOWN_MINUTES
    )
    return _distinct_candidate_outcomes(outcomes_df, "outcome", "last_logged_at")


def alert_cooldown_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the cooldown over all candidates. Only fired alerts reset the cooldown window."""
    outcomes_df = cooldown.replay_cooldown(
        read_candidates(spark, folder), COOLDOWN_MINUTES
    )
    return _distinct_candidate_outcomes(outcomes_df, "outcome", "suppressed_by")


def cooldown_window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the notifications that would be sent with each trial cooldown length."""
    return cooldown.sweep_cooldowns(
        read_candidates(spark, folder), TRIAL_COOLDOWN_MINUTES
    )


def dispatch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count fired and suppressed alerts per day, severity and type, with running totals."""
    return cooldown.daily_outcomes(read_candidates(spark, folder), COOLDOWN_MINUTES)


def approx_noisy_alert_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alert keys that account for at least `NOISY_SHARE` of all raised alerts."""
    return alerts.find_noisy_keys(read_candidates(spark, folder), NOISY_SHARE)


def alert_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the latest run of candidates to the alert log, and return it with each row's origin."""
    warehouse = create_scratch_warehouse(spark, folder, "alert_log")
    log_df = warehouse.alert_log.read()
    candidates_df = read_candidates(spark, folder)
    latest_run_time = from_micros(
        candidates_df.agg(F.max(F.unix_micros("fired_at"))).first()[0] or 0
    )
    deduplicated_df = cooldown.run_leaders(
        candidates_df.filter(F.col("fired_at") == instant(latest_run_time))
    )
    appended_df = log_run(warehouse, deduplicated_df, latest_run_time).withColumn(
        "origin", F.lit("appended")
    )
    return (
        log_df.withColumn("origin", F.lit("stored"))
        .unionByName(appended_df)
        .select(
            "origin",
            "source_id",
            "connector_id",
            "connector_name",
            "alert_type",
            "issue",
            "severity",
            "reason",
            "details",
            "table_name",
            "fired_at",
        )
    )


def _build_warehouse_with_digests(
    spark: SparkSession, folder: str, as_of: datetime
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    write_digests(
        warehouse, read_candidates(spark, folder).dropDuplicates(["source_id"]), as_of
    )
    return warehouse


def alert_digest(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write each run's digest, and return its counts, colour and subject."""
    return _build_warehouse_with_digests(spark, folder, as_of).digests.read()


def digest_outbox(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each run's digest email, paginated into numbered parts that list all rule alerts."""
    parts_df = _build_warehouse_with_digests(spark, folder, as_of).digest_parts.read()
    return parts_df.withColumnRenamed("source_ids", "candidate_ids")


def _read_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_log").withColumnRenamed(
        "alert_id", "source_id"
    )


def push_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Write all logged alerts to the push outbox, and return their title, body, priority and tags."""
    outbox = Warehouse.scratch(spark).push_outbox
    queued_df = outbox.append(
        "backlog", messages.push_messages(_read_alert_log(spark, folder))
    )
    return queued_df.select(F.col("source_id").alias("alert_id"), *PUSH_MESSAGE)


def email_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Write all logged alerts to the email outbox, and return their subject, plain text and HTML."""
    outbox = Warehouse.scratch(spark).email_outbox
    queued_df = outbox.append(
        "backlog", messages.email_messages(_read_alert_log(spark, folder))
    )
    return queued_df.select(F.col("source_id").alias("alert_id"), *EMAIL_MESSAGE)


def connector_status_board(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Combine health, volume, model and alert history into one status row per connector."""
    return alerts.build_status_board(
        read_snapshots(spark, folder),
        read_table(spark, folder, "ml_predictions"),
        read_table(spark, folder, "alert_log"),
        read_table(spark, folder, "connector_groups"),
        as_of,
    )


def alert_dispatch_job(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the dispatch job, and return the alerts that it added to the log."""
    warehouse = create_scratch_warehouse(spark, folder, "ml_predictions", "alert_log")
    report = run_dispatch(warehouse, *read_polls(spark, folder), as_of)
    return report.outputs["fired"].select(*_FIRED)


def consecutive_dispatch_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch all polls sequentially to one log, and return the alerts that each run added."""
    warehouse = create_scratch_warehouse(spark, folder, "ml_predictions", "alert_log")
    fired_per_run = (
        report.outputs["fired"]
        for report in dispatch_polls(warehouse, *read_polls(spark, folder))
    )
    fired_df = reduce(
        DataFrame.union, fired_per_run, empty_dataframe(spark, LOGGED_ALERTS)
    )
    return fired_df.select(*ALERT_KEY, "fired_at", *_WORDING)


def scheduled_dispatch_job(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Dispatch on a schedule, and return each run's summary. Runs without a recent poll fail."""
    warehouse = create_scratch_warehouse(spark, folder, "ml_predictions", "alert_log")
    poll_dfs = read_polls(spark, folder)
    run_times = (as_of + timedelta(minutes=minutes) for minutes in SCHEDULE_MINUTES)
    reports = (
        run_dispatch(warehouse, *poll_dfs, run_time, replay=True)
        for run_time in run_times
    )
    return reduce(DataFrame.union, (report.outputs["summary"] for report in reports))


def monitoring_cycle_job(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run all five jobs sequentially, and return the alerts that the last one added to the log."""
    table_names = ["sync_records", "snapshot_files", "ml_predictions", "alert_log"]
    reports = run_cycle(
        create_scratch_warehouse(spark, folder, *table_names),
        *read_polls(spark, folder),
        as_of
    )
    return reports[-1].outputs["fired"].select(*_FIRED)
