"""Streaming alerts.

Cooldown state is read from the alert log, as in the hourly dispatch job. It therefore survives
restarts, and switching between the batch job and a stream does not duplicate alerts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from syncwatch.functions.times import from_micros
from syncwatch.operators.alerts import build_snapshot_alerts
from syncwatch.operators.cooldown import passing_alerts
from syncwatch.operators.snapshots import flatten_connector
from syncwatch.plans.dispatch import queue_messages
from syncwatch.scratch import cached
from syncwatch.settings import DEFAULT_ALERT_SETTINGS, AlertSettings
from syncwatch.sources.warehouse import Warehouse
from syncwatch.streaming.batches import create_foreach_batch_writer


def log_candidates(
    candidates: DataFrame,
    warehouse: Warehouse,
    settings: AlertSettings = DEFAULT_ALERT_SETTINGS,
    *,
    notify: bool = True,
    name: str = "log_candidates",
) -> DataStreamWriter:
    """Log and queue incoming candidates that pass the cooldown, using `fired_at` as event time.

    A late candidate is suppressed if a newer alert with the same key is already logged. Set
    `notify` to False to skip queuing messages, for example during a backfill.
    """

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        with cached(batch_df):
            earliest_micros = batch_df.agg(F.min(F.unix_micros("fired_at"))).first()[0]
            if earliest_micros is None:
                return
            recent_alerts_df = warehouse.alert_log.read(
                since=from_micros(earliest_micros) - settings.cooldown
            )
            unsuppressed_df = passing_alerts(
                batch_df, recent_alerts_df, settings.cooldown_minutes
            )
            fired_df = warehouse.alert_log.append(run_id, unsuppressed_df)
        if notify:
            queue_messages(warehouse, run_id, fired_df, settings)

    renamed_df = candidates.withColumnRenamed("candidate_id", "source_id")
    return create_foreach_batch_writer(renamed_df, warehouse, name, process_batch)


def log_rule_alerts(
    snapshots: DataFrame,
    warehouse: Warehouse,
    settings: AlertSettings = DEFAULT_ALERT_SETTINGS,
    *,
    notify: bool = True,
) -> DataStreamWriter:
    """Apply health and volume rules to incoming snapshots and log alerts that pass the cooldown."""
    candidates = build_snapshot_alerts(flatten_connector(snapshots), settings)
    return log_candidates(
        candidates, warehouse, settings, notify=notify, name="log_rule_alerts"
    )
