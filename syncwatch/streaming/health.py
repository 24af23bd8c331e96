"""Emit a change event whenever a connector's health differs from its previous snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from syncwatch.operators.health import (
    health_changes,
    compute_health_readings,
    get_latest_health,
)
from syncwatch.operators.snapshots import flatten_connector
from syncwatch.scratch import checkpoint_dataframe
from syncwatch.settings import DEFAULT_ALERT_SETTINGS, AlertSettings
from syncwatch.sources.warehouse import Warehouse
from syncwatch.streaming.batches import create_foreach_batch_writer


def store_health_changes(
    snapshots: DataFrame,
    warehouse: Warehouse,
    settings: AlertSettings = DEFAULT_ALERT_SETTINGS,
) -> DataStreamWriter:
    """Create a writer that logs each connector's initial health and every change exactly once.

    State is stored in a table with one small row per connector and never expires.
    """

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        readings_df = checkpoint_dataframe(
            compute_health_readings(batch_df, warehouse.known_health.read(), settings)
        )
        # Update the state last so that a retried batch still detects the changes to log.
        warehouse.health_changes.append(run_id, health_changes(readings_df))
        warehouse.known_health.upsert(get_latest_health(readings_df), run_id)

    connectors_df = flatten_connector(snapshots).drop("history")
    return create_foreach_batch_writer(
        connectors_df, warehouse, "health_changes", process_batch
    )
