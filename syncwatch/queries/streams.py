"""Queries that replay an input table through a streaming job and return its output table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.functions.times import instant
from syncwatch.operators.facts import reports_from_records
from syncwatch.plans.features import merge_reports
from syncwatch.plans.training import train_forests, training_rows
from syncwatch.queries.common import AS_OF, at_hour, create_scratch_warehouse
from syncwatch.queries.models import HELD_OUT_DAYS
from syncwatch.schemas import ALERT_KEY, FEATURE_ROW, PREDICTION
from syncwatch.scratch import create_scratch_dir
from syncwatch.sources.inputs import read_table, write_snapshot_folder
from syncwatch.sources.warehouse import Warehouse
from syncwatch.streaming import alerts, health, tables
from syncwatch.streaming.batches import assign_batch_number, replay


def stream_snapshot_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw JSON snapshots in upload order and return the resulting feature store."""
    warehouse = Warehouse.scratch(spark)
    files = read_table(spark, folder, "snapshot_files")
    root = create_scratch_dir(spark, "snapshots")
    batch = assign_batch_number(files, "modified_at")
    for (batch_number,) in sorted(files.select(batch).distinct().collect()):
        write_snapshot_folder(files.filter(batch == batch_number), root, bundled=True)
        tables.ingest_snapshot_folder(warehouse, root)
    return warehouse.features.read().select(*FEATURE_ROW)


def stream_late_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stream sync records, some arriving weeks late, and return the resulting feature store."""
    warehouse = Warehouse.scratch(spark)
    records = read_table(spark, folder, "sync_records")
    replay(
        records,
        "ingested_at",
        partial(tables.features_from_records, warehouse=warehouse),
    )
    return warehouse.features.read().select(*FEATURE_ROW)


def stream_connector_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streamed records into daily volumes per connector, without double counting."""
    warehouse = Warehouse.scratch(spark)
    records = read_table(spark, folder, "sync_records")
    replay(
        records, "ingested_at", partial(tables.connector_volumes, warehouse=warehouse)
    )
    return warehouse.daily_totals.read()


def stream_forest_scoring(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream and score the last week's syncs using isolation forests trained on earlier data."""
    warehouse = Warehouse.scratch(spark)
    records = read_table(spark, folder, "sync_records")
    cutoff = at_hour(as_of, 0, HELD_OUT_DAYS)
    is_before_cutoff = F.col("sync_time") < instant(cutoff)
    merge_reports(warehouse, reports_from_records(records.filter(is_before_cutoff)))
    train_forests(warehouse, training_rows(warehouse, cutoff), cutoff)
    job = partial(tables.forest_scores, warehouse=warehouse)
    replay(records.filter(~is_before_cutoff), "ingested_at", job)
    return warehouse.forest_scores.read()


def stream_prediction_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the score feed in micro-batches and return the updated prediction table."""
    warehouse = create_scratch_warehouse(spark, folder, "ml_predictions")
    job = partial(tables.predictions_from_scores, warehouse=warehouse)
    replay(read_table(spark, folder, "score_feed"), "scored_at", job)
    return warehouse.predictions.read().select(*PREDICTION)


def stream_connector_health(spark: SparkSession, folder: str) -> DataFrame:
    """Stream connector snapshots and return every health state transition emitted."""
    warehouse = Warehouse.scratch(spark)
    job = partial(health.store_health_changes, warehouse=warehouse)
    replay(
        read_table(spark, folder, "connector_snapshots").drop("history"),
        "ingested_at",
        job,
    )
    return warehouse.health_changes.read()


def stream_rule_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the alert rules and cooldown to streamed snapshots and return the alert log."""
    warehouse = Warehouse.scratch(spark)
    job = partial(alerts.log_rule_alerts, warehouse=warehouse, notify=False)
    replay(read_table(spark, folder, "connector_snapshots"), "ingested_at", job)
    return warehouse.alert_log.read().select(
        *ALERT_KEY,
        "fired_at",
        F.col("source_id").alias("snapshot_id"),
        "connector_name",
        "severity",
        "reason",
        "table_name",
    )


def stream_alert_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the cooldown to streamed alert candidates and return the alert log."""
    warehouse = Warehouse.scratch(spark)
    job = partial(alerts.log_candidates, warehouse=warehouse, notify=False)
    replay(read_table(spark, folder, "alert_candidates"), "fired_at", job)
    return warehouse.alert_log.read().select(
        F.col("source_id").alias("candidate_id"),
        *ALERT_KEY,
        "severity",
        "table_name",
        "fired_at",
        "connector_name",
        "reason",
    )
