"""Queries over the input score feed and the stored predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from syncwatch.operators import predictions, scoring
from syncwatch.plans.scoring import acknowledge, apply_score_feed
from syncwatch.queries.common import AS_OF, create_scratch_warehouse
from syncwatch.queries.rules import volume_alert_replay
from syncwatch.schemas import PREDICTION, ROW_KEY
from syncwatch.sources.inputs import read_table


def _read_score_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.with_verdicts(read_table(spark, folder, "score_feed").distinct())


def score_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Derive anomaly flags, confidence, deviation and breaches from raw scores and forecasts."""
    return _read_score_verdicts(spark, folder).select(
        "score_id",
        *ROW_KEY,
        "is_anomaly",
        "confidence",
        "deviation_pct",
        "breach",
        "is_alert"
    )


def flagged_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scored syncs flagged by either model, with human-readable alert reasons."""
    flagged = _read_score_verdicts(spark, folder).filter("is_alert")
    return flagged.select(
        "score_id", *ROW_KEY, "scored_at", "rows_updated", "alert_reasons"
    )


def scoring_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count scored rows, rows without a model and flagged rows for each scoring run."""
    return scoring.summarize_scoring_runs(_read_score_verdicts(spark, folder))


def anomaly_score_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest anomaly score for each table."""
    return scoring.compute_score_gauges(read_table(spark, folder, "score_feed"))


def forecast_deviation_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest forecast deviation for each connector."""
    return scoring.compute_deviation_gauges(read_table(spark, folder, "score_feed"))


def prediction_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the score feed into the prediction table and return the updated table."""
    warehouse = create_scratch_warehouse(spark, folder, "ml_predictions")
    apply_score_feed(warehouse, read_table(spark, folder, "score_feed"))
    return warehouse.predictions.read().select(*PREDICTION)


def prediction_acknowledge(spark: SparkSession, folder: str) -> DataFrame:
    """Mark predictions found in the alert log as alerted and return the updated table."""
    warehouse = create_scratch_warehouse(spark, folder, "ml_predictions")
    acknowledged = acknowledge(warehouse, read_table(spark, folder, "alert_log"))
    alert_status = acknowledged.select(
        "prediction_id", "newly_alerted", "first_fired_at"
    )
    stored = warehouse.predictions.read().select(
        "prediction_id", *ROW_KEY, "is_anomaly", "alerted"
    )
    return stored.join(alert_status, "prediction_id", "left").fillna(
        {"newly_alerted": False}
    )


def pending_ml_alerts(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build model alerts for recent anomalous predictions that have not been alerted on."""
    return predictions.build_model_alerts(
        read_table(spark, folder, "ml_predictions"), as_of
    )


def undispatched_forecast_breaches(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count forecast breaches per table missed because only isolation forest anomalies alert."""
    return predictions.find_missed_breaches(
        read_table(spark, folder, "ml_predictions"), as_of
    )


def model_rule_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often stored predictions and volume rules flag the same syncs, per connector."""
    stored = read_table(spark, folder, "ml_predictions")
    return predictions.compute_rule_agreement(
        stored, volume_alert_replay(spark, folder)
    )


def approx_score_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each connector's anomaly score threshold at the target quantile."""
    return predictions.compute_score_calibration(
        read_table(spark, folder, "ml_predictions")
    )
