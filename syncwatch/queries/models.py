"""Queries that train, apply and evaluate the isolation forest and forecast models."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.functions.times import as_utc
from syncwatch.operators import forecast, forest, scoring, training
from syncwatch.operators.training import filter_by_sync_time, build_model_index
from syncwatch.plans.replay import replay_day
from syncwatch.plans.scoring import run_scoring
from syncwatch.plans.training import run_training, train_forecasts, train_forests
from syncwatch.queries.common import (
    AS_OF,
    at_hour,
    read_features_with_sizes,
    create_scratch_warehouse,
)
from syncwatch.queries.features import connector_totals
from syncwatch.schemas import FORECAST, MODEL_KEY, ROW_KEY, SERIES_KEY, SYNC_KEY
from syncwatch.scratch import checkpoint_dataframe
from syncwatch.settings import DEFAULT_MODEL_SETTINGS, ModelSettings
from syncwatch.sources.store import materialize_bucketed
from syncwatch.sources.warehouse import Warehouse

LOOKBACK = DEFAULT_MODEL_SETTINGS.lookback
TRAINING_HOUR = 2
HELD_OUT_DAYS = 7
EARLIER_TRAINING = datetime(2025, 2, 1, TRAINING_HOUR, tzinfo=timezone.utc)

_SCORED = [*ROW_KEY, "scored_at", "rows_updated"]
_BY_MODELS = ["has_forest", "has_forecast", "anomaly_score", "is_anomaly", *FORECAST]
_OUTCOME = ["is_alert", "alert_reasons", "merge_action"]


def _read_totals_since(spark: SparkSession, folder: str, since: datetime) -> DataFrame:
    return filter_by_sync_time(connector_totals(spark, folder), since).select(
        *SYNC_KEY, "rows_total"
    )


def forest_train(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit and store an isolation forest per table with enough history, and summarize each model."""
    features_df, sizes = read_features_with_sizes(spark, folder, since=as_of - LOOKBACK)
    return train_forests(
        Warehouse.scratch(spark), features_df, as_of, sizes=sizes
    ).select(
        *SERIES_KEY,
        "samples",
        "trees",
        "tree_rows",
        "depth_limit",
        "deepest",
        "cut",
        "flagged",
    )


def forest_score_history(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each sync in the training window with its table's forest to find past anomalies."""
    features_df, sizes = read_features_with_sizes(spark, folder, since=as_of - LOOKBACK)
    return forest.score_training_rows(features_df, sizes=sizes).select(
        *ROW_KEY,
        "rows_updated",
        "z_score",
        "anomaly_score",
        "is_anomaly",
        scoring.confidence().alias("confidence"),
        F.lit(DEFAULT_MODEL_SETTINGS.reported_threshold).alias("threshold"),
    )


def forest_score_unseen(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Hold out the last week's syncs and score them with stored forests trained on earlier data."""
    cutoff = at_hour(as_of, 0, HELD_OUT_DAYS)
    features_df, sizes = read_features_with_sizes(
        spark, folder, since=cutoff - LOOKBACK
    )
    features_df = materialize_bucketed(features_df, sizes)
    train_df = filter_by_sync_time(features_df, cutoff - LOOKBACK, cutoff)
    forests = train_forests(Warehouse.scratch(spark), train_df, cutoff, sizes=sizes)
    return forest.score_with_forests(
        filter_by_sync_time(features_df, cutoff), forests, sizes
    )


def forecast_fit(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Decompose connector totals into trend, weekly and daily seasonality using stored models."""
    totals = checkpoint_dataframe(_read_totals_since(spark, folder, as_of - LOOKBACK))
    models = train_forecasts(Warehouse.scratch(spark), totals, as_of)
    return (
        forecast.forecast_at_syncs(totals, models).filter("has_model").drop("has_model")
    )


def forecast_changepoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trend changepoints and slope changes over each connector's full volume history."""
    return forecast.trend_changes(
        forecast.fit_forecasts(connector_totals(spark, folder))
    )


def forecast_horizon(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast each connector's sync total, with bounds, for the day after its last sync."""
    models = forecast.fit_forecasts(_read_totals_since(spark, folder, as_of - LOOKBACK))
    return forecast.forecast_hours_ahead(models)


def forecast_aligned_breaches(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each sync total since yesterday's training run with the forecast at its sync time."""
    trained_at = at_hour(as_of, TRAINING_HOUR, days_ago=1)
    totals = _read_totals_since(spark, folder, trained_at - LOOKBACK)
    models = forecast.fit_forecasts(
        filter_by_sync_time(totals, trained_at - LOOKBACK, trained_at)
    )
    breach_columns = {
        "deviation_pct": scoring.deviation_pct("rows_total"),
        "breach": scoring.is_breach("rows_total"),
    }
    forecast_df = forecast.forecast_at_syncs(
        filter_by_sync_time(totals, trained_at), models
    )
    return forecast_df.drop(*forecast.COMPONENTS).withColumns(breach_columns)


def forecast_backtest(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backtest a week of daily retraining, reporting next-day error and coverage per connector."""
    cutoffs = [
        at_hour(as_of, TRAINING_HOUR, days) for days in range(1, HELD_OUT_DAYS + 1)
    ]
    return forecast.backtest(
        _read_totals_since(spark, folder, min(cutoffs) - LOOKBACK), cutoffs
    )


def daily_training_job(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the training job on `sync_records` and list every model as trained or skipped."""
    report = run_training(
        create_scratch_warehouse(spark, folder, "sync_records"), as_of
    )
    columns = [*MODEL_KEY, "samples", "last_sync_time", "outcome", "trained_at"]
    return report.outputs["outcomes"].select(*columns)


def training_summary(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the training job and count trained and skipped models by model type."""
    return training.summarize_training(daily_training_job(spark, folder, as_of))


def model_store_refresh(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    earlier: datetime = EARLIER_TRAINING,
) -> DataFrame:
    """Run training twice and label each model in the store as added, replaced or kept."""
    warehouse = create_scratch_warehouse(spark, folder, "sync_records")

    def train_and_list_models(training_time: datetime) -> DataFrame:
        run_training(warehouse, training_time, before=training_time)
        models = warehouse.forests.read(), warehouse.forecasts.read()
        return build_model_index(*models, "trained_at", "samples", "last_sync_time")

    previous_df = train_and_list_models(earlier).select(
        *MODEL_KEY, F.col("trained_at").alias("first_at")
    )
    current_df = train_and_list_models(as_of)
    action = (
        F.when(F.col("first_at").isNull(), "added")
        .when(F.col("first_at") == F.col("trained_at"), "kept")
        .otherwise("replaced")
    )
    return (
        current_df.join(previous_df, MODEL_KEY, "left")
        .withColumn("store_action", action)
        .drop("first_at")
    )


def _run_scoring_job(
    spark: SparkSession, folder: str, as_of: datetime, aligned: bool
) -> DataFrame:
    warehouse = create_scratch_warehouse(
        spark, folder, "sync_records", "ml_predictions"
    )
    run_training(warehouse, as_of)
    return run_scoring(
        warehouse, as_of, ModelSettings(align_forecasts=aligned)
    ).outputs["scored"]


def hourly_scoring_job(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run training, then score each table's latest sync with both models."""
    return _run_scoring_job(spark, folder, as_of, aligned=False).select(
        *_SCORED, *_BY_MODELS, *_OUTCOME
    )


def aligned_scoring_job(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the scoring job, comparing each connector's total with the forecast at its sync time."""
    return _run_scoring_job(spark, folder, as_of, aligned=True).select(
        *_SCORED,
        "rows_total",
        *_BY_MODELS,
        "deviation_pct",
        "breach",
        *_OUTCOME,
        "pending",
    )


def day_replay_job(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay the day's hourly scoring runs using only the reports and models available to each."""
    return replay_day(Warehouse.scratch(spark), folder, as_utc(as_of).date()).outputs[
        "scored"
    ]
