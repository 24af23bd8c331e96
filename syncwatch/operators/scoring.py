"""Derive verdicts, alert reasons and dashboard metrics from raw scores and forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwatch.functions.rows import current_rows, top_n_per_key
from syncwatch.functions.text import fill, format_decimal
from syncwatch.operators.forecast import forecast_at_syncs, forecast_hours_ahead
from syncwatch.operators.totals import aggregate_sync_totals
from syncwatch.schemas import FORECAST, SERIES_KEY, SYNC_KEY
from syncwatch.settings import DEFAULT_MODEL_SETTINGS, ModelSettings

# Alert reason templates for the anomaly and forecast models.
ANOMALY_REASON_TEMPLATE = (
    "ML anomaly detected (score={score}, confidence={confidence}%)"
)
BREACH_REASON_TEMPLATE = (
    "Outside forecast bounds (actual={actual}, expected={value} [{lower}–{upper}])"
)


def is_breach(actual: str = "rows_updated") -> Column:
    """Return whether the actual count is strictly outside the forecast bounds. False without a forecast."""
    is_within_bounds = F.col(actual).between(
        F.col("forecast_lower"), F.col("forecast_upper")
    )
    return F.coalesce(~is_within_bounds, F.lit(False))


def deviation_pct(actual: str = "rows_updated") -> Column:
    """Return the count's percentage deviation from the forecast, or 0 if the forecast is zero or negative."""
    expected = F.col("forecast_value")
    return F.when(expected <= 0, 0.0).otherwise(
        (F.col(actual) - expected) / expected * 100
    )


def with_verdicts(scores: DataFrame, actual: str = "rows_updated") -> DataFrame:
    """Add flags, confidence, deviation and reasons. A missing score or forecast does not set a flag."""
    score = F.col("anomaly_score")
    is_anomaly = F.col("is_anomaly")
    breach = F.col("breach")

    def format_count(col_name: str) -> Column:
        return format_decimal(F.col(col_name), grouped=True)

    anomaly_reason = fill(
        ANOMALY_REASON_TEMPLATE,
        score=format_decimal(score, 3),
        confidence=format_decimal(F.col("confidence") * 100, 1),
    )
    breach_reason = fill(
        BREACH_REASON_TEMPLATE,
        actual=format_count(actual),
        value=format_count("forecast_value"),
        lower=format_count("forecast_lower"),
        upper=format_count("forecast_upper"),
    )
    reasons = F.array(F.when(is_anomaly, anomaly_reason), F.when(breach, breach_reason))
    return scores.withColumns(
        {
            "is_anomaly": F.coalesce(score < 0, F.lit(False)),
            "confidence": confidence(),
            "deviation_pct": deviation_pct(actual),
            "breach": F.col("forecast_value").isNotNull() & is_breach(actual),
        }
    ).withColumns(
        {"is_alert": is_anomaly | breach, "alert_reasons": F.array_compact(reasons)}
    )


def confidence() -> Column:
    """Return 0.5 minus the anomaly score, clamped to [0, 1]. Null if the score is null."""
    unclamped = 0.5 - F.col("anomaly_score")
    return F.when(unclamped < 0, 0.0).when(unclamped > 1, 1.0).otherwise(unclamped)


def with_horizon_verdicts(
    scored: DataFrame,
    forecasts: DataFrame,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """Compare each table's count with its connector's end-of-horizon forecast, and add verdicts."""
    horizon_ends = forecast_hours_ahead(forecasts, settings).filter("is_horizon_end")
    expected = horizon_ends.select("connector_id", *FORECAST)
    return _with_model_flags(
        with_verdicts(scored.join(expected, "connector_id", "left"))
    )


def prefilter_by_syncs(features: DataFrame, syncs: DataFrame) -> DataFrame:
    """Filter features to the given syncs, allowing false positives. Rows bucketed by series are not shuffled.

    Works like a Bloom filter: each sync time hashes to one of 64 bits, and each series is joined to
    its connector's bitmask. That is one value per series, regardless of the number of tables and syncs.
    """
    sync_bit = F.expr("shiftleft(1L, pmod(hash(sync_time), 64))")
    connector_masks = syncs.groupBy("connector_id").agg(
        F.bit_or(sync_bit).alias("wanted")
    )
    series_masks = (
        features.select(*SERIES_KEY).distinct().join(connector_masks, "connector_id")
    )
    joined = features.join(series_masks.hint("shuffle_hash"), SERIES_KEY, "left")
    # A null table name matches no bitmask in the join, so all of its rows are kept.
    return joined.filter(~sync_bit.bitwiseAND(F.col("wanted")).eqNullSafe(0)).drop(
        "wanted"
    )


def with_aligned_verdicts(
    scored: DataFrame,
    features: DataFrame,
    forecasts: DataFrame,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """Compare each sync's `rows_total` with the forecast for its sync time, and add verdicts.

    `features` must include all tables of those syncs. Only the highest `version` per key is used.
    """
    totals = aggregate_sync_totals(
        current_rows(features.join(scored, SYNC_KEY, "left_semi"))
    )
    expected = forecast_at_syncs(totals, forecasts, settings)
    joined = scored.join(expected.select(*SYNC_KEY, "rows_total", *FORECAST), SYNC_KEY)
    return _with_model_flags(with_verdicts(joined, actual="rows_total"))


def _with_model_flags(verdicts: DataFrame) -> DataFrame:
    has_forecast = F.col("forecast_value").isNotNull()
    renamed = verdicts.withColumnRenamed("has_model", "has_forest")
    return renamed.withColumn("has_forecast", has_forecast)


def compute_score_gauges(feed: DataFrame) -> DataFrame:
    """Return each series' latest score and number of readings. Rows with a null score are ignored."""
    reading_cols = ["scored_at", "score_id", "sync_time", "anomaly_score"]
    return (
        feed.filter(F.col("anomaly_score").isNotNull())
        .select(*SERIES_KEY, *reading_cols)
        .distinct()
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(F.struct(*reading_cols)).alias("last"), F.count("*").alias("readings")
        )
        .select(
            *SERIES_KEY,
            "last.sync_time",
            "last.scored_at",
            "last.anomaly_score",
            "readings"
        )
    )


def compute_deviation_gauges(feed: DataFrame) -> DataFrame:
    """Return each connector's deviation from its forecast, based on its most recently scored table."""
    order = [F.desc("scored_at"), F.desc("table_name"), F.desc("score_id")]
    latest = top_n_per_key(
        feed.filter(F.col("forecast_value").isNotNull()), ["connector_id"], order
    )
    output_cols = [*SERIES_KEY, "scored_at", "rows_updated", "forecast_value"]
    return latest.select(*output_cols, deviation_pct().alias("deviation_pct"))


def summarize_scoring_runs(verdicts: DataFrame) -> DataFrame:
    """Count the scored rows and series, rows without a model, and flagged rows per scoring run."""
    return verdicts.groupBy("scored_at").agg(
        F.count("*").alias("scored"),
        F.count_distinct(*SERIES_KEY).alias("series"),
        F.count_if(F.col("anomaly_score").isNull()).alias("without_score"),
        F.count_if(F.col("forecast_value").isNull()).alias("without_forecast"),
        F.count_if("is_anomaly").alias("anomalies"),
        F.count_if("breach").alias("breaches"),
        F.count_if("is_alert").alias("flagged"),
    )
