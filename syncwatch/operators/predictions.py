"""Operators for the prediction table: upsert scores, mark alerted rows and audit the models."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwatch.functions.rows import current_rows
from syncwatch.functions.times import instant
from syncwatch.operators.scoring import is_breach, with_verdicts
from syncwatch.operators.totals import QUANTILE_ACCURACY
from syncwatch.schemas import FORECAST, ROW_KEY, SERIES_KEY
from syncwatch.settings import (
    DEFAULT_ALERT_SETTINGS,
    DEFAULT_MODEL_SETTINGS,
    AlertSettings,
    ModelSettings,
)

ALERT_TYPE = "ml_anomaly"
DEFAULT_REASON = "ML anomaly detected"


def collapse_score_feed(feed: DataFrame) -> DataFrame:
    """Reduce a score feed to one row per key, with its earliest count and latest scores."""
    sort_key = F.struct("scored_at", "score_id")
    scores = F.struct("scored_at", "rows_updated", "anomaly_score", *FORECAST)
    collapsed = feed.groupBy(*ROW_KEY).agg(
        F.min_by("rows_updated", sort_key).alias("first_count"),
        F.max_by(scores, sort_key).alias("last"),
    )
    # Alert reasons refer to the count that the latest row was scored with.
    verdicts = with_verdicts(collapsed.select(*ROW_KEY, "first_count", "last.*"))
    return verdicts.drop("rows_updated").withColumnRenamed(
        "first_count", "rows_updated"
    )


def compute_prediction_upserts(stored: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the predictions to upsert, labeled by `merge_action`, given one new score per key.

    A new score overwrites the stored one, even with nulls, but the stored count and alerted flag
    are preserved. `rows_scored` is the count that the new score was computed from. `stored` may
    contain several rows per key; the highest `version` is current.
    """
    preserved_fields = F.struct("prediction_id", "rows_updated", "alerted").alias(
        "first"
    )
    is_new = F.col("first").isNull()
    rows_scored = F.col("rows_scored")
    current = current_rows(stored.join(scores, ROW_KEY, "left_semi")).select(
        *ROW_KEY, preserved_fields
    )
    joined = scores.withColumnRenamed("rows_updated", "rows_scored").join(
        current, ROW_KEY, "left"
    )
    merged_cols = {
        "prediction_id": F.col("first.prediction_id"),
        "rows_updated": F.when(is_new, rows_scored).otherwise(
            F.col("first.rows_updated")
        ),
        "alerted": ~is_new & F.col("first.alerted"),
        "merge_action": F.when(is_new, "inserted").otherwise("updated"),
    }
    return joined.withColumns(merged_cols).drop("first")


def mark_alerted(stored: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Return the predictions that have an alert in the log, with `alerted` set to true.

    `newly_alerted` indicates whether the flag changed, and `first_fired_at` is the earliest alert time.
    See `compute_prediction_upserts` for the versioning of `stored`.
    """
    alerts_by_key = alert_log.filter(F.col("alert_type") == ALERT_TYPE).groupBy(
        *ROW_KEY
    )
    matched = stored.join(
        alerts_by_key.agg(F.min("fired_at").alias("first_fired_at")), ROW_KEY
    )
    return current_rows(matched).withColumns(
        {"alerted": F.lit(True), "newly_alerted": ~F.col("alerted").eqNullSafe(True)}
    )


def _is_fresh(as_of: datetime, settings: AlertSettings) -> Column:
    return F.col("scored_at") >= instant(
        as_of - timedelta(hours=settings.model_alert_hours)
    )


def build_model_alerts(
    predictions: DataFrame,
    as_of: datetime,
    settings: AlertSettings = DEFAULT_ALERT_SETTINGS,
) -> DataFrame:
    """Build a warning for each recently scored anomaly not yet alerted on. Null flags exclude a row."""
    is_flagged = F.col("is_anomaly")
    if settings.alert_on_breach:
        is_flagged = is_flagged | (F.size("alert_reasons") > 0)
    reasons = F.array_compact("alert_reasons")
    reason = F.when(F.size(reasons) > 0, F.array_join(reasons, "; ")).otherwise(
        DEFAULT_REASON
    )
    details = F.struct(
        *SERIES_KEY,
        "scored_at",
        "rows_updated",
        "anomaly_score",
        *FORECAST,
        "alert_reasons",
    )
    return predictions.filter(
        is_flagged & ~F.col("alerted") & _is_fresh(as_of, settings)
    ).select(
        *ROW_KEY,
        "scored_at",
        F.col("connector_id").alias("connector_name"),
        F.lit(ALERT_TYPE).alias("alert_type"),
        F.lit(ALERT_TYPE).alias("issue"),
        F.lit("warning").alias("severity"),
        reason.alias("reason"),
        F.to_json(details, {"ignoreNullFields": "false", "timeZone": "UTC"}).alias(
            "details"
        ),
        instant(as_of).alias("fired_at"),
    )


def find_missed_breaches(
    predictions: DataFrame,
    as_of: datetime,
    settings: AlertSettings = DEFAULT_ALERT_SETTINGS,
) -> DataFrame:
    """Count, per series, forecast breaches that did not alert because the isolation forest did not flag them."""
    is_detected = F.coalesce(F.col("is_anomaly") | F.col("alerted"), F.lit(False))
    is_missed = is_breach() & ~is_detected
    is_below = F.col("rows_updated") < F.col("forecast_lower")
    return (
        predictions.dropna(subset=["rows_updated", "forecast_lower", "forecast_upper"])
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("checked"),
            F.count_if(is_missed).alias("missed"),
            F.count_if(is_missed & is_below).alias("missed_below"),
            F.count_if(is_missed & ~is_below).alias("missed_above"),
            F.count_if(is_missed & _is_fresh(as_of, settings)).alias("still_fresh"),
            F.max(F.when(is_missed, F.col("sync_time"))).alias("last_missed_sync"),
        )
        .filter(F.col("missed") > 0)
    )


def compute_rule_agreement(predictions: DataFrame, rule_alerts: DataFrame) -> DataFrame:
    """Measure, per connector, how often the isolation forest and volume rules flag the same scored syncs."""
    rule_flags = rule_alerts.select(*ROW_KEY, F.lit(True).alias("by_rule"))
    model_flagged = F.col("is_anomaly").eqNullSafe(True)
    rule_flagged = F.col("by_rule").isNotNull()
    return (
        predictions.filter(F.col("anomaly_score").isNotNull())
        .join(rule_flags, ROW_KEY, "left")
        .groupBy("connector_id")
        .agg(
            F.count("*").alias("compared"),
            F.count_if(model_flagged & rule_flagged).alias("both_flag"),
            F.count_if(model_flagged & ~rule_flagged).alias("model_only"),
            F.count_if(~model_flagged & rule_flagged).alias("rule_only"),
            F.count_if(~model_flagged & ~rule_flagged).alias("neither"),
            F.try_divide(
                F.count_if(model_flagged & rule_flagged),
                F.count_if(model_flagged | rule_flagged),
            ).alias("overlap"),
        )
    )


def compute_score_calibration(
    predictions: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS
) -> DataFrame:
    """Return each connector's share of low scores and its approximate score at the contamination quantile.

    That score, `cutoff`, is near 0 for a well-calibrated isolation forest.
    """
    score = F.col("anomaly_score")
    quantiles = F.percentile_approx(
        score, [settings.contamination, 0.5], QUANTILE_ACCURACY
    )
    return (
        predictions.filter(score.isNotNull())
        .groupBy("connector_id")
        .agg(
            F.count("*").alias("scored"),
            F.avg((score < 0).cast("int")).alias("share_negative"),
            F.avg((score < settings.reported_threshold).cast("int")).alias(
                "share_below_threshold"
            ),
            quantiles[0].alias("cutoff"),
            quantiles[1].alias("median_score"),
        )
    )
