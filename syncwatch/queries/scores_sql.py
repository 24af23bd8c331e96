"""DuckDB reference SQL for the score and prediction queries."""

from syncwatch.queries.common_sql import AS_OF
from syncwatch.queries.rules_sql import VOLUME_ALERT_REPLAY


def _format_integer_sql(value: str) -> str:
    """Build SQL formatting a double as an integer with commas, preserving negative zero."""
    digits = f"format('{{:,}}', round_even(abs({value}), 0)::HUGEINT)"
    return f"if(signbit({value}), '-', '') || {digits}"


_VERDICTS = f"""
SELECT *, coalesce(anomaly_score < 0, false) AS is_anomaly,
       if(anomaly_score IS NULL, NULL, least(greatest(0.5 - anomaly_score, 0), 1)) AS confidence,
       CASE WHEN forecast_value > 0 THEN (rows_updated - forecast_value) / forecast_value * 100
            WHEN forecast_value <= 0 THEN 0 END AS deviation_pct,
       coalesce(rows_updated < forecast_lower OR rows_updated > forecast_upper, false)
           AND forecast_value IS NOT NULL AS breach,
       is_anomaly OR breach AS is_alert,
       if(is_anomaly, [format('ML anomaly detected (score={{:.3f}}, confidence={{:.1f}}%)',
                              anomaly_score, confidence * 100)], [])
       || if(breach AND forecast_value + forecast_lower + forecast_upper IS NOT NULL,
             [format('Outside forecast bounds (actual={{:,}}, expected={{}} [{{}}–{{}}])',
                     rows_updated, {_format_integer_sql("forecast_value")},
                     {_format_integer_sql("forecast_lower")},
                     {_format_integer_sql("forecast_upper")})], []) AS alert_reasons
FROM (SELECT DISTINCT * FROM score_feed)
"""

SCORE_VERDICTS = f"""
SELECT score_id, connector_id, table_name, sync_time, is_anomaly, confidence, deviation_pct, breach,
       is_alert
FROM ({_VERDICTS})
"""

FLAGGED_PREDICTIONS = f"""
SELECT score_id, connector_id, table_name, sync_time, scored_at, rows_updated, alert_reasons
FROM ({_VERDICTS}) WHERE is_alert
"""

SCORING_RUN_COUNTS = f"""
SELECT scored_at, count(*) AS scored, count(DISTINCT (connector_id, table_name)) AS series,
       count(*) - count(anomaly_score) AS without_score,
       count(*) - count(forecast_value) AS without_forecast,
       count(*) FILTER (is_anomaly) AS anomalies, count(*) FILTER (breach) AS breaches,
       count(*) FILTER (is_alert) AS flagged
FROM ({_VERDICTS}) GROUP BY scored_at
"""

ANOMALY_SCORE_GAUGES = """
SELECT connector_id, table_name, sync_time, scored_at, anomaly_score,
       count(DISTINCT score_id) OVER series AS readings
FROM score_feed WHERE anomaly_score IS NOT NULL
WINDOW series AS (PARTITION BY connector_id, table_name)
QUALIFY row_number() OVER (series ORDER BY scored_at DESC, score_id DESC) = 1
"""

FORECAST_DEVIATION_GAUGES = f"""
SELECT connector_id, table_name, scored_at, rows_updated, forecast_value, deviation_pct
FROM ({_VERDICTS}) WHERE forecast_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY connector_id ORDER BY scored_at DESC, table_name DESC, score_id DESC) = 1
"""

PREDICTION_UPSERT = f"""
WITH writes AS (
    SELECT *, 0 AS phase FROM ml_predictions
    UNION ALL BY NAME
    SELECT *, false AS alerted, 1 AS phase FROM ({_VERDICTS})
)
SELECT connector_id, table_name, sync_time, scored_at,
       first_value(rows_updated) OVER (prediction ORDER BY phase, scored_at, score_id)
           AS rows_updated,
       anomaly_score, is_anomaly, forecast_value, forecast_lower, forecast_upper, alert_reasons,
       first_value(alerted) OVER (prediction ORDER BY phase, scored_at, score_id) AS alerted
FROM writes
WINDOW prediction AS (PARTITION BY connector_id, table_name, sync_time)
QUALIFY row_number() OVER (prediction ORDER BY phase DESC, scored_at DESC, score_id DESC) = 1
"""

PREDICTION_ACKNOWLEDGE = """
SELECT prediction_id, connector_id, table_name, sync_time, is_anomaly,
       if(first_fired_at IS NULL, p.alerted, true) AS alerted,
       first_fired_at IS NOT NULL AND p.alerted IS NOT TRUE AS newly_alerted, first_fired_at
FROM ml_predictions p LEFT JOIN (
    SELECT connector_id, table_name, sync_time, min(fired_at) AS first_fired_at
    FROM alert_log WHERE alert_type = 'ml_anomaly' GROUP BY ALL
) USING (connector_id, table_name, sync_time)
"""

PENDING_ML_ALERTS = f"""
SELECT connector_id, table_name, sync_time, scored_at, connector_id AS connector_name,
       'ml_anomaly' AS alert_type, 'ml_anomaly' AS issue, 'warning' AS severity,
       coalesce(list_aggregate(alert_reasons, 'string_agg', '; '), 'ML anomaly detected') AS reason,
       json_object('connector_id', connector_id, 'table_name', table_name,
                   'scored_at', strftime(scored_at, '%Y-%m-%dT%H:%M:%S.%gZ'),
                   'rows_updated', rows_updated, 'anomaly_score', anomaly_score,
                   'forecast_value', forecast_value, 'forecast_lower', forecast_lower,
                   'forecast_upper', forecast_upper,
                   'alert_reasons', alert_reasons)::VARCHAR AS details,
       {AS_OF} AS fired_at
FROM ml_predictions WHERE is_anomaly AND NOT alerted AND scored_at >= {AS_OF} - INTERVAL 2 HOUR
"""

UNDISPATCHED_FORECAST_BREACHES = f"""
SELECT connector_id, table_name, count(*) AS checked, count(*) FILTER (is_missed) AS missed,
       count(*) FILTER (is_missed AND rows_updated < forecast_lower) AS missed_below,
       missed - missed_below AS missed_above,
       count(*) FILTER (is_missed AND scored_at >= {AS_OF} - INTERVAL 2 HOUR) AS still_fresh,
       max(sync_time) FILTER (is_missed) AS last_missed_sync
FROM (
    SELECT *, (rows_updated < forecast_lower OR rows_updated > forecast_upper)
              AND is_anomaly IS NOT TRUE AND alerted IS NOT TRUE AS is_missed
    FROM ml_predictions WHERE rows_updated + forecast_lower + forecast_upper IS NOT NULL
)
GROUP BY connector_id, table_name HAVING missed > 0
"""

MODEL_RULE_AGREEMENT = f"""
SELECT connector_id, count(*) AS compared, count(*) FILTER (by_model AND by_rule) AS both_flag,
       count(*) FILTER (by_model AND NOT by_rule) AS model_only,
       count(*) FILTER (by_rule AND NOT by_model) AS rule_only,
       count(*) FILTER (NOT by_model AND NOT by_rule) AS neither,
       both_flag / nullif(both_flag + model_only + rule_only, 0) AS overlap
FROM (
    SELECT connector_id, is_anomaly IS TRUE AS by_model, issue IS NOT NULL AS by_rule
    FROM ml_predictions
    LEFT JOIN ({VOLUME_ALERT_REPLAY}) USING (connector_id, table_name, sync_time)
    WHERE anomaly_score IS NOT NULL
)
GROUP BY connector_id
"""
