"""DuckDB reference SQL for the export queries."""

from syncwatch.queries.alerts_sql import ALERT_DISPATCH_JOB, ALERT_UNION
from syncwatch.queries.common_sql import AS_OF
from syncwatch.queries.features_sql import (
    LATE_FEATURE_REPAIR,
    ON_TIME_FACTS,
    SYNC_FEATURES,
    TRAINING_WINDOW,
)
from syncwatch.queries.ingestion_sql import HISTORY_RESOLVE, LISTING_FLATTEN
from syncwatch.queries.models_sql import DAILY_TRAINING_JOB
from syncwatch.queries.scores_sql import PREDICTION_UPSERT

RELATIONAL_STORE_LOAD = TRAINING_WINDOW


def _metric_labels_sql(**labels: str) -> str:
    escape_template = (
        r"""replace(replace(replace({}, '\', '\\'), '"', '\"'), chr(10), '\n')"""
    )
    pairs = (
        f"""'{name}="' || {escape_template.format(expr)} || '"'"""
        for name, expr in labels.items()
    )
    return f"'{{' || concat_ws(',', {', '.join(pairs)}) || '}}'"


SERVICE_METRICS = f"""
WITH raised AS ({ALERT_UNION}), fired AS ({ALERT_DISPATCH_JOB}), listed AS ({LISTING_FLATTEN})
SELECT 'connectors_total' AS metric, '' AS labels, count(*)::DOUBLE AS value
FROM listed WHERE polled_at = {AS_OF} HAVING value > 0
UNION ALL
SELECT 'model_last_trained_timestamp', {_metric_labels_sql(connector_id="connector_id")}, epoch({AS_OF})
FROM ({DAILY_TRAINING_JOB}) WHERE model_type = 'forest' AND outcome = 'trained'
GROUP BY connector_id
UNION ALL
SELECT 'ingestion_errors_total', {_metric_labels_sql(connector_id="connector_id")}, count(*)
FROM listed JOIN ({HISTORY_RESOLVE}) USING (polled_at, connector_id)
WHERE outcome = 'failed' GROUP BY connector_id
UNION ALL
SELECT 'anomaly_score', {_metric_labels_sql(connector_id="connector_id", table="table_name")},
       last(anomaly_score ORDER BY scored_at, sync_time)
FROM ml_predictions WHERE anomaly_score IS NOT NULL GROUP BY connector_id, table_name
UNION ALL
SELECT 'forecast_deviation_pct', {_metric_labels_sql(connector_id="connector_id")},
       last(if(forecast_value > 0, (rows_updated - forecast_value) / forecast_value * 100, 0)
            ORDER BY scored_at, table_name, sync_time)
FROM ml_predictions WHERE rows_updated + forecast_value IS NOT NULL GROUP BY connector_id
UNION ALL
SELECT 'alerts_fired_total', {_metric_labels_sql(severity="severity", type="alert_type")}, count(*)
FROM (FROM alert_log UNION ALL BY NAME FROM fired) GROUP BY severity, alert_type
UNION ALL
SELECT 'alerts_suppressed_total', '', count(*) - (SELECT count(*) FROM fired) FROM raised
UNION ALL
SELECT 'connectors_' || gauged, '', (SELECT count(*) FROM raised WHERE issue = gauged)
FROM unnest(['broken', 'delayed', 'paused']) issues(gauged) WHERE EXISTS (FROM listed)
"""

_ROW_KEY = "connector_id, table_name, sync_time"

INCREMENTAL_EXPORT_JOB = f"""
WITH predictions AS (
    SELECT p.* REPLACE (if(logged, true, alerted) AS alerted)
    FROM ({PREDICTION_UPSERT}) p LEFT JOIN (
        SELECT DISTINCT {_ROW_KEY}, true AS logged FROM alert_log WHERE alert_type = 'ml_anomaly'
    ) USING ({_ROW_KEY})
    EXCEPT SELECT * EXCLUDE (prediction_id) FROM ml_predictions
)
SELECT 'features' AS dataset, {_ROW_KEY},
       if(o.rows_updated IS NULL, 'inserted', 'updated') AS change_kind, n.rows_updated, n.z_score
FROM ({SYNC_FEATURES}) n
LEFT JOIN ({ON_TIME_FACTS}) o USING ({_ROW_KEY}) LEFT JOIN ({LATE_FEATURE_REPAIR}) r USING ({_ROW_KEY})
WHERE r.change_kind IS NOT NULL OR n.connector_name IS DISTINCT FROM o.connector_name
   OR n.sync_frequency IS DISTINCT FROM o.sync_frequency
UNION ALL BY NAME
SELECT 'predictions' AS dataset, {_ROW_KEY},
       if(prediction_id IS NULL, 'inserted', 'updated') AS change_kind, p.rows_updated, p.scored_at,
       p.anomaly_score, p.alerted
FROM predictions p LEFT JOIN ml_predictions USING ({_ROW_KEY})
"""
