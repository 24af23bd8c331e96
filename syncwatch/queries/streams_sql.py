"""DuckDB reference SQL for the streaming queries. Results are independent of batch boundaries."""

from syncwatch.queries.alerts_sql import CANDIDATES, cooldown_sql
from syncwatch.queries.common_sql import FACTS, SNAPSHOTS, latest_snapshots_sql
from syncwatch.queries.features_sql import SNAPSHOT_FILE_FEATURES, SYNC_FEATURES
from syncwatch.queries.rules_sql import (
    health_alerts_sql,
    health_issues_sql,
    volume_alerts_sql,
)
from syncwatch.queries.scores_sql import PREDICTION_UPSERT

STREAM_SNAPSHOT_FEATURES = SNAPSHOT_FILE_FEATURES
STREAM_LATE_FEATURES = SYNC_FEATURES
STREAM_PREDICTION_UPSERT = PREDICTION_UPSERT

STREAM_CONNECTOR_TOTALS = f"""
SELECT connector_id, sync_time::DATE AS sync_date, count(*) AS facts,
       count(DISTINCT sync_time) AS syncs, sum(rows_updated)::BIGINT AS rows_total,
       max(sync_time) AS last_sync_time
FROM ({FACTS}) GROUP BY ALL
"""

STREAM_CONNECTOR_HEALTH = f"""
SELECT *, lag(changed_at) OVER (PARTITION BY connector_id ORDER BY changed_at) AS previous_since
FROM (
    SELECT connector_id, ingested_at AS changed_at, snapshot_id,
           if(len(issues) = 0, 'healthy', array_to_string(issues, ',')) AS health,
           lag(health) OVER (PARTITION BY connector_id ORDER BY ingested_at) AS previous_health
    FROM ({health_issues_sql(latest_snapshots_sql("connector_id, ingested_at"))})
    QUALIFY health IS DISTINCT FROM previous_health
)
"""

_RULE_CANDIDATES = f"""
SELECT connector_id, alert_type, issue, ingested_at AS fired_at, snapshot_id AS candidate_id,
       coalesce(connector_name, connector_id) AS connector_name, severity, reason, table_name,
       NULL::TIMESTAMPTZ AS scored_at
FROM (({health_alerts_sql(SNAPSHOTS)}) UNION ALL BY NAME ({volume_alerts_sql(SNAPSHOTS)}))
"""

STREAM_RULE_ALERTS = f"""
SELECT connector_id, alert_type, issue, fired_at, candidate_id AS snapshot_id, connector_name,
       severity, reason, table_name
FROM ({cooldown_sql(_RULE_CANDIDATES)}) WHERE fires
"""

STREAM_ALERT_COOLDOWN = f"""
SELECT candidate_id, connector_id, alert_type, issue, severity, table_name, fired_at,
       connector_name, reason
FROM ({cooldown_sql(CANDIDATES)}) WHERE fires
"""
