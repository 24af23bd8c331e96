"""DuckDB reference SQL for the connector health and volume queries."""

from syncwatch.queries.common_sql import (
    AS_OF,
    FACTS,
    SNAPSHOTS,
    latest_snapshots_sql,
    elapsed_units_sql,
)

_BROKEN_STATES = "('error', 'broken', 'incomplete', 'failed')"
_TRIAL_BROKEN_STATES = "('degraded', 'auth_expired', 'error', 'broken', 'failed')"
_PCT_CHANGE = "(current_rows - previous_rows) / nullif(previous_rows, 0) * 100"


def _parse_connector_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z*"
    parsed = f"try_cast(rtrim({column}, 'Z') || '+00' AS TIMESTAMPTZ)"
    return f"if(regexp_full_match({column}, '{pattern}'), {parsed}, NULL)"


def _normalize_connectors_sql(connectors: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce(connector_name, connector_id) AS connector_name,
                      coalesce(lower(sync_state), '') AS sync_state,
                      coalesce(lower(update_state), '') AS update_state,
                      coalesce(paused, false) AS paused),
           {_parse_connector_timestamp_sql("succeeded_at")} AS success_time,
           {_parse_connector_timestamp_sql("failed_at")} AS failure_time,
           {elapsed_units_sql("failure_time", "ingested_at", 3600)} AS hours_failing,
           {elapsed_units_sql("success_time", "ingested_at", 60)} AS minutes_since_success,
           coalesce(nullif(succeeded_at, ''), 'never') AS last_success
    FROM ({connectors})
    """


def health_alerts_sql(connectors: str) -> str:
    """Build SQL with one row per flattened connector row and issue, with severity and reason."""
    return f"""
    WITH cleaned AS ({_normalize_connectors_sql(connectors)}), issues AS (
        SELECT *, CASE WHEN sync_state IN {_BROKEN_STATES} OR update_state IN {_BROKEN_STATES} THEN 'broken'
                       WHEN paused OR sync_state = 'paused' THEN 'paused'
                       WHEN sync_state = 'rescheduled' THEN 'rescheduled' END AS issue
        FROM cleaned WHERE issue IS NOT NULL
        UNION ALL
        SELECT *, 'delayed' FROM cleaned
        WHERE sync_frequency <> 0 AND NOT paused AND sync_state NOT IN {_BROKEN_STATES}
          AND ingested_at > success_time + to_minutes(2 * sync_frequency::BIGINT)
    )
    SELECT *, 'connector_health' AS alert_type,
           if(issue = 'broken', 'critical', 'warning') AS severity,
           CASE issue
               WHEN 'broken' THEN concat('Connector in ''', sync_state, '''',
                   ' (failing ~' || hours_failing || 'h)', '. Last success: ', last_success)
               WHEN 'paused' THEN 'Connector paused. Last sync: ' || last_success
               WHEN 'rescheduled' THEN 'Sync rescheduled by Provider. Last sync: ' || last_success
               ELSE format('Last sync {{}} min ago; expected every {{}} min',
                           minutes_since_success, sync_frequency) END AS reason
    FROM issues
    """


def _latest_sync_pairs_sql(snapshots: str) -> str:
    def row_count_sql(sync_column: str) -> str:
        counts = f"{sync_column}[table_name]"
        return f"coalesce(nullif({counts}.rows_updated, 0), nullif({counts}.rows_inserted, 0), 0)"

    return f"""
    WITH usable AS (
        SELECT * EXCLUDE (history), [e.data FOR e IN history[:5]
            IF upper(e.status) = 'SUCCESSFUL' AND cardinality(e.data) > 0] AS syncs
        FROM ({snapshots})
    ), pairs AS (
        SELECT * EXCLUDE (syncs), syncs[1] AS newer, syncs[2] AS older,
               unnest(list_distinct(map_keys(syncs[1]) || map_keys(syncs[2]))) AS table_name
        FROM usable WHERE len(syncs) >= 2
    )
    SELECT * EXCLUDE (newer, older),
           CASE WHEN NOT map_contains(older, table_name) THEN 'current_only'
                WHEN NOT map_contains(newer, table_name) THEN 'previous_only'
                ELSE 'both' END AS presence,
           {row_count_sql("older")} AS previous_rows, {row_count_sql("newer")} AS current_rows,
           current_rows - previous_rows AS rows_delta, {_PCT_CHANGE} AS pct_change
    FROM pairs
    """


def _volume_rules_sql(sync_pairs: str) -> str:
    return f"""
    SELECT *, 'row_anomaly' AS alert_type,
           CASE WHEN current_rows = 0 AND previous_rows > 0 THEN 'zero'
                WHEN pct_change <= -20 THEN 'drop'
                WHEN pct_change >= 200 THEN 'spike' END AS issue,
           if(pct_change <= -50, 'critical', 'warning') AS severity,
           CASE issue WHEN 'zero' THEN format('Rows dropped to ZERO (was {{:,}})', previous_rows)
                      WHEN 'drop' THEN format('Row count dropped {{:.1f}}%', -pct_change)
                      ELSE format('Row count spiked +{{:.1f}}%', pct_change) END AS reason
    FROM ({sync_pairs}) WHERE issue IS NOT NULL
    """


def volume_alerts_sql(snapshots: str) -> str:
    """Build SQL with one row per volume alert derived from each snapshot's sync history."""
    return _volume_rules_sql(_latest_sync_pairs_sql(snapshots))


CONNECTOR_STALENESS = f"""
SELECT snapshot_id, connector_id, connector_name, sync_state, update_state, paused,
       success_time AS succeeded_at, failure_time AS failed_at, hours_failing, minutes_since_success
FROM ({_normalize_connectors_sql(SNAPSHOTS)})
"""

BROKEN_STATE_MATCH = f"""
SELECT snapshot_id, connector_id, ingested_at, sync_state, update_state,
       sync_state IN {_TRIAL_BROKEN_STATES} OR update_state IN {_TRIAL_BROKEN_STATES} AS by_setting,
       sync_state IN {_BROKEN_STATES} OR update_state IN {_BROKEN_STATES} AS by_default
FROM ({_normalize_connectors_sql(SNAPSHOTS)}) WHERE by_setting OR by_default
"""

HEALTH_ALERTS = f"""
SELECT snapshot_id, issue, connector_id, connector_name, ingested_at, severity, reason
FROM ({health_alerts_sql(SNAPSHOTS)})
"""


def health_issues_sql(snapshots: str) -> str:
    """Build SQL that adds a sorted list of health `issues` to each snapshot."""
    return f"""
    SELECT * REPLACE (coalesce(issues, []) AS issues)
    FROM ({snapshots}) LEFT JOIN (
        SELECT snapshot_id, list(issue ORDER BY issue) AS issues FROM ({HEALTH_ALERTS}) GROUP BY ALL
    ) USING (snapshot_id)
    """


HEALTH_EPISODES = f"""
WITH runs AS (
    SELECT connector_id, ingested_at, issues
    FROM ({health_issues_sql(latest_snapshots_sql("connector_id, ingested_at"))})
), sightings AS (
    SELECT *, (
        SELECT min(later.ingested_at) FROM runs later
        WHERE later.connector_id = seen.connector_id AND later.ingested_at > seen.ingested_at
          AND NOT list_contains(later.issues, seen.issue)) AS resolved_at
    FROM (SELECT connector_id, ingested_at, unnest(issues) AS issue FROM runs) seen
)
SELECT connector_id, issue, min(ingested_at) AS started_at, max(ingested_at) AS last_seen_at,
       resolved_at, count(*) AS snapshots,
       {elapsed_units_sql("started_at", "coalesce(resolved_at, last_seen_at)", 60)} AS duration_minutes
FROM sightings GROUP BY connector_id, issue, resolved_at
"""

FLEET_HEALTH = f"""
SELECT date_trunc('hour', ingested_at) AS hour_start, count(*) AS connectors,
       count(*) FILTER ('broken' IN issues) AS broken,
       count(*) FILTER ('paused' IN issues) AS paused,
       count(*) FILTER ('rescheduled' IN issues) AS rescheduled,
       count(*) FILTER ('delayed' IN issues) AS delayed,
       count(*) FILTER (len(issues) = 0) AS healthy
FROM ({health_issues_sql(latest_snapshots_sql("connector_id, date_trunc('hour', ingested_at)"))})
GROUP BY ALL
"""

SYNC_DELAY_REPLAY = f"""
WITH gaps AS (
    SELECT connector_id, sync_time AS last_success_at, max(sync_frequency) AS sync_frequency,
           lead(sync_time) OVER (PARTITION BY connector_id ORDER BY sync_time) AS next_success_at,
           coalesce(next_success_at, date_trunc('day', {AS_OF})) AS gap_end
    FROM ({FACTS}) GROUP BY connector_id, sync_time
)
SELECT connector_id, last_success_at, next_success_at,
       last_success_at + to_minutes(2 * sync_frequency::BIGINT) AS delayed_from, sync_frequency,
       {elapsed_units_sql("last_success_at", "gap_end", 60)} AS gap_minutes
FROM gaps WHERE sync_frequency > 0 AND gap_end > delayed_from
"""

SYNC_PAIR_DIFF = f"""
SELECT snapshot_id, table_name, connector_id, presence, previous_rows, current_rows, rows_delta,
       pct_change
FROM ({_latest_sync_pairs_sql(SNAPSHOTS)})
"""

VOLUME_ALERTS = f"""
SELECT connector_id, table_name, coalesce(connector_name, connector_id) AS connector_name, issue,
       severity, previous_rows, current_rows, pct_change, reason,
       json_object('table', table_name, 'previous', previous_rows, 'current', current_rows,
                   'pct_change', pct_change)::VARCHAR AS details
FROM ({volume_alerts_sql(latest_snapshots_sql())})
"""

_CONSECUTIVE_PAIRS = f"""
WITH facts AS (
    SELECT *, dense_rank() OVER (PARTITION BY connector_id ORDER BY sync_time) AS turn
    FROM ({FACTS})
), syncs AS (
    SELECT connector_id, turn, sync_time,
           lag(sync_time) OVER (PARTITION BY connector_id ORDER BY turn) AS previous_sync_time
    FROM facts GROUP BY connector_id, turn, sync_time
), pairs AS (
    SELECT connector_id, table_name, turn,
           coalesce(older, 0) AS previous_rows, coalesce(newer, 0) AS current_rows
    FROM (SELECT connector_id, table_name, turn, rows_updated AS newer FROM facts)
    FULL JOIN (SELECT connector_id, table_name, turn + 1 AS turn, rows_updated AS older FROM facts)
    USING (connector_id, table_name, turn)
)
SELECT *, {_PCT_CHANGE} AS pct_change FROM pairs JOIN syncs USING (connector_id, turn)
WHERE turn > 1
"""

VOLUME_ALERT_REPLAY = f"""
SELECT connector_id, table_name, sync_time, previous_sync_time, issue, severity, previous_rows,
       current_rows, pct_change
FROM ({_volume_rules_sql(_CONSECUTIVE_PAIRS)})
"""

VOLUME_THRESHOLD_SWEEP = f"""
WITH settings AS (
    SELECT * FROM unnest([10, 20, 30, 50]) d(drop_pct), unnest([100, 200, 400]) s(spike_pct),
                  unnest([true, false]) z(zero_rule)
), verdicts AS (
    SELECT *, CASE WHEN zero_rule AND current_rows = 0 AND previous_rows > 0 THEN 'zero'
                   WHEN pct_change <= -drop_pct THEN 'drop'
                   WHEN pct_change >= spike_pct THEN 'spike' END AS issue
    FROM settings LEFT JOIN ({_CONSECUTIVE_PAIRS}) ON true
)
SELECT drop_pct, spike_pct, zero_rule, count(*) FILTER (issue = 'zero') AS zero_alerts,
       count(*) FILTER (issue = 'drop') AS drop_alerts,
       count(*) FILTER (issue = 'spike') AS spike_alerts,
       count(*) FILTER (issue = 'zero' OR issue = 'drop' AND pct_change <= -50) AS critical_alerts,
       count(DISTINCT connector_id) FILTER (issue IS NOT NULL) AS connectors_alerted
FROM verdicts GROUP BY ALL
"""
