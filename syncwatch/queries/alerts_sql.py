"""DuckDB reference SQL for the alert queries."""

from syncwatch.queries.common_sql import AS_OF, latest_snapshots_sql
from syncwatch.queries.ingestion_sql import LISTING_FLATTEN, RESOLVED_HISTORIES
from syncwatch.queries.rules_sql import (
    VOLUME_ALERTS,
    health_alerts_sql,
    health_issues_sql,
    volume_alerts_sql,
)
from syncwatch.queries.scores_sql import PENDING_ML_ALERTS

CANDIDATES = "SELECT DISTINCT * FROM alert_candidates"

_ALERT_KEY = "connector_id, alert_type, issue"
_PRECEDENCE_ORDER = """
severity <> 'critical', scored_at DESC NULLS LAST, table_name NULLS LAST, candidate_id
"""


def cooldown_sql(candidates_sql: str, cooldown_minutes: int = 60) -> str:
    """Return SQL that adds a `fires` flag and the alert key's `last_fired_id` to each candidate."""
    return f"""
    WITH RECURSIVE turns AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY {_ALERT_KEY} ORDER BY fired_at, {_PRECEDENCE_ORDER}) AS turn
        FROM ({candidates_sql})
    ), firings({_ALERT_KEY}, turn, since) AS (
        SELECT {_ALERT_KEY}, turn, fired_at FROM turns WHERE turn = 1
        UNION ALL
        SELECT {_ALERT_KEY}, min(turns.turn), min(fired_at) FROM firings JOIN turns USING ({_ALERT_KEY})
        WHERE epoch_us(fired_at) - epoch_us(since) > {cooldown_minutes * 60_000_000}
        GROUP BY {_ALERT_KEY}
    )
    SELECT *, since IS NOT NULL AS fires,
           last_value(if(since IS NULL, NULL, candidate_id) IGNORE NULLS)
               OVER (PARTITION BY {_ALERT_KEY} ORDER BY turn) AS last_fired_id
    FROM turns LEFT JOIN firings USING ({_ALERT_KEY}, turn)
    """


def rule_alerts_sql(polled_at: str, as_of: str) -> str:
    """Return SQL for the health and volume alerts of the poll at `polled_at`, evaluated at `as_of`."""
    return f"""
    WITH listed AS MATERIALIZED (
        SELECT l.* REPLACE (coalesce(l.connector_name, l.connector_id) AS connector_name),
               {as_of} AS ingested_at, history
        FROM ({LISTING_FLATTEN}) l JOIN ({RESOLVED_HISTORIES}) USING (polled_at, connector_id)
        WHERE polled_at = {polled_at}
    )
    SELECT *, 1 AS source FROM ({health_alerts_sql("FROM listed")})
    UNION ALL BY NAME SELECT *, 2 AS source FROM ({volume_alerts_sql("FROM listed")})
    """


ALERT_UNION = f"""
WITH raised AS (
    FROM ({rule_alerts_sql(AS_OF, AS_OF)})
    UNION ALL BY NAME SELECT *, 3 AS source FROM ({PENDING_ML_ALERTS})
)
SELECT row_number() OVER (
           ORDER BY source, severity <> 'critical', scored_at DESC, connector_id, issue, table_name,
                    sync_time DESC, page_id, item_pos) AS dispatch_order,
       connector_id, connector_name, alert_type, issue, severity, reason, table_name, sync_time,
       scored_at
FROM raised
"""

ALERT_DISPATCH_JOB = f"""
SELECT {_ALERT_KEY}, connector_name, severity, reason, table_name, sync_time, {AS_OF} AS fired_at
FROM ({ALERT_UNION})
ANTI JOIN (FROM alert_log WHERE fired_at >= {AS_OF} - INTERVAL 60 MINUTE) USING ({_ALERT_KEY})
QUALIFY dispatch_order = min(dispatch_order) OVER (PARTITION BY {_ALERT_KEY})
"""

ALERT_DEDUP = f"""
SELECT candidate_id, {_ALERT_KEY}, severity, table_name, fired_at,
       CASE WHEN last_logged_at IS NOT NULL THEN 'logged'
            WHEN row_number() OVER (PARTITION BY {_ALERT_KEY}, fired_at ORDER BY {_PRECEDENCE_ORDER}) = 1
            THEN 'fired' ELSE 'repeat' END AS outcome,
       last_logged_at
FROM (
    SELECT *, (
        SELECT max(l.fired_at) FROM alert_log l
        WHERE l.connector_id = c.connector_id AND l.alert_type = c.alert_type AND l.issue = c.issue
          AND l.fired_at BETWEEN c.fired_at - INTERVAL 60 MINUTE AND c.fired_at) AS last_logged_at
    FROM ({CANDIDATES}) c
)
"""

ALERT_COOLDOWN_REPLAY = f"""
SELECT candidate_id, {_ALERT_KEY}, severity, table_name, fired_at,
       if(fires, 'fired', 'suppressed') AS outcome, if(fires, NULL, last_fired_id) AS suppressed_by
FROM ({cooldown_sql(CANDIDATES)})
"""

_COOLDOWN_SWEEP_UNION = " UNION ALL ".join(
    f"SELECT *, {minutes} AS window_minutes FROM ({cooldown_sql(CANDIDATES, minutes)})"
    for minutes in (30, 60, 120, 360, 720, 1440)
)

COOLDOWN_WINDOW_SWEEP = f"""
SELECT window_minutes, alert_type, count(*) AS candidates, count(*) FILTER (fires) AS fired,
       count(*) FILTER (NOT fires) AS suppressed,
       count(*) FILTER (NOT fires AND severity = 'critical') AS critical_suppressed,
       max(per_key) AS most_per_key
FROM (
    SELECT *, count(*) FILTER (fires) OVER (PARTITION BY window_minutes, {_ALERT_KEY}) AS per_key
    FROM ({_COOLDOWN_SWEEP_UNION})
)
GROUP BY ALL
"""

DISPATCH_COUNTS = f"""
SELECT *, (sum(fired) OVER so_far)::BIGINT AS fired_to_date,
       (sum(suppressed) OVER so_far)::BIGINT AS suppressed_to_date
FROM (
    SELECT fired_at::DATE AS fired_date, severity, alert_type, count(*) FILTER (fires) AS fired,
           count(*) FILTER (NOT fires) AS suppressed
    FROM ({cooldown_sql(CANDIDATES)}) GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY severity, alert_type ORDER BY fired_date)
"""

APPROX_NOISY_ALERT_KEYS = f"""
SELECT {_ALERT_KEY}, count(*) AS candidates, count(*) / sum(count(*)) OVER () AS share
FROM ({CANDIDATES}) GROUP BY {_ALERT_KEY} QUALIFY share >= 0.002
"""

ALERT_LOG_APPEND = f"""
WITH newest AS (SELECT max(fired_at) AS run FROM alert_candidates), appended AS (
    SELECT *, 'appended' AS origin, candidate_id AS source_id
    FROM (FROM alert_candidates WHERE fired_at = (FROM newest))
    ANTI JOIN (FROM alert_log WHERE fired_at >= (FROM newest) - INTERVAL 60 MINUTE) USING ({_ALERT_KEY})
    QUALIFY row_number() OVER (PARTITION BY {_ALERT_KEY} ORDER BY {_PRECEDENCE_ORDER}) = 1
)
SELECT origin, source_id, connector_id, connector_name, alert_type, issue, severity, reason,
       details, table_name, fired_at
FROM (FROM appended UNION ALL BY NAME SELECT *, 'stored' origin, alert_id source_id FROM alert_log)
"""

ALERT_DIGEST = f"""
SELECT fired_at, count(*) FILTER (alert_type = 'connector_health') AS health_alerts,
       count(*) FILTER (alert_type = 'row_anomaly') AS row_alerts,
       count(*) FILTER (alert_type <> 'ml_anomaly') AS rule_alerts,
       count(*) FILTER (alert_type = 'ml_anomaly') AS ml_alerts, rule_alerts + ml_alerts AS total,
       CASE WHEN total = 0 THEN '#22c55e'
            WHEN bool_or(alert_type <> 'ml_anomaly' AND severity = 'critical') THEN '#ef4444'
            ELSE '#f59e0b' END AS colour,
       if(total = 0, '[Provider] ✅ All connectors healthy',
          '[Provider] ⚠️ ' || total || ' issue(s) — action required') AS subject
FROM (SELECT fired_at FROM alert_candidates UNION SELECT {AS_OF})
LEFT JOIN ({CANDIDATES}) USING (fired_at)
GROUP BY fired_at
"""

_FIRED_AT_ISO = (
    "replace(strftime(fired_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"
)

_FORMATTED_ALERT_LOG = f"""
SELECT *, coalesce(connector_name, connector_id) AS name, coalesce(reason, '') AS detail,
       if(severity IN ('critical', 'warning'), '[' || upper(severity) || ']', '[ALERT]') AS label,
       CASE issue WHEN 'broken' THEN '💥' WHEN 'delayed' THEN '⏰' WHEN 'paused' THEN '⏸'
                  WHEN 'rescheduled' THEN '🔄' WHEN 'drop' THEN '📉' WHEN 'spike' THEN '📈'
                  WHEN 'zero' THEN '🚫' WHEN 'ml_anomaly' THEN '🤖' ELSE '⚠️' END AS icon,
       array_to_string([upper(word[1]) || lower(word[2:])
                        FOR word IN string_split(replace(alert_type, '_', ' '), ' ')], ' ') AS kind,
       {_FIRED_AT_ISO} AS time_text
FROM alert_log
"""

PUSH_OUTBOX = rf"""
SELECT alert_id,
       regexp_replace(label || ' Provider ' || upper(issue) || ': ' || name,
                      '[^\x00-\xFF]', '?', 'g') AS title,
       concat_ws(chr(10), icon || ' ' || kind, repeat('─', 40),
                 'Connector : ' || name || ' (' || connector_id || ')',
                 'Issue     : ' || upper(issue), 'Severity  : ' || upper(severity),
                 'Detail    : ' || detail, 'Time      : ' || time_text) AS body,
       CASE severity WHEN 'critical' THEN 'urgent' WHEN 'warning' THEN 'high'
                     ELSE 'default' END AS priority,
       'provider,' || issue AS tags
FROM ({_FORMATTED_ALERT_LOG})
"""


def _html_escape_sql(expr: str) -> str:
    escaped = (
        f"replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )
    return f"""replace(replace({escaped}, '"', '&quot;'), '''', '&#x27;')"""


def _html_field_sql(label: str, expr: str) -> str:
    return f"'<dt>{label}</dt><dd>' || {_html_escape_sql(expr)} || '</dd>'"


EMAIL_OUTBOX = f"""
SELECT alert_id, '[Provider] ' || label || ' ' || upper(issue) || ': ' || name AS subject,
       detail AS plain_body,
       CASE severity WHEN 'critical' THEN '#ef4444' WHEN 'warning' THEN '#f59e0b'
                     WHEN 'info' THEN '#22c55e' ELSE '#6b7280' END AS colour,
       icon,
       concat_ws(chr(10), '<html><body>',
                 '<h1 style="color:' || colour || '">' || icon || ' Provider alert</h1>', '<dl>',
                 {_html_field_sql("Connector", "name || ' (' || connector_id || ')'")},
                 {_html_field_sql("Issue", "upper(issue)")},
                 {_html_field_sql("Severity", "upper(severity)")},
                 {_html_field_sql("Detail", "detail")},
                 {_html_field_sql("Alert Type", "kind")},
                 {_html_field_sql("Time", "time_text")},
                 '</dl>', '</body></html>') AS html_body
FROM ({_FORMATTED_ALERT_LOG})
"""

DIGEST_OUTBOX = f"""
WITH placed AS (
    SELECT *, row_number() OVER (
               PARTITION BY fired_at ORDER BY alert_type <> 'connector_health', candidate_id) AS n,
           concat(coalesce(connector_name, connector_id), ': ', upper(issue), ' (', upper(severity),
                  '). ', reason) AS item
    FROM ({CANDIDATES}) WHERE alert_type <> 'ml_anomaly'
), listed AS (
    SELECT fired_at, (n + 99) // 100 AS part, list(candidate_id ORDER BY n) AS ids,
           string_agg('<li>' || {_html_escape_sql("item")} || '</li>', chr(10) ORDER BY n) AS items
    FROM placed GROUP BY ALL
)
SELECT fired_at, coalesce(part, 1)::INT AS part_no,
       (count(*) OVER (PARTITION BY fired_at))::INT AS parts, rule_alerts, ml_alerts, colour,
       subject, coalesce(ids, []) AS candidate_ids,
       concat_ws(chr(10), '<html><body>',
                 '<h1 style="color:' || colour || '">' || subject || '</h1>', '<dl>',
                 {_html_field_sql("Time", _FIRED_AT_ISO)},
                 {_html_field_sql("Rule alerts", "rule_alerts::VARCHAR")},
                 {_html_field_sql("Model alerts", "ml_alerts::VARCHAR")},
                 '</dl>', concat('<p>Part ', part_no, ' of ', parts, '</p>'),
                 concat('<ul>', items, '</ul>'), '</body></html>') AS html_body
FROM ({ALERT_DIGEST}) LEFT JOIN listed USING (fired_at)
"""

CONNECTOR_STATUS_BOARD = f"""
WITH volume AS ({VOLUME_ALERTS}), pending AS ({PENDING_ML_ALERTS}), board AS (
    SELECT connector_id, coalesce(connector_name, connector_id) AS connector_name, group_name,
           ingested_at AS last_seen_at, coalesce(array_to_string(issues, ','), '') AS health_issues,
           (SELECT count(*) FROM volume WHERE connector_id = s.connector_id) volume_alert_count,
           (SELECT count(*) FROM pending WHERE connector_id = s.connector_id) pending_model_alerts,
           (SELECT count(*) FROM alert_log WHERE connector_id = s.connector_id
               AND fired_at >= {AS_OF} - INTERVAL 24 HOUR) AS sent_last_day,
           (SELECT max(fired_at) FROM alert_log WHERE connector_id = s.connector_id) last_sent_at
    FROM ({health_issues_sql(latest_snapshots_sql())}) s LEFT JOIN connector_groups USING (group_id)
)
SELECT *, CASE
    WHEN contains(health_issues, 'broken')
      OR connector_id IN (SELECT connector_id FROM volume WHERE severity = 'critical') THEN 'red'
    WHEN health_issues = '' AND volume_alert_count + pending_model_alerts = 0 THEN 'green'
    ELSE 'amber' END AS light
FROM board
"""
