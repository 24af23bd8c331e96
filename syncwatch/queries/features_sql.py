"""DuckDB reference SQL for the feature queries."""

from syncwatch.queries.common_sql import FACTS, LOOKBACK_START, SNAPSHOTS
from syncwatch.queries.ingestion_sql import PARSED_FILES, parse_iso_timestamp_sql

_MODEL_FEATURE_COLUMNS = """rows_updated, rows_pct_change, z_score, rolling_mean_7d, rolling_std_7d,
    rolling_mean_30d, rolling_std_30d, rows_lag1, rows_lag2, rows_lag3,
    day_of_week, hour_of_day, is_weekend"""


def features_sql(facts_query: str, series_key: str = "connector_id, table_name") -> str:
    """Build SQL that computes features from `facts_query`, partitioned by `series_key`."""
    return f"""
    SELECT {series_key}, sync_time, connector_name, sync_frequency, rows_updated,
           lag(rows_updated, 1, 0) OVER past AS rows_lag1,
           lag(rows_updated, 2, 0) OVER past AS rows_lag2,
           lag(rows_updated, 3, 0) OVER past AS rows_lag3,
           rows_updated - lag(rows_updated, 1, rows_updated) OVER past AS rows_delta,
           if(rows_lag1 > 0, rows_delta / nullif(rows_lag1, 0) * 100, 0) AS rows_pct_change,
           coalesce(avg(rows_updated) OVER last_7, 0) AS rolling_mean_7d,
           coalesce(stddev_samp(rows_updated) OVER last_7, 0) AS rolling_std_7d,
           min(rows_updated) OVER last_7 AS rolling_min_7d,
           max(rows_updated) OVER last_7 AS rolling_max_7d,
           coalesce(avg(rows_updated) OVER last_30, 0) AS rolling_mean_30d,
           coalesce(stddev_samp(rows_updated) OVER last_30, 0) AS rolling_std_30d,
           coalesce((rows_updated - rolling_mean_30d) / nullif(rolling_std_30d, 0), 0) AS z_score,
           (dayofweek(sync_time) + 1)::INT AS day_of_week, hour(sync_time)::INT AS hour_of_day,
           (isodow(sync_time) >= 6)::INT AS is_weekend, weekofyear(sync_time)::INT AS week_of_year
    FROM ({facts_query})
    WINDOW past AS (PARTITION BY {series_key} ORDER BY sync_time),
           last_7 AS (past ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           last_30 AS (past ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    """


def _deduplicate_reports_sql(
    reports_query: str, series_key: str = "connector_id, table_name"
) -> str:
    return f"""
    SELECT * FROM ({reports_query})
    QUALIFY row_number() OVER (PARTITION BY {series_key}, sync_time
        ORDER BY ingested_at DESC, object_key IS NULL, history_pos, object_key DESC) = 1
    """


_FILE_REPORTS = f"""
SELECT dt, connector_id, t.key AS table_name,
       coalesce({parse_iso_timestamp_sql("e.sync_time")}, ingested_at) AS sync_time, connector_name,
       sync_frequency, coalesce(t.value.rows_updated, t.value.rows_inserted, 0) AS rows_updated,
       ingested_at, history_pos, object_key
FROM (
    SELECT *, unnest(map_entries(e.data)) AS t
    FROM (
        SELECT * EXCLUDE (history, payload), generate_subscripts(history, 1) AS history_pos,
               unnest(history) AS e
        FROM ({PARSED_FILES}) WHERE verdict = 'ok'
    )
    WHERE e.status = 'SUCCESSFUL'
)
"""

SNAPSHOT_SYNC_FACTS = f"""
WITH entries AS (
    SELECT * EXCLUDE (history), generate_subscripts(history, 1) AS history_pos, unnest(history) AS e
    FROM ({SNAPSHOTS})
), sightings AS (
    SELECT *, t.key AS table_name, t.value.rows_updated, t.value.rows_inserted,
           coalesce(e.sync_time, ingested_at) AS sync_time
    FROM (SELECT *, unnest(map_entries(e.data)) AS t FROM entries WHERE e.status = 'SUCCESSFUL')
)
SELECT connector_id, table_name, sync_time, connector_name, sync_frequency,
       coalesce(rows_updated, rows_inserted, 0) AS rows_updated, snapshot_id,
       count(*) OVER fact AS sightings
FROM sightings
WINDOW fact AS (PARTITION BY connector_id, table_name, sync_time)
QUALIFY row_number() OVER (fact ORDER BY ingested_at DESC, history_pos, snapshot_id DESC) = 1
"""

SYNC_FACT_DEDUP = f"""
SELECT connector_id, table_name, sync_time, record_id, ingested_at, connector_name, sync_frequency,
       rows_updated, reports, restated
FROM ({FACTS}) JOIN (
    SELECT connector_id, table_name, sync_time, count(DISTINCT record_id) AS reports,
           count(DISTINCT coalesce(rows_updated, 0)) > 1 AS restated
    FROM sync_records WHERE sync_status = 'SUCCESSFUL' GROUP BY ALL
) USING (connector_id, table_name, sync_time)
"""

SYNC_FEATURES = features_sql(FACTS)

LATEST_FEATURES = f"""
SELECT * FROM ({SYNC_FEATURES})
QUALIFY sync_time = max(sync_time) OVER (PARTITION BY connector_id, table_name)
"""

_HOURLY_SERIES_KEY = "dt, connector_id, table_name"
HOURLY_FEATURE_JOB = features_sql(
    _deduplicate_reports_sql(_FILE_REPORTS, _HOURLY_SERIES_KEY), _HOURLY_SERIES_KEY
)

SNAPSHOT_FILE_FEATURES = features_sql(_deduplicate_reports_sql(_FILE_REPORTS))

FEATURE_STORE_UPSERT = features_sql(
    _deduplicate_reports_sql(f"({FACTS}) UNION ALL BY NAME ({_FILE_REPORTS})")
)

MERGED_LATEST_FEATURES = f"""
SELECT * FROM ({FEATURE_STORE_UPSERT})
QUALIFY sync_time = max(sync_time) OVER (PARTITION BY connector_id, table_name)
"""

ON_TIME_FACTS = f"""
WITH sync_records AS (
    SELECT * FROM main.sync_records WHERE ingested_at <= sync_time + INTERVAL 24 HOUR
) {FACTS}
"""

LATE_FEATURE_REPAIR = f"""
SELECT connector_id, table_name, sync_time,
       CASE WHEN o.rows_updated IS NULL THEN 'inserted'
            WHEN o.rows_updated <> n.rows_updated THEN 'restated'
            WHEN bool_or(o.rows_updated IS DISTINCT FROM n.rows_updated) OVER last_30
            THEN 'follower' END AS change_kind,
       o.rows_updated AS old_rows_updated, n.rows_updated, n.rows_lag1, n.rolling_mean_30d,
       o.z_score AS old_z_score, n.z_score
FROM ({SYNC_FEATURES}) n
LEFT JOIN ({features_sql(ON_TIME_FACTS)}) o USING (connector_id, table_name, sync_time)
WINDOW last_30 AS (PARTITION BY connector_id, table_name ORDER BY sync_time
                   ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY change_kind IS NOT NULL
"""

TRAINING_WINDOW = f"""
SELECT connector_id, table_name, sync_time, connector_name, {_MODEL_FEATURE_COLUMNS}
FROM ({SYNC_FEATURES}) WHERE sync_time >= {LOOKBACK_START}
"""

_SCALED_FEATURES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER series) / nullif(stddev_pop({name}) OVER series, 0), 0)"
    f" AS {name}"
    for name in map(str.strip, _MODEL_FEATURE_COLUMNS.split(","))
)

FEATURE_STANDARDIZE = f"""
SELECT connector_id, table_name, sync_time,
       if(abs(COLUMNS(* EXCLUDE (connector_id, table_name, sync_time))) < 1e-9, 0,
          COLUMNS(* EXCLUDE (connector_id, table_name, sync_time)))
FROM (
    SELECT connector_id, table_name, sync_time, {_SCALED_FEATURES}
    FROM ({TRAINING_WINDOW})
    WINDOW series AS (PARTITION BY connector_id, table_name)
    QUALIFY count(*) OVER series >= 30
)
"""

TRAINING_ELIGIBILITY = f"""
SELECT connector_id,
       count(DISTINCT table_name) FILTER (recent_facts >= 30) AS forests_eligible,
       count(DISTINCT table_name) FILTER (recent_facts BETWEEN 1 AND 29) AS forests_skipped,
       count(DISTINCT table_name) FILTER (recent_facts = 0) AS series_idle,
       count(*) FILTER (recent AND recent_facts >= 30) AS training_rows,
       count(DISTINCT sync_time) FILTER (recent) AS forecast_points,
       forecast_points >= 30 AS forecast_eligible
FROM (
    SELECT *, sync_time >= {LOOKBACK_START} AS recent,
           count(*) FILTER (recent) OVER (PARTITION BY connector_id, table_name) AS recent_facts
    FROM ({FACTS})
)
GROUP BY connector_id
"""

CONNECTOR_TOTALS = f"""
SELECT connector_id, sync_time, count(*) AS table_count,
       count(*) FILTER (rows_updated = 0) AS zero_tables, sum(rows_updated)::BIGINT AS rows_total
FROM ({FACTS}) GROUP BY ALL
"""

CALENDAR_VOLUME_PROFILE = f"""
SELECT connector_id, (dayofweek(sync_time) + 1)::INT AS day_of_week,
       hour(sync_time)::INT AS hour_of_day, (isodow(sync_time) >= 6)::INT AS is_weekend,
       count(*) AS syncs, avg(rows_total) AS mean_total, min(rows_total) AS min_total,
       max(rows_total) AS max_total,
       avg(rows_total) / max(overall) FILTER (overall > 0) AS seasonal_index
FROM (SELECT *, avg(rows_total) OVER (PARTITION BY connector_id) overall FROM ({CONNECTOR_TOTALS}))
GROUP BY ALL
"""
