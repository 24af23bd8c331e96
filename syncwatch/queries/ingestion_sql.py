"""DuckDB reference SQL for the ingestion queries."""

from syncwatch.queries.common_sql import (
    AS_OF,
    HISTORY_TYPE,
    SNAPSHOTS,
    json_object,
    latest_snapshots_sql,
)


def parse_iso_timestamp_sql(expr: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp ending in Z or an offset, or else yields NULL."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


LISTING_FLATTEN = f"""
WITH pages AS (
    SELECT page_id, polled_at, json_extract({json_object("body")}, '$.data.items[*]') AS items
    FROM listing_pages WHERE http_status = 200
), items AS (
    SELECT page_id, polled_at, generate_subscripts(items, 1) - 1 AS item_pos, unnest(items) AS item
    FROM pages
)
SELECT page_id, item_pos::INT AS item_pos, polled_at, item ->> 'id' AS connector_id,
       item ->> 'group_id' AS group_id, item ->> 'service' AS service,
       item ->> 'schema' AS connector_name, (item ->> 'paused')::BOOLEAN AS paused,
       (item ->> 'sync_frequency')::INT AS sync_frequency,
       item ->> 'succeeded_at' AS succeeded_at, item ->> 'failed_at' AS failed_at,
       item ->> '$.status.sync_state' AS sync_state,
       item ->> '$.status.update_state' AS update_state
FROM items WHERE (item ->> 'id') <> ''
"""

LATEST_LISTINGS = f"""
SELECT * FROM ({LISTING_FLATTEN})
QUALIFY row_number() OVER (
    PARTITION BY polled_at, connector_id ORDER BY page_id DESC, item_pos DESC) = 1
"""

GROUP_CONNECTOR_COUNTS = f"""
WITH listed AS (SELECT * REPLACE (coalesce(group_id, '') AS group_id) FROM ({LATEST_LISTINGS})),
wanted AS (
    SELECT polled_at, g.group_id FROM listing_pages, connector_groups g
    UNION SELECT polled_at, group_id FROM listed
)
SELECT w.polled_at, w.group_id, g.group_name, g.group_id IS NOT NULL AS known,
       count(connector_id) AS connectors, count(*) FILTER (paused) AS paused_connectors,
       count(DISTINCT service) AS services
FROM wanted w
LEFT JOIN connector_groups g ON g.group_id = w.group_id
LEFT JOIN listed l ON l.polled_at = w.polled_at AND l.group_id = w.group_id
GROUP BY ALL
"""

SCHEMA_FALLBACK = f"""
WITH answers AS (
    SELECT response_id, polled_at, connector_id, map_entries(from_json(
        json_extract({json_object("body")}, '$.data.schemas'),
        '"MAP(VARCHAR, STRUCT(tables MAP(VARCHAR, STRUCT(rows_updated BIGINT))))"')) AS tree
    FROM (SELECT DISTINCT * FROM history_responses WHERE endpoint = 'schemas' AND http_status = 200)
), branches AS (
    SELECT * EXCLUDE (tree), generate_subscripts(tree, 1) AS i, unnest(tree) AS s FROM answers
), leaves AS (
    SELECT * EXCLUDE (s), s.key AS prefix,
           generate_subscripts(map_entries(s.value.tables), 1) AS j,
           unnest(map_entries(s.value.tables)) AS t
    FROM branches
)
SELECT response_id, prefix || '.' || t.key AS table_name, polled_at, connector_id,
       coalesce(t.value.rows_updated, 0) AS rows_updated
FROM leaves
QUALIFY row_number() OVER (PARTITION BY response_id, table_name ORDER BY i DESC, j DESC) = 1
"""

RESOLVED_HISTORIES = f"""
WITH attempts AS (
    SELECT *, {json_object("body")} AS doc FROM history_responses
    QUALIFY row_number() OVER (
        PARTITION BY polled_at, connector_id, endpoint ORDER BY response_id DESC) = 1
), stand_ins AS (
    SELECT response_id, json_array(json_object('status', 'SUCCESSFUL', 'data',
           json_group_object(table_name, json_object('rows_updated', rows_updated)))) AS stand_in
    FROM ({SCHEMA_FALLBACK}) GROUP BY ALL
), answers AS (
    SELECT *, from_json(CASE
        WHEN http_status IS DISTINCT FROM 200 THEN NULL
        WHEN endpoint = 'schemas' THEN stand_in
        WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data')
        ELSE json_extract(doc, '$.data.items') END, '{HISTORY_TYPE}')[:20] AS history
    FROM attempts LEFT JOIN stand_ins USING (response_id)
), decisions AS (
    SELECT *, CASE
        WHEN http_status IS NULL OR (http_status = 200 AND doc IS NULL) THEN 'failed'
        WHEN endpoint <> 'schemas' AND http_status NOT IN (200, 400, 404) THEN 'failed'
        WHEN len(history) > 0 THEN 'resolved' END AS decision
    FROM answers WHERE decision IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY polled_at, connector_id
        ORDER BY endpoint = 'schemas', endpoint = 'connector-history') = 1
)
SELECT polled_at, connector_id, connector_name, coalesce(decision, 'empty') AS outcome,
       endpoint, response_id, http_status, if(decision IS NULL, [], history) AS history
FROM ({LATEST_LISTINGS}) LEFT JOIN decisions USING (polled_at, connector_id)
"""

HISTORY_RESOLVE = f"""
SELECT polled_at, connector_id, outcome, endpoint, response_id, len(history)::INT AS entries,
       history[1].status AS newest_status
FROM ({RESOLVED_HISTORIES})
"""

INGESTION_SUMMARY = f"""
SELECT polled_at, strftime(polled_at, '%Y/%m/%d/%H') AS hour_path,
       count(connector_id) AS total, count(DISTINCT connector_id) AS connectors,
       count(*) FILTER (outcome <> 'failed') AS succeeded,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'empty') AS empty_histories,
       count(*) FILTER (outcome = 'resolved' AND endpoint = 'schemas') AS from_schemas,
       count(*) FILTER (outcome = 'failed') = 0 AS ok
FROM (SELECT DISTINCT polled_at FROM listing_pages)
LEFT JOIN ({LISTING_FLATTEN}) USING (polled_at)
LEFT JOIN ({HISTORY_RESOLVE}) USING (polled_at, connector_id)
GROUP BY polled_at
"""

INGESTION_ERRORS = f"""
SELECT connector_id, count(*) OVER polls AS polls,
       count(*) FILTER (outcome = 'failed') OVER polls AS errors,
       min(polled_at) FILTER (outcome = 'failed') OVER polls AS first_failed_at,
       polled_at AS last_failed_at, endpoint AS last_endpoint, http_status AS last_http_status,
       polled_at = max(polled_at) OVER polls AS still_failing
FROM ({RESOLVED_HISTORIES})
WINDOW polls AS (PARTITION BY connector_id)
QUALIFY polled_at = max(polled_at) FILTER (outcome = 'failed') OVER polls
"""

_TABLE_STATS_COUNT = (
    "coalesce(list_sum([cardinality(e.data) FOR e IN history]), 0)::BIGINT"
)

INGEST_SNAPSHOTS_JOB = f"""
SELECT strftime(polled_at, '%Y-%m-%d-%H') AS dt, connector_id,
       strftime(polled_at, '%Y/%m/%d/%H/') || connector_id || '.json' AS object_key,
       polled_at AS ingested_at, connector_name, len(history)::INT AS entries,
       history[1].status AS newest_status, {_TABLE_STATS_COUNT} AS table_stats,
       coalesce(list_sum([t.rows_updated FOR t IN flatten([map_values(e.data) FOR e IN history])]),
                0)::BIGINT AS rows_updated_sum
FROM ({RESOLVED_HISTORIES}) WHERE outcome <> 'failed'
QUALIFY row_number() OVER (PARTITION BY dt, connector_id ORDER BY polled_at DESC) = 1
"""

PARSED_FILES = f"""
SELECT object_key, replace(object_key[:13], '/', '-') AS dt, modified_at, payload,
       doc ->> '$.connector.id' AS connector_id, doc ->> '$.connector.schema' AS connector_name,
       (doc ->> '$.connector.sync_frequency')::INT AS sync_frequency,
       (doc ->> '$.connector.paused')::BOOLEAN AS paused,
       doc ->> '$.connector.status.sync_state' AS sync_state,
       {parse_iso_timestamp_sql("(doc ->> 'ingested_at')")} AS ingested_at,
       from_json(json_extract(doc, '$.history'), '{HISTORY_TYPE}') AS history,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(connector_id, '') = '' THEN 'no_id'
            WHEN ingested_at IS NULL THEN 'bad_time'
            ELSE 'ok' END AS verdict
FROM (SELECT *, {json_object("payload")} AS doc FROM snapshot_files)
"""

SNAPSHOT_FILE_SCAN = f"""
WITH files AS ({PARSED_FILES})
SELECT object_key, dt, verdict, connector_id, connector_name, sync_frequency, paused, sync_state,
       ingested_at, coalesce(len(history), 0)::INT AS entries, {_TABLE_STATS_COUNT} AS table_stats
FROM files WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT object_key, dt, verdict FROM files WHERE verdict <> 'ok'
"""

HISTORY_EXPLODE = f"""
WITH snapshots AS ({SNAPSHOTS}), entries AS (
    SELECT snapshot_id, (generate_subscripts(history, 1) - 1)::INT AS history_pos,
           unnest(history) AS e
    FROM snapshots
), counts AS (SELECT snapshot_id, history_pos, unnest(map_entries(e.data)) AS t FROM entries)
SELECT snapshot_id, connector_id, ingested_at, connector_name, history_pos, e.status, e.sync_time,
       t.key AS table_name, t.value.rows_updated, t.value.rows_inserted
FROM snapshots
LEFT JOIN entries USING (snapshot_id)
LEFT JOIN counts USING (snapshot_id, history_pos)
"""

CONNECTOR_METADATA_UPSERT = f"""
WITH changes AS (
    SELECT s.connector_id, s.connector_name, s.service, s.sync_frequency,
           coalesce(s.paused, false) AS paused, s.ingested_at AS last_seen_at,
           {AS_OF} AS updated_at, if(m.connector_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM ({latest_snapshots_sql()}) s LEFT JOIN connector_metadata m ON m.connector_id = s.connector_id
    WHERE m.last_seen_at IS NULL OR m.last_seen_at < s.ingested_at
)
SELECT * FROM changes
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM connector_metadata ANTI JOIN changes USING (connector_id)
"""
