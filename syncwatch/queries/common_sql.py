"""Shared DuckDB SQL fragments. Each input table is exposed as a view of the same name."""

AS_OF = "TIMESTAMPTZ '2025-03-10 23:45:00+00'"
LOOKBACK_START = f"({AS_OF} - INTERVAL 90 DAY)"

FACTS = """
SELECT connector_id, table_name, sync_time, connector_name, sync_frequency,
       coalesce(rows_updated, 0) AS rows_updated, ingested_at, record_id
FROM sync_records
WHERE sync_status = 'SUCCESSFUL'
QUALIFY row_number() OVER (
    PARTITION BY connector_id, table_name, sync_time ORDER BY ingested_at DESC, record_id DESC) = 1
"""

SNAPSHOTS = """
SELECT snapshot_id, connector_id, ingested_at, connector.group_id, connector.service,
       connector.schema AS connector_name, connector.paused, connector.sync_frequency,
       connector.succeeded_at, connector.failed_at,
       connector.status.sync_state, connector.status.update_state, history
FROM connector_snapshots
"""

HISTORY_TYPE = """[{"status": "VARCHAR", "sync_time": "VARCHAR",
    "data": "MAP(VARCHAR, STRUCT(rows_updated BIGINT, rows_inserted BIGINT))"}]"""


def latest_snapshots_sql(partition_by: str = "connector_id") -> str:
    """Return SQL that selects the latest snapshot for each `partition_by` key."""
    return f"""
    SELECT * FROM ({SNAPSHOTS})
    QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY ingested_at DESC, snapshot_id DESC) = 1
    """


def json_object(expr: str) -> str:
    """Return SQL that casts `expr` to JSON if it is a valid JSON object, and is NULL otherwise."""
    is_object = f"json_valid({expr}) AND regexp_matches({expr}, '^\\s*{{')"
    return f"CASE WHEN {is_object} THEN {expr}::JSON END"


def elapsed_units_sql(start: str, end: str, unit_seconds: int) -> str:
    """Return SQL for the time between two timestamps, floored to whole units of `unit_seconds`."""
    return (
        f"floor((epoch_us({end}) - epoch_us({start})) / ({unit_seconds} * 1e6))::BIGINT"
    )
