"""Key columns and explicit schemas. Schema inference would turn JSON table names into fields."""

SERIES_KEY = ["connector_id", "table_name"]
ROW_KEY = ["connector_id", "table_name", "sync_time"]
SYNC_KEY = ["connector_id", "sync_time"]
POLL_KEY = ["polled_at", "connector_id"]
ALERT_KEY = ["connector_id", "alert_type", "issue"]
MODEL_KEY = ["model_type", "connector_id", "table_name"]

# Window sizes for the `_7d` and `_30d` columns, measured in preceding rows rather than days.
SHORT_WINDOW_SIZE = 7
LONG_WINDOW_SIZE = 30

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers and JSON functions."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def struct_ddl(**fields: str) -> str:
    """Return the DDL type string for a struct with the given fields."""
    return f"struct<{to_ddl(fields)}>"


# Connector and sync history payloads from the monitored service.

CONNECTOR_FIELDS = dict(
    group_id="string",
    service="string",
    schema="string",
    paused="boolean",
    sync_frequency="int",
    succeeded_at="string",
    failed_at="string",
    status=struct_ddl(sync_state="string", update_state="string"),
)
TABLE_COUNTS = (
    f"map<string, {struct_ddl(rows_updated='bigint', rows_inserted='bigint')}>"
)
HISTORY_ENTRY = struct_ddl(status="string", sync_time="timestamp", data=TABLE_COUNTS)

CONNECTOR_JSON = struct_ddl(id="string", **CONNECTOR_FIELDS)
HISTORY_ENTRY_JSON = struct_ddl(status="string", sync_time="string", data=TABLE_COUNTS)
SNAPSHOT_JSON = struct_ddl(
    ingested_at="string",
    connector=CONNECTOR_JSON,
    history=f"array<{HISTORY_ENTRY_JSON}>",
)
SCHEMA_TREE_JSON = struct_ddl(
    schemas="map<string, struct<tables map<string, struct<rows_updated bigint>>>>"
)

# Column groups shared by multiple tables.

SERIES = dict(connector_id="string", table_name="string")
ROW = dict(**SERIES, sync_time="timestamp")
FACT = dict(**ROW, connector_name="string", sync_frequency="int", rows_updated="bigint")
LINEAGE = dict(
    ingested_at="timestamp", history_pos="int", object_key="string", source_id="bigint"
)
FORECAST = dict(
    forecast_value="double", forecast_lower="double", forecast_upper="double"
)
FEATURE_ROW = dict(
    **FACT,
    rows_lag1="bigint",
    rows_lag2="bigint",
    rows_lag3="bigint",
    rows_delta="bigint",
    rows_pct_change="double",
    rolling_mean_7d="double",
    rolling_std_7d="double",
    rolling_min_7d="bigint",
    rolling_max_7d="bigint",
    rolling_mean_30d="double",
    rolling_std_30d="double",
    z_score="double",
    day_of_week="int",
    hour_of_day="int",
    is_weekend="int",
    week_of_year="int",
)
PREDICTION = dict(
    **ROW,
    scored_at="timestamp",
    rows_updated="bigint",
    anomaly_score="double",
    is_anomaly="boolean",
    **FORECAST,
    alert_reasons="array<string>",
    alerted="boolean",
)
ALERT = dict(
    connector_id="string",
    connector_name="string",
    alert_type="string",
    issue="string",
    severity="string",
    reason="string",
    details="string",
    fired_at="timestamp",
    table_name="string",
    sync_time="timestamp",
    scored_at="timestamp",
)

# Input tables.

SYNC_RECORDS = dict(
    record_id="bigint", **FACT, sync_status="string", ingested_at="timestamp"
)
CONNECTOR_SNAPSHOTS = dict(
    snapshot_id="bigint",
    connector_id="string",
    ingested_at="timestamp",
    connector=struct_ddl(**CONNECTOR_FIELDS),
    history=f"array<{HISTORY_ENTRY}>",
)
SNAPSHOT_FILES = dict(object_key="string", modified_at="timestamp", payload="string")
LISTING_PAGES = dict(
    page_id="bigint",
    polled_at="timestamp",
    group_id="string",
    page_no="int",
    http_status="int",
    body="string",
)
HISTORY_RESPONSES = dict(
    response_id="bigint",
    polled_at="timestamp",
    connector_id="string",
    endpoint="string",
    http_status="int",
    body="string",
)
PREDICTIONS = dict(prediction_id="bigint", **PREDICTION)
SCORE_FEED = dict(
    score_id="bigint",
    **ROW,
    scored_at="timestamp",
    rows_updated="bigint",
    anomaly_score="double",
    **FORECAST,
)
ALERT_CANDIDATES = dict(candidate_id="bigint", **ALERT)
ALERT_LOG = dict(alert_id="bigint", **ALERT)
CONNECTOR_METADATA = dict(
    connector_id="string",
    connector_name="string",
    service="string",
    sync_frequency="int",
    paused="boolean",
    last_seen_at="timestamp",
    updated_at="timestamp",
)
CONNECTOR_GROUPS = dict(group_id="string", group_name="string", created_at="timestamp")

# Output tables.

REPORTS = dict(**FACT, **LINEAGE)
FEATURES = dict(**FEATURE_ROW, **LINEAGE)
HOURLY_FEATURES = dict(dt="string", **FEATURE_ROW)
PROCESSED_FILES = dict(object_key="string", modified_at="timestamp")
REJECTED_FILES = dict(**SNAPSHOT_FILES, verdict="string")
DAILY_TOTALS = dict(
    connector_id="string",
    sync_date="date",
    facts="bigint",
    syncs="bigint",
    rows_total="bigint",
    last_sync_time="timestamp",
)
FOREST_PARAMS = dict(
    inputs="array<string>",
    centre="array<double>",
    scale="array<double>",
    tree_rows="int",
    cut="double",
)
FOREST_TREES = dict(
    compressed="boolean",
    nodes_per_depth="binary",
    node_sizes="binary",
    split_inputs="binary",
    split_points="binary",
    split_ranges="binary",
)
FORESTS = dict(
    **SERIES,
    samples="bigint",
    last_sync_time="timestamp",
    trees="int",
    depth_limit="int",
    deepest="int",
    flagged="bigint",
    **FOREST_PARAMS,
    **FOREST_TREES,
)
FORECAST_PARAMS = dict(
    samples="bigint",
    origin="timestamp",
    last_sync_time="timestamp",
    mean_total="double",
    level="double",
    slope="double",
    changepoints=f"array<{struct_ddl(day='double', slope_change='double')}>",
    weekly_terms="array<double>",
    daily_terms="array<double>",
    noise_variance="double",
    rise_variance="double",
    drift_variance="double",
    iterations="int",
    converged="boolean",
)
FORECASTS = dict(connector_id="string", **FORECAST_PARAMS)
FOREST_SCORES = dict(
    **ROW,
    rows_updated="bigint",
    z_score="double",
    has_model="boolean",
    anomaly_score="double",
    is_anomaly="boolean",
)
REPLAYED_SCORES = dict(
    scored_at="timestamp",
    **ROW,
    rows_updated="bigint",
    z_score="double",
    has_forest="boolean",
    has_forecast="boolean",
    anomaly_score="double",
    is_anomaly="boolean",
    **FORECAST,
    is_alert="boolean",
)
LOGGED_ALERTS = dict(source_id="bigint", **ALERT)
RAISED_ALERTS = dict(**LOGGED_ALERTS, page_id="bigint", item_pos="int")
MESSAGE_KEY = dict(
    source_id="bigint",
    connector_id="string",
    alert_type="string",
    issue="string",
    fired_at="timestamp",
)
PUSH_MESSAGE = dict(title="string", body="string", priority="string", tags="string")
EMAIL_MESSAGE = dict(
    subject="string",
    plain_body="string",
    colour="string",
    icon="string",
    html_body="string",
)
DIGESTS = dict(
    fired_at="timestamp",
    health_alerts="bigint",
    row_alerts="bigint",
    rule_alerts="bigint",
    ml_alerts="bigint",
    total="bigint",
    colour="string",
    subject="string",
)
DIGEST_PARTS = dict(
    fired_at="timestamp",
    part_no="int",
    parts="int",
    rule_alerts="bigint",
    ml_alerts="bigint",
    colour="string",
    subject="string",
    source_ids="array<bigint>",
    html_body="string",
)
DISPATCHES = dict(
    run_at="timestamp",
    ok="boolean",
    polled_at="timestamp",
    health_alerts="bigint",
    row_alerts="bigint",
    ml_alerts="bigint",
    broken="bigint",
    delayed="bigint",
    paused="bigint",
    fired="bigint",
    suppressed="bigint",
    colour="string",
    subject="string",
)
DIGEST_LINES = dict(
    fired_at="timestamp",
    connector_name="string",
    issue="string",
    severity="string",
    reason="string",
)
METRICS = dict(as_of="timestamp", metric="string", labels="string", value="double")
HEALTH_STATE = dict(
    connector_id="string", health="string", since="timestamp", last_seen_at="timestamp"
)
HEALTH_CHANGES = dict(
    connector_id="string",
    changed_at="timestamp",
    snapshot_id="bigint",
    health="string",
    previous_health="string",
    previous_since="timestamp",
)
