"""Builders for small test inputs. All names, counts and text are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from syncwatch.functions.arrow import build_result_schemas
from syncwatch.operators.facts import reports_from_records
from syncwatch.operators.snapshots import flatten_connector
from syncwatch.schemas import Schema
from syncwatch.sources.inputs import INPUT_SCHEMAS

# A Monday.
NOW = datetime(2025, 3, 10, 23, 45, tzinfo=timezone.utc)

_ids = count(1)


def time_at(minutes: float = 0, **offset: float) -> datetime:
    """Return a timestamp relative to `NOW`."""
    return NOW + timedelta(minutes=minutes, **offset)


def zulu(time: datetime) -> str:
    """Format a UTC timestamp as ISO 8601 with a `Z` suffix, as the monitored service does."""
    return time.isoformat().replace("+00:00", "Z")


def make_arrow_table(schema: Schema | str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table given a schema or an input table name. Missing fields are null."""
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return pa.Table.from_pylist(rows, build_result_schemas(schema)[1])


def make_df(spark: SparkSession, schema: Schema | str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_inputs(input_dir, **tables: list[dict]) -> str:
    """Write all input tables to `input_dir` and return its path. Omitted tables are empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def make_reports_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    return reports_from_records(make_df(spark, "sync_records", records))


def make_snapshots_df(spark: SparkSession, snapshots: list[dict]) -> DataFrame:
    return flatten_connector(make_df(spark, "connector_snapshots", snapshots))


def make_candidates_df(spark: SparkSession, candidates: list[dict]) -> DataFrame:
    df = make_df(spark, "alert_candidates", candidates)
    return df.withColumnRenamed("candidate_id", "source_id")


def make_record(
    time: datetime, row_count: int | None, table="orders", connector="shop", **fields
) -> dict:
    return {
        "record_id": next(_ids),
        "connector_id": connector,
        "connector_name": connector.title(),
        "table_name": table,
        "sync_time": time,
        "rows_updated": row_count,
        "sync_status": "SUCCESSFUL",
        "sync_frequency": 60,
        "ingested_at": time,
        **fields,
    }


def make_hourly_records(
    counts, table="orders", connector="shop", end: datetime = NOW
) -> list[dict]:
    """Build one record per hour, with the last one an hour before `end`."""
    counts = list(counts)
    times = (end - timedelta(hours=len(counts) - i) for i in range(len(counts)))
    return [
        make_record(time, int(row_count), table, connector)
        for time, row_count in zip(times, counts)
    ]


def entry(status="SUCCESSFUL", time=None, **tables) -> dict:
    """Build a sync history entry. Each table maps to its `rows_updated` or a dict of all counts."""
    data = {
        name: {"rows_updated": value} if isinstance(value, int) else value
        for name, value in tables.items()
    }
    return {"status": status, "sync_time": time, "data": data}


def connector(
    connector_id="shop", sync_state="scheduled", update_state="fine", **fields
) -> dict:
    """Build a connector that is healthy at `NOW` by default."""
    return {
        "id": connector_id,
        "group_id": "main",
        "service": "sql",
        "schema": (connector_id or "").title(),
        "paused": False,
        "sync_frequency": 60,
        "succeeded_at": zulu(NOW),
        "status": {"sync_state": sync_state, "update_state": update_state},
        **fields,
    }


def make_snapshot(
    connector_id="shop", time: datetime = NOW, history=None, **fields
) -> dict:
    return {
        "snapshot_id": next(_ids),
        "connector_id": connector_id,
        "ingested_at": time,
        "connector": connector(connector_id, **fields),
        "history": history,
    }


def make_snapshot_file(
    connector_id="shop", time: datetime = NOW, history=None, **fields
) -> dict:
    payload = {
        "ingested_at": time,
        "connector": connector(connector_id),
        "history": history,
    }
    return {
        "object_key": f"{time:%Y/%m/%d/%H}/{connector_id}.json",
        "modified_at": time,
        "payload": json.dumps(payload, default=zulu),
        **fields,
    }


def make_listing_page(*items: dict | None, time: datetime = NOW, **fields) -> dict:
    body = json.dumps({"data": {"items": items}})
    row = {
        "page_id": next(_ids),
        "polled_at": time,
        "page_no": 0,
        "http_status": 200,
        "body": body,
    }
    return row | fields


def make_history_response(
    connector_id="shop", data=None, endpoint="sync-status", time=NOW, **fields
) -> dict:
    return {
        "response_id": next(_ids),
        "polled_at": time,
        "connector_id": connector_id,
        "endpoint": endpoint,
        "http_status": 200,
        "body": json.dumps({"data": data}, default=zulu),
        **fields,
    }


def make_prediction(table="orders", connector="shop", **fields) -> dict:
    """Build a recent, unalerted anomaly, usable as a stored prediction or a score feed row."""
    row_id = next(_ids)
    return {
        "prediction_id": row_id,
        "score_id": row_id,
        "connector_id": connector,
        "table_name": table,
        "sync_time": time_at(hours=-1),
        "scored_at": time_at(-15),
        "rows_updated": 100,
        "anomaly_score": -0.2,
        "is_anomaly": True,
        "alert_reasons": ["odd"],
        "alerted": False,
        **fields,
    }


def forecast(lower: float, value: float, upper: float) -> dict:
    return {"forecast_lower": lower, "forecast_value": value, "forecast_upper": upper}


def make_alert(time: datetime = NOW, connector="shop", **fields) -> dict:
    """Build an alert for a drop in row count, usable as a candidate or an alert log row."""
    row_id = next(_ids)
    return {
        "candidate_id": row_id,
        "alert_id": row_id,
        "connector_id": connector,
        "connector_name": connector.title(),
        "alert_type": "row_anomaly",
        "issue": "drop",
        "severity": "warning",
        "reason": "Row count dropped 25.0%",
        "fired_at": time,
        **fields,
    }
