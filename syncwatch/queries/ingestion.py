"""Queries on raw API responses and the snapshots built from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.functions.rows import repartition_small_scan
from syncwatch.operators import connectors, histories, snapshots
from syncwatch.plans.features import screened_snapshots
from syncwatch.plans.ingest import refresh_connectors, run_ingest
from syncwatch.queries.common import AS_OF, read_snapshots, create_scratch_warehouse
from syncwatch.schemas import POLL_KEY
from syncwatch.scratch import checkpoint_dataframe
from syncwatch.sources.inputs import read_polls, read_table
from syncwatch.sources.warehouse import Warehouse


def listing_flatten(
    spark: SparkSession,
    folder: str,
    group_id: str | None = None,
    connector_id: str | None = None,
) -> DataFrame:
    """Flatten each valid listing page to one row per connector, with optional ID filters."""
    pages = read_table(spark, folder, "listing_pages")
    return connectors.parse_connector_listings(pages, group_id, connector_id).select(
        "page_id", "item_pos", *POLL_KEY, *connectors.connector_columns()
    )


def group_connector_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the connectors in every group at each poll."""
    pages = read_table(spark, folder, "listing_pages")
    return connectors.compute_group_sizes(
        pages, read_table(spark, folder, "connector_groups")
    )


def _resolve_history_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    pages, responses = read_polls(spark, folder)
    poll_keys_df = (
        connectors.parse_connector_listings(pages).select(*POLL_KEY).distinct()
    )
    return histories.resolve_histories(poll_keys_df, responses)


def history_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per poll and listed connector, which endpoint returned its history or failed."""
    latest_entry = F.from_json(F.get("history_json", 0), "status string")
    return _resolve_history_outcomes(spark, folder).select(
        *POLL_KEY,
        "outcome",
        "endpoint",
        "response_id",
        F.array_size("history_json").alias("entries"),
        latest_entry["status"].alias("newest_status"),
    )


def schema_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Extract per-table row counts from each response of the fallback `schemas` endpoint."""
    return histories.schema_tables(read_table(spark, folder, "history_responses"))


def ingestion_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count listed, ingested and failed connectors per poll, and flag whether the run succeeded."""
    pages, responses = read_polls(spark, folder)
    resolved_df = histories.resolve_histories(
        connectors.parse_connector_listings(pages), responses
    )
    return histories.poll_summaries(pages, resolved_df)


def ingestion_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connectors whose history could not be fetched, each with its latest error."""
    return histories.connector_errors(_resolve_history_outcomes(spark, folder))


def ingest_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all polls as JSON snapshots, then read back and summarize each snapshot."""
    warehouse = Warehouse.scratch(spark)
    run_ingest(warehouse, *read_polls(spark, folder))
    snapshots_df = snapshots.parse_snapshot_files(warehouse.snapshots.read())
    return snapshots_df.withColumns(snapshots.history_count_columns()).select(
        "dt",
        "connector_id",
        "object_key",
        "ingested_at",
        "connector_name",
        "entries",
        F.get("history", 0)["status"].alias("newest_status"),
        "table_stats",
        "rows_updated_sum",
    )


def snapshot_file_scan(
    spark: SparkSession,
    folder: str,
    first_hour: str | None = None,
    last_hour: str | None = None,
) -> DataFrame:
    """Validate every raw snapshot file, summarizing valid files and quarantining invalid ones.

    The scan can be limited to one hour or a range of hours, given as `YYYY/MM/DD/HH`.
    """
    files = read_table(spark, folder, "snapshot_files")
    if first_hour is not None:
        files = snapshots.filter_by_hour_range(files, first_hour, last_hour)
    count_columns = snapshots.history_count_columns()
    is_valid = F.col("verdict") == "ok"
    files = repartition_small_scan(files, "object_key", snapshots.FILES_PER_TASK)
    with screened_snapshots(Warehouse.scratch(spark), files) as parsed_df:
        summary_df = parsed_df.select(
            "object_key",
            "dt",
            "verdict",
            "connector_id",
            "connector_name",
            "sync_frequency",
            "paused",
            "sync_state",
            "ingested_at",
            *(
                F.when(is_valid, count_columns[name]).alias(name)
                for name in ("entries", "table_stats")
            ),
        )
        return checkpoint_dataframe(summary_df)


def history_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Explode snapshots to one row per history entry and table, keeping empty snapshots/entries."""
    columns = [
        "snapshot_id",
        "connector_id",
        "ingested_at",
        "connector_name",
        "history",
    ]
    return snapshots.explode_history(read_snapshots(spark, folder).select(*columns))


def connector_metadata_upsert(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the latest snapshots and return the connector dimension with its merge actions."""
    warehouse = create_scratch_warehouse(spark, folder, "connector_metadata")
    changes = refresh_connectors(warehouse, read_snapshots(spark, folder), as_of)
    actions = changes.select("connector_id", "merge_action")
    merged_df = warehouse.connectors.read().join(actions, "connector_id", "left")
    return merged_df.fillna({"merge_action": "kept"})
