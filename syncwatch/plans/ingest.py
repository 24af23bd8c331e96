"""Hourly ingest: convert landed API responses into one JSON snapshot per connector and hour."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.functions.times import instant
from syncwatch.operators.connectors import (
    compute_dimension_upserts,
    parse_connector_listings,
)
from syncwatch.operators.histories import poll_summaries, resolve_histories
from syncwatch.operators.snapshots import (
    merge_uploads,
    get_latest_snapshots,
    to_snapshot_files,
)
from syncwatch.plans.report import JobReport, build_job_report
from syncwatch.scratch import cached
from syncwatch.sources.warehouse import Warehouse


def run_ingest(
    warehouse: Warehouse,
    pages_df: DataFrame,
    responses_df: DataFrame,
    poll: datetime | None = None,
    group_id: str | None = None,
) -> JobReport:
    """Write the snapshots for one poll, or for all polls, optionally filtered to one group.

    A connector whose history request fails is skipped without blocking the others, but the
    report marks its poll as failed.
    """
    if poll is not None:
        poll_filter = F.col("polled_at") == instant(poll)
        pages_df = pages_df.filter(poll_filter)
        responses_df = responses_df.filter(poll_filter)
    with cached(
        resolve_histories(parse_connector_listings(pages_df, group_id), responses_df)
    ) as resolved_df:
        land_files(warehouse, to_snapshot_files(resolved_df))
        summary_df = poll_summaries(pages_df, resolved_df)
        return build_job_report(
            "ingest", summary_df, lambda rows: all(row["ok"] for row in rows)
        )


def land_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Write snapshot files to their hourly partitions, replacing older files of the same name."""
    raw_table = warehouse.snapshots
    if not raw_table.is_empty():
        files = merge_uploads(raw_table.read_partitions_of(files), files)
    raw_table.replace_partitions(files)


def refresh_connectors(
    warehouse: Warehouse, snapshots_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert the latest snapshots into the connector dimension, and return the changed rows."""
    upserts_df = compute_dimension_upserts(
        warehouse.connectors.read(), get_latest_snapshots(snapshots_df), as_of
    )
    return warehouse.connectors.upsert(upserts_df)
