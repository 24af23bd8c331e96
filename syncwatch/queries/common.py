"""The default as-of time and the input readers shared by the built-in queries."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from syncwatch.functions.skew import GroupSizes
from syncwatch.functions.times import DAY, as_utc, micros_between
from syncwatch.operators.facts import reports_from_records, deduplicate_reports
from syncwatch.operators.features import compute_series_features
from syncwatch.operators.snapshots import flatten_connector
from syncwatch.operators.training import MODEL_FEATURE_COLUMNS, filter_by_sync_time
from syncwatch.plans.bootstrap import import_tables
from syncwatch.schemas import ROW_KEY, SERIES_KEY
from syncwatch.scratch import checkpoint_dataframe
from syncwatch.sources.inputs import read_table
from syncwatch.sources.warehouse import Warehouse

# Default evaluation time for queries.
AS_OF = datetime(2025, 3, 10, 23, 45, tzinfo=timezone.utc)


def at_hour(timestamp: datetime, hour: int, days_ago: int = 0) -> datetime:
    """Return the start of the given UTC hour, `days_ago` days before the timestamp's UTC date."""
    day = as_utc(timestamp) - timedelta(days=days_ago)
    return day.replace(hour=hour, minute=0, second=0, microsecond=0)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the successful sync records, including duplicates and restatements."""
    return reports_from_records(read_table(spark, folder, "sync_records"))


def is_late() -> Column:
    """Return a predicate for reports ingested more than a day after their sync."""
    return micros_between("sync_time", "ingested_at") > DAY


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reports, deduplicated to one row count per sync and table."""
    return deduplicate_reports(read_reports(spark, folder))


def read_features_with_sizes(
    spark: SparkSession, folder: str, since: datetime
) -> tuple[DataFrame, GroupSizes]:
    """Return model features from `since` on, computed over the full history, and the series sizes."""
    reports_df = read_reports(spark, folder)
    sizes = GroupSizes.of(reports_df, SERIES_KEY)
    features_df = filter_by_sync_time(
        compute_series_features(reports_df, sizes), since
    ).select(*ROW_KEY, *MODEL_FEATURE_COLUMNS)
    # Checkpoint only for oversized series, which are read repeatedly. Others are pipelined in one task.
    return (
        features_df if sizes.oversized is None else checkpoint_dataframe(features_df)
    ), sizes


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed snapshots, with the connector struct flattened into columns."""
    return flatten_connector(read_table(spark, folder, "connector_snapshots"))


def read_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alert candidates, including duplicates, with `candidate_id` renamed to `source_id`."""
    candidates_df = read_table(spark, folder, "alert_candidates")
    return candidates_df.withColumnRenamed("candidate_id", "source_id")


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse populated with copies of the given input tables."""
    return import_tables(Warehouse.scratch(spark), folder, table_names)
