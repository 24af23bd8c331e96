"""Extract sync reports and deduplicate them into facts.

A *report* is the row count of one table in a successful sync. Flat records and overlapping
snapshots report the same sync many times; the *fact* is the report with the highest precedence.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from syncwatch.functions.rows import conform_to_schema, top_n_per_key
from syncwatch.functions.skew import (
    WindowTransform,
    GroupSizes,
    apply_with_single_shuffle,
    apply_sliced_window,
)
from syncwatch.functions.times import DAY, period_index
from syncwatch.operators.snapshots import explode_history
from syncwatch.schemas import REPORTS, ROW_KEY, SERIES_KEY

SUCCESSFUL = "SUCCESSFUL"

# Columns that tend to repeat across a connector's reports. Keeping them adjacent improves shuffle
# compression.
_STABLE_COLUMNS = [
    "history_pos",
    "object_key",
    "sync_frequency",
    "connector_id",
    "connector_name",
    "table_name",
    "ingested_at",
]


def reports_from_records(records: DataFrame) -> DataFrame:
    """Convert flat records with status exactly `SUCCESSFUL` to reports. Null counts become 0."""
    reports = records.filter(F.col("sync_status") == SUCCESSFUL).withColumns(
        {
            "rows_updated": F.coalesce("rows_updated", F.lit(0)),
            "source_id": F.col("record_id"),
        }
    )
    return conform_to_schema(reports, REPORTS)


def reports_from_snapshots(snapshots: DataFrame, **extra_columns: str) -> DataFrame:
    """Return one report per table for each history entry whose status is exactly `SUCCESSFUL`.

    A null sync time falls back to the snapshot's ingestion time. The row count is the first
    non-null of `rows_updated` and `rows_inserted`, so 0 updated rows masks any inserted rows.
    `extra_columns` maps the names of additional pass-through columns to their types.
    """
    reports = (
        explode_history(snapshots.withColumnRenamed("snapshot_id", "source_id"))
        .filter((F.col("status") == SUCCESSFUL) & F.col("table_name").isNotNull())
        .withColumns(
            {
                "sync_time": F.coalesce("sync_time", "ingested_at"),
                "rows_updated": F.coalesce("rows_updated", "rows_inserted", F.lit(0)),
            }
        )
    )
    return conform_to_schema(reports, REPORTS | extra_columns)


def has_reports() -> Column:
    """Return whether a snapshot's history yields at least one report."""
    return F.exists(
        "history", lambda e: (e["status"] == SUCCESSFUL) & (F.size(e["data"]) > 0)
    )


def precedence_order() -> list[Column]:
    """Return the deduplication sort order: latest first, with snapshots before records on ties."""
    return [
        F.desc("ingested_at"),
        F.asc_nulls_last("history_pos"),
        F.desc("object_key"),
        F.desc("source_id"),
    ]


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports to one fact per sync and table."""
    # Sorting by time first resolves most comparisons without comparing strings.
    return top_n_per_key(reports, ["sync_time", *SERIES_KEY], precedence_order())


def facts_with_occurrence_counts(reports: DataFrame) -> DataFrame:
    """Deduplicate snapshot reports into facts, counting the reports per key in `sightings`."""
    precedence = F.struct(
        "ingested_at", -F.col("history_pos"), "object_key", "source_id"
    )
    payload = F.struct("connector_name", "sync_frequency", "rows_updated", "source_id")
    return (
        reports.groupBy("sync_time", *SERIES_KEY)
        .agg(
            F.max_by(payload, precedence).alias("winner"),
            F.count("*").alias("sightings"),
        )
        .select(*ROW_KEY, "winner.*", "sightings")
    )


def facts_with_restatements(reports: DataFrame) -> DataFrame:
    """Deduplicate record reports into facts, counting distinct `reports` and flagging conflicts."""
    columns = [
        "ingested_at",
        "source_id",
        "connector_name",
        "sync_frequency",
        "rows_updated",
    ]

    def aggregate_reports(df: DataFrame) -> DataFrame:
        grouped = df.distinct().groupBy("sync_time", *SERIES_KEY)
        return grouped.agg(
            F.max(F.struct(*columns)).alias("winner"),
            F.count("*").alias("reports"),
            (F.min("rows_updated") != F.max("rows_updated")).alias("restated"),
        )

    facts = apply_with_single_shuffle(
        reports.select(*ROW_KEY, *columns), SERIES_KEY, aggregate_reports
    )
    return facts.select(*ROW_KEY, "winner.*", "reports", "restated")


def apply_series_window(
    reports: DataFrame,
    sizes: GroupSizes,
    transform: WindowTransform,
    *,
    before: int = 0,
    after: int = 0
) -> DataFrame:
    """Deduplicate reports into facts and apply `transform` over each series in time order.

    A series is one value of `sizes.key`. Both steps share one shuffle and one sort. Skewed series
    are deduplicated before they are shuffled and then processed in slices, where `before` and
    `after` are the number of preceding and following rows that `transform` needs.
    """
    series_key = sizes.key

    def deduplicate(df: DataFrame) -> DataFrame:
        return top_n_per_key(df, [*series_key, "sync_time"], precedence_order())

    def process_regular(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*series_key).orderBy("sync_time")
        stable_columns = [name for name in _STABLE_COLUMNS if name in df.columns]
        reordered = df.select(*stable_columns, *df.drop(*stable_columns).columns)
        return transform(deduplicate(sizes.dealt(reordered).select(df.columns)), window)

    def process_skewed(df: DataFrame) -> DataFrame:
        sliced = deduplicate(sizes.sliced(df))
        return apply_sliced_window(
            sliced, series_key, transform, before=before, after=after
        )

    return sizes.process(reports, process_regular, process_skewed)


def with_next_sync(syncs: DataFrame) -> DataFrame:
    """Add `next_sync`, the connector's next sync time. Expects one row per connector and sync.

    The window is sliced by day because a large connector has too many syncs for a single task.
    """

    def add_next_sync(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("next_sync", F.lead("sync_time").over(window))

    sliced_by_day = syncs.withColumn("slice", period_index("sync_time", DAY))
    return apply_sliced_window(sliced_by_day, ["connector_id"], add_next_sync, after=1)
