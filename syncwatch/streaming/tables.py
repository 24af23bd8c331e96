"""Streams that incrementally update warehouse tables.

Reports can arrive weeks late and must not be dropped, so these streams use no watermark. The
target table serves as the state, and each micro-batch upserts into it by key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from syncwatch.functions.rows import top_n_per_key
from syncwatch.functions.skew import MAX_BROADCAST_KEYS, GroupSizes, broadcast_if_small
from syncwatch.functions.times import utc_date
from syncwatch.operators.facts import (
    precedence_order,
    reports_from_records,
    reports_from_snapshots,
)
from syncwatch.operators.forest import score_with_forests
from syncwatch.operators.totals import daily_totals
from syncwatch.operators.training import MODEL_FEATURE_COLUMNS
from syncwatch.plans.features import merge_reports, screened_snapshots
from syncwatch.plans.scoring import apply_score_feed
from syncwatch.schemas import REPORTS, ROW_KEY, PROCESSED_FILES, SERIES_KEY
from syncwatch.scratch import checkpoint_dataframe, staged
from syncwatch.sources.inputs import (
    has_unbundled_snapshots,
    has_snapshot_bundles,
    read_snapshot_folder,
    read_input_stream,
    read_snapshot_bundle_stream,
)
from syncwatch.sources.warehouse import Warehouse
from syncwatch.streaming.batches import create_foreach_batch_writer


def _ingest_snapshot_files(warehouse: Warehouse, files_df: DataFrame) -> None:
    with screened_snapshots(warehouse, files_df) as snapshots_df:
        merge_reports(warehouse, reports_from_snapshots(snapshots_df))
        warehouse.seen_files.upsert(snapshots_df.select(*PROCESSED_FILES))


def features_from_files(files_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge incoming snapshot files into the feature store and quarantine invalid ones."""

    def process_batch(batch_df: DataFrame, _run_id: str) -> None:
        _ingest_snapshot_files(warehouse, batch_df)

    return create_foreach_batch_writer(
        files_df, warehouse, "features_from_files", process_batch
    )


def features_from_bundles(
    files_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Like `features_from_files`, but keep only the latest upload per object key in each batch."""

    def process_batch(batch_df: DataFrame, _run_id: str) -> None:
        latest_first = [F.desc("modified_at"), F.desc("payload")]
        _ingest_snapshot_files(
            warehouse, top_n_per_key(batch_df, ["object_key"], latest_first)
        )

    return create_foreach_batch_writer(
        files_df, warehouse, "features_from_bundles", process_batch
    )


def ingest_snapshot_folder(warehouse: Warehouse, root: str) -> None:
    """Update the feature store from a directory of snapshots, either bundled or one per file."""
    spark = warehouse.spark
    if has_snapshot_bundles(spark, root):
        writer = features_from_bundles(
            read_snapshot_bundle_stream(spark, root), warehouse
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    if has_unbundled_snapshots(spark, root):
        _ingest_unbundled_snapshots(warehouse, root)


def _ingest_unbundled_snapshots(warehouse: Warehouse, root: str) -> None:
    """Ingest snapshots that are stored one per file.

    The stream ingests new files, but never rereads a path and skips empty files. A second pass
    over the object keys and modification times picks up files that were overwritten or are empty.
    """
    spark = warehouse.spark
    writer = features_from_files(
        read_input_stream(spark, root, "snapshot_files"), warehouse
    )
    writer.trigger(availableNow=True).start().awaitTermination()

    files_df = read_snapshot_folder(spark, root)
    unprocessed_df = checkpoint_dataframe(
        files_df.select(*PROCESSED_FILES).subtract(warehouse.seen_files.read())
    )
    num_files, earliest_micros = unprocessed_df.agg(
        F.count("*"), F.min(F.unix_micros("modified_at"))
    ).first()
    if num_files:
        # Spark pushes down the modification time filter, so older files are never opened.
        modified_at = F.col("modified_at")
        cutoff = F.timestamp_micros(F.lit(earliest_micros).cast("long"))
        recent_df = files_df.filter(modified_at.isNull() | (modified_at >= cutoff))
        _ingest_snapshot_files(
            warehouse,
            recent_df.join(
                broadcast_if_small(unprocessed_df, num_files), "object_key", "left_semi"
            ),
        )


def features_from_records(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge incoming sync records into the feature store, recomputing rows affected by late data."""

    def process_batch(batch_df: DataFrame, _run_id: str) -> None:
        merge_reports(warehouse, batch_df)

    return create_foreach_batch_writer(
        reports_from_records(records), warehouse, "features_from_records", process_batch
    )


def forest_scores(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge incoming records into the feature store and score every changed row."""

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        changed_df = merge_reports(warehouse, batch_df, run_id).select(
            *ROW_KEY, *MODEL_FEATURE_COLUMNS
        )
        series_keys_df = changed_df.select(*SERIES_KEY).distinct().hint("shuffle_hash")
        forests_df = warehouse.forests.read().join(
            series_keys_df, SERIES_KEY, "left_semi"
        )
        group_sizes = warehouse.forests.sizes_of(changed_df)
        warehouse.forest_scores.upsert(
            score_with_forests(changed_df, forests_df, group_sizes)
        )

    return create_foreach_batch_writer(
        reports_from_records(records), warehouse, "forest_scores", process_batch
    )


def connector_volumes(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain daily totals per connector. A restated report replaces the earlier one in the total."""

    def deduplicate_reports(df: DataFrame) -> DataFrame:
        return top_n_per_key(df, ROW_KEY, [*precedence_order(), F.desc("version")])

    def process_batch(batch_df: DataFrame, _run_id: str) -> None:
        day = utc_date("sync_time").alias("day")
        affected_keys_df = batch_df.select("connector_id", day).distinct()
        stored_versions_df = warehouse.facts.versions_near(batch_df).select("*", day)
        join_hint = (
            "broadcast" if batch_df.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
        )
        existing_df = stored_versions_df.join(
            affected_keys_df.hint(join_hint), affected_keys_df.columns, "left_semi"
        )
        combined_df = existing_df.unionByName(batch_df, allowMissingColumns=True)
        group_sizes = GroupSizes.of(
            stored_versions_df.select(*SERIES_KEY).union(batch_df.select(*SERIES_KEY)),
            SERIES_KEY,
        )
        facts_df = staged(
            group_sizes.process(
                combined_df,
                lambda df: deduplicate_reports(group_sizes.dealt(df)),
                deduplicate_reports,
            )
        )
        write_facts = (
            warehouse.facts.fill
            if warehouse.facts.is_empty()
            else warehouse.facts.upsert
        )
        write_facts(facts_df.filter("version IS NULL").select(*REPORTS))
        warehouse.daily_totals.upsert(daily_totals(facts_df))

    return create_foreach_batch_writer(
        reports_from_records(records), warehouse, "connector_volumes", process_batch
    )


def predictions_from_scores(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge incoming scores into the predictions table. Scores must arrive in run order."""

    def process_batch(batch_df: DataFrame, _run_id: str) -> None:
        apply_score_feed(warehouse, batch_df)

    return create_foreach_batch_writer(
        feed, warehouse, "predictions_from_scores", process_batch
    )
