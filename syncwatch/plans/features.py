"""Feature jobs: independent hourly partitions, and merges into the full-history feature store."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.functions.skew import GroupSizes
from syncwatch.functions.times import hour_partition
from syncwatch.operators.facts import has_reports, reports_from_snapshots
from syncwatch.operators.features import (
    compute_feature_upserts,
    compute_series_features,
)
from syncwatch.operators.snapshots import filter_by_hour_range, parse_snapshot_files
from syncwatch.plans.report import JobReport, build_job_report, collect_summary_rows
from syncwatch.schemas import FEATURE_ROW, HOURLY_FEATURES, REJECTED_FILES, SERIES_KEY
from syncwatch.scratch import cached
from syncwatch.sources.store import empty_dataframe, read_parquet_or_empty
from syncwatch.sources.warehouse import Warehouse

HOUR_FORMAT = "%Y/%m/%d/%H"


def read_raw_snapshots(
    warehouse: Warehouse, first_hour: str | None = None, last_hour: str | None = None
) -> DataFrame:
    """Read the raw snapshots for one hour, an inclusive range of hours, or all hours."""
    if first_hour is None:
        return warehouse.snapshots.read()
    bounds = [
        datetime.strptime(hour, HOUR_FORMAT)
        for hour in (first_hour, last_hour or first_hour)
    ]
    return filter_by_hour_range(
        warehouse.snapshots.read(*bounds),
        *(bound.strftime(HOUR_FORMAT) for bound in bounds),
    )


@contextmanager
def screened_snapshots(warehouse: Warehouse, files: DataFrame) -> Iterator[DataFrame]:
    """Parse and cache files, quarantine invalid ones with their payload, and yield all rows."""
    is_invalid = F.col("verdict") != "ok"
    parsed_df = parse_snapshot_files(files).withColumn(
        "payload", F.when(is_invalid, F.col("payload"))
    )
    with cached(parsed_df):
        warehouse.rejected_files.upsert(
            parsed_df.filter(is_invalid).select(*REJECTED_FILES)
        )
        yield parsed_df


def run_hourly_features(
    warehouse: Warehouse, first_hour: str | None = None, last_hour: str | None = None
) -> JobReport:
    """Overwrite the feature partitions for the given hours (`YYYY/MM/DD/HH`), or for all hours.

    Each hour's features use only the syncs in that hour's snapshots. Other partitions are unchanged.
    """
    spark = warehouse.spark
    path = warehouse.hourly_features_path
    with screened_snapshots(
        warehouse, read_raw_snapshots(warehouse, first_hour, last_hour)
    ) as parsed_df:
        reports_df = reports_from_snapshots(parsed_df).withColumn(
            "dt", hour_partition("object_key")
        )
        features_df = compute_series_features(
            reports_df, GroupSizes.of(reports_df, ["dt", *SERIES_KEY])
        )
        writer = features_df.select(*HOURLY_FEATURES).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(path, mode="overwrite", partitionBy="dt")
        hourly_stats = collect_summary_rows(_count_files_per_hour(parsed_df))

    # Dynamic overwrite only replaces partitions that receive rows, so clear empty hours explicitly.
    for stats in hourly_stats:
        stats["path"] = f"{path}/dt={stats['dt']}"
        if not stats["with_syncs"]:
            empty_dataframe(spark, FEATURE_ROW).write.parquet(
                stats["path"], mode="overwrite"
            )

    partition_filter = F.col("dt").isin([stats["dt"] for stats in hourly_stats])
    written_df = read_parquet_or_empty(spark, path, HOURLY_FEATURES).filter(
        partition_filter
    )
    row_counts = dict(written_df.groupBy("dt").count().collect())
    summary_rows = [
        stats | {"rows_written": row_counts.get(stats["dt"], 0)}
        for stats in hourly_stats
    ]
    return JobReport("hourly_features", True, summary_rows, {"features": written_df})


def run_feature_merge(
    warehouse: Warehouse, first_hour: str | None = None, last_hour: str | None = None
) -> JobReport:
    """Merge the snapshots for the given hours, or for all hours, into the feature store.

    The merge is idempotent, and hours can be merged in any order.
    """
    with screened_snapshots(
        warehouse, read_raw_snapshots(warehouse, first_hour, last_hour)
    ) as parsed_df:
        merge_reports(warehouse, reports_from_snapshots(parsed_df))
        return build_job_report("feature_merge", _count_files_per_hour(parsed_df))


def merge_reports(
    warehouse: Warehouse, reports_df: DataFrame, run: str | None = None
) -> DataFrame:
    """Upsert new, late or restated reports into the feature store, and return the rows written.

    Merging the same reports again writes nothing. A retry with the same `run` name returns
    the rows written by the first attempt.
    """
    store = warehouse.features
    if run is None and store.is_empty():
        sizes = GroupSizes.of(reports_df, SERIES_KEY)
        store.fill(compute_series_features(reports_df, sizes), sizes.buckets)
        return store.read()
    existing_df = store.around(reports_df)
    sizes = store.sizes_of(
        existing_df.select(*SERIES_KEY).union(reports_df.select(*SERIES_KEY))
    )
    return store.upsert(
        compute_feature_upserts(existing_df, reports_df, sizes), run, sizes.buckets
    )


def _count_files_per_hour(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.groupBy("dt").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("verdict") != "ok").alias("rejected"),
        F.count_if(has_reports()).alias("with_syncs"),
    )
