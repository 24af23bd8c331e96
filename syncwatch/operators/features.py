"""Lag, rolling and calendar features of each table's row counts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from syncwatch.functions.ratios import ratio_columns
from syncwatch.functions.rows import top_n_per_key, union_preserving_partitioning
from syncwatch.functions.skew import (
    GroupSizes,
    apply_with_single_shuffle,
    estimate_num_partitions,
    apply_sliced_window,
)
from syncwatch.functions.times import calendar_columns, instant
from syncwatch.operators.facts import apply_series_window, precedence_order
from syncwatch.schemas import (
    FEATURES,
    LONG_WINDOW_SIZE,
    REPORTS,
    ROW_KEY,
    SERIES_KEY,
    SHORT_WINDOW_SIZE,
)
from syncwatch.scratch import staged


def derive_features(facts: DataFrame, series: WindowSpec, **extra: Column) -> DataFrame:
    """Add the 16 feature columns, and any `extra` columns computed over the same window.

    Window features use preceding rows only. Without enough preceding rows they default to 0,
    except the rolling minimum and maximum, which stay null.
    """
    row_count = F.col("rows_updated")
    zero = F.lit(0.0)
    short_window = series.rowsBetween(-SHORT_WINDOW_SIZE, -1)
    long_window = series.rowsBetween(-LONG_WINDOW_SIZE, -1)
    window_features = {
        **{f"rows_lag{n}": F.lag(row_count, n, 0).over(series) for n in (1, 2, 3)},
        "rows_delta": F.coalesce(row_count - F.lag(row_count).over(series), F.lit(0)),
        "rolling_mean_7d": F.coalesce(F.avg(row_count).over(short_window), zero),
        "rolling_std_7d": F.coalesce(F.stddev_samp(row_count).over(short_window), zero),
        "rolling_min_7d": F.min(row_count).over(short_window),
        "rolling_max_7d": F.max(row_count).over(short_window),
        "rolling_mean_30d": F.coalesce(F.avg(row_count).over(long_window), zero),
        "rolling_std_30d": F.coalesce(F.stddev_samp(row_count).over(long_window), zero),
    }
    windowed = facts.withColumns(window_features | extra)
    return windowed.withColumns(ratio_columns() | calendar_columns("sync_time"))


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("sync_time")


def compute_series_features(
    reports: DataFrame, group_sizes: GroupSizes | None = None
) -> DataFrame:
    """Return one feature row per fact.

    Pass `group_sizes` to avoid counting the rows per series. If its key has additional columns,
    each combination of their values is treated as a separate series.
    """
    group_sizes = group_sizes or GroupSizes.of(reports, SERIES_KEY)
    return apply_series_window(
        reports, group_sizes, derive_features, before=LONG_WINDOW_SIZE
    )


def get_lookback_facts(
    reports: DataFrame, series: Sequence[str] = tuple(SERIES_KEY)
) -> DataFrame:
    """Return the deduplicated facts needed to compute each series' latest feature row."""
    facts = top_n_per_key(reports, ["sync_time", *series], precedence_order())
    return top_n_per_key(facts, series, [F.desc("sync_time")], LONG_WINDOW_SIZE + 1)


def compute_latest_features(
    reports: DataFrame, series: Sequence[str] = tuple(SERIES_KEY)
) -> DataFrame:
    """Return the latest feature row per series, computed from its lookback window only."""
    return apply_with_single_shuffle(
        reports,
        series,
        lambda df: _derive_latest_row(get_lookback_facts(df, series), series),
    )


def _derive_latest_row(facts: DataFrame, series: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*series).orderBy("sync_time")
    features = derive_features(
        facts, window, next_sync=F.lead("sync_time").over(window)
    )
    return features.filter(F.col("next_sync").isNull()).drop("next_sync")


def compute_latest_features_as_of(
    reports: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return each series' point-in-time features per `as_of` time, using reports `known_at` or before it.

    Reports known at the earliest time are pruned to each series' lookback window, since older
    facts cannot affect later results. After the shuffle, these and the later reports are
    replicated for each change point (`turn`): an as-of time at which the series has new data.
    The row computed for a change point stays valid until the next one.
    """
    is_known_at_start = F.col("known_at") <= instant(min(as_of_times))
    as_of_array = F.array(*map(instant, as_of_times))
    valid_from = F.array_min(
        F.filter(as_of_array, lambda time: F.col("known_at") <= time)
    )

    # A report is valid from the first as-of time it is known until a higher-precedence one is known.
    precedence_window = Window.partitionBy(*ROW_KEY).orderBy(*precedence_order())
    valid_to = F.min("first").over(
        precedence_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_fact_versions(df: DataFrame) -> DataFrame:
        pruned = union_preserving_partitioning(
            get_lookback_facts(df.filter(is_known_at_start)),
            df.filter(~is_known_at_start),
        )
        candidates = top_n_per_key(
            pruned.withColumn("first", valid_from),
            [*ROW_KEY, "first"],
            precedence_order(),
        )
        return candidates.withColumn("end", valid_to).filter(
            "end IS NULL OR first < end"
        )

    fact_versions = staged(
        apply_with_single_shuffle(reports, SERIES_KEY, build_fact_versions)
    )
    # Serialize the join key to one string so that keys with null parts still match.
    series = F.to_json(F.array(*SERIES_KEY)).alias("series")
    change_points = fact_versions.groupBy(series).agg(
        F.collect_set("first").alias("turns")
    )
    next_change_point = F.array_min(
        F.filter("turns", lambda time: time > F.col("turn"))
    )

    def explode_in_range(values: Column, start_col: str, end_col: str) -> Column:
        lower, upper = F.col(start_col), F.col(end_col)
        return F.explode(
            F.filter(values, lambda t: (lower <= t) & (upper.isNull() | (t < upper)))
        )

    def compute_at_change_points(df: DataFrame) -> DataFrame:
        facts = df.join(change_points, "series")
        facts = facts.withColumn(
            "turn", explode_in_range(F.col("turns"), "first", "end")
        )
        facts = facts.withColumn("next_turn", next_change_point).drop("turns")
        key = ["series", "turn"]
        return _derive_latest_row(
            top_n_per_key(facts, key, [F.desc("sync_time")], LONG_WINDOW_SIZE + 1), key
        )

    num_partitions = estimate_num_partitions(
        reports.sparkSession, fact_versions.count() * len(as_of_times)
    )
    latest_features = GroupSizes.of(fact_versions, SERIES_KEY).process(
        fact_versions.select("*", series),
        lambda df: compute_at_change_points(df.repartition(num_partitions, "series")),
        compute_at_change_points,
    )
    as_of = explode_in_range(as_of_array, "turn", "next_turn")
    return latest_features.withColumn("as_of", as_of).drop(
        "series", "turn", "next_turn"
    )


def get_latest_stored_features(stored: DataFrame) -> DataFrame:
    """Return the highest `version` of each series' latest stored row, regardless of its age."""
    return top_n_per_key(stored, SERIES_KEY, [F.desc("sync_time"), F.desc("version")])


def compute_feature_upserts(
    stored: DataFrame, reports: DataFrame, group_sizes: GroupSizes | None = None
) -> DataFrame:
    """Return the feature rows to upsert in order to merge new reports into the stored table.

    `stored` may contain several rows per key; the highest `version` is current. Each output row
    includes `old_rows_updated`, `old_z_score` and a `change_kind`:

    - `inserted`: the sync was not stored.
    - `restated`: its count has changed.
    - `follower`: one of the 30 preceding rows was inserted or restated.
    - `confirmed`: a newer report has the same count and supersedes the stored one.

    Lower-precedence and already merged reports produce no rows. A report from the same source
    location as the stored one, such as a rewritten file, replaces it.

    `group_sizes` must cover the series of both inputs combined. If the stored rows are read as
    one bucket per task, their partitioning is preserved and only the reports are shuffled.
    """
    sync_time = F.col("sync_time")

    def union_with_stored(new_reports: DataFrame, bucketed: bool = False) -> DataFrame:
        start_times = new_reports.groupBy(*SERIES_KEY).agg(
            F.min("sync_time").alias("start")
        )
        if bucketed:
            # Start times are aggregated before repartitioning to avoid shuffling all reports twice.
            start_times = group_sizes.dealt(start_times)
            new_reports = group_sizes.dealt(new_reports)
        affected_stored = stored.join(
            start_times.hint("shuffle_hash") if bucketed else start_times, SERIES_KEY
        ).select(
            *REPORTS,
            "version",
            "z_score",
            F.when(sync_time < F.col("start"), sync_time).alias("older"),
        )
        return union_preserving_partitioning(affected_stored, new_reports)

    group_sizes = group_sizes or GroupSizes.of(union_with_stored(reports), SERIES_KEY)
    combined = union_with_stored(reports, bucketed=bool(group_sizes.buckets))

    def process_unsliced(df: DataFrame) -> DataFrame:
        df = group_sizes.dealt(df) if group_sizes.buckets else df
        return _classify_changes(
            _deduplicate_with_stored_values(_prune_to_lookback(df, SERIES_KEY)),
            _series_window(),
        )

    def process_sliced(df: DataFrame) -> DataFrame:
        df = top_n_per_key(
            group_sizes.sliced(df), [*ROW_KEY, "version"], precedence_order()
        )
        # Each newer sync gets its own window partition, so only the 30 older ones share a task.
        df = _prune_to_lookback(
            df, [*SERIES_KEY, F.when(F.col("older").isNull(), sync_time)]
        )
        return apply_sliced_window(
            _deduplicate_with_stored_values(df),
            SERIES_KEY,
            _classify_changes,
            before=LONG_WINDOW_SIZE,
        )

    df = group_sizes.process(combined, process_unsliced, process_sliced)
    change_cols = ["change_kind", "old_rows_updated", "old_z_score"]
    return df.filter(F.col("change_kind").isNotNull()).select(*FEATURES, *change_cols)


def _prune_to_lookback(df: DataFrame, partition_cols: list[str | Column]) -> DataFrame:
    """Drop all but the last 30 syncs `older` than every new report. Pruning starts before the shuffle."""
    recency_rank = F.dense_rank().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc_nulls_first("older"))
    )
    return df.withColumn("age", recency_rank).filter(
        F.col("age") <= LONG_WINDOW_SIZE + 1
    )


def _deduplicate_with_stored_values(df: DataFrame) -> DataFrame:
    """Keep the highest-precedence stored row or new report per key, adding the current stored values."""
    precedence_window = Window.partitionBy(*ROW_KEY).orderBy(
        *precedence_order(), F.desc_nulls_first("version")
    )
    full_window = precedence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    report_hash = F.xxhash64(*(name for name in REPORTS if name not in ROW_KEY))
    columns = {
        "place": F.row_number().over(precedence_window),
        "old_rows_updated": F.max_by("rows_updated", "version").over(full_window),
        "old_z_score": F.max_by("z_score", "version").over(full_window),
        "is_stored": F.max_by(report_hash, "version").over(full_window) == report_hash,
    }
    return df.withColumns(columns).filter(F.col("place") == 1)


def _classify_changes(facts: DataFrame, series: WindowSpec) -> DataFrame:
    old_count = F.col("old_rows_updated")
    is_changed = ~old_count.eqNullSafe(F.col("rows_updated"))
    has_change_in_lookback = F.max(is_changed).over(
        series.rowsBetween(-LONG_WINDOW_SIZE, -1)
    )
    change_kind = (
        F.when(old_count.isNull(), "inserted")
        .when(is_changed, "restated")
        .when(F.col("follows"), "follower")
        .when(~F.col("is_stored"), "confirmed")
    )
    return derive_features(facts, series, follows=has_change_in_lookback).withColumn(
        "change_kind", change_kind
    )
