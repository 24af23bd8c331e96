"""Connector-level aggregates of the facts: totals, calendar profiles, quantiles and activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncwatch.functions.times import calendar_columns, utc_date
from syncwatch.schemas import SERIES_KEY, SYNC_KEY

VOLUME_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def aggregate_sync_totals(facts: DataFrame) -> DataFrame:
    """Return the table count, zero-row table count and total updated rows per connector and sync."""
    return facts.groupBy(*SYNC_KEY).agg(
        F.count("*").alias("table_count"),
        F.count_if(F.col("rows_updated") == 0).alias("zero_tables"),
        F.sum("rows_updated").alias("rows_total"),
    )


def daily_totals(facts: DataFrame) -> DataFrame:
    """Return the fact and sync counts, total updated rows and last sync time per connector and UTC day."""
    return (
        aggregate_sync_totals(facts)
        .groupBy("connector_id", utc_date("sync_time").alias("sync_date"))
        .agg(
            F.sum("table_count").alias("facts"),
            F.count("*").alias("syncs"),
            F.sum("rows_total").alias("rows_total"),
            F.max("sync_time").alias("last_sync_time"),
        )
    )


def build_calendar_profiles(totals: DataFrame) -> DataFrame:
    """Aggregate each connector's sync totals by weekday and hour, with their ratio to its overall mean."""
    slot_stats = (
        totals.withColumns(calendar_columns("sync_time"))
        .groupBy("connector_id", "day_of_week", "hour_of_day", "is_weekend")
        .agg(
            F.count("*").alias("syncs"),
            F.avg("rows_total").alias("mean_total"),
            F.min("rows_total").alias("min_total"),
            F.max("rows_total").alias("max_total"),
            F.sum(F.col("rows_total").cast("double")).alias("volume"),
        )
    )
    connector_window = Window.partitionBy(
        "connector_id"
    )  # At most 7 * 24 rows per partition.
    overall_mean = F.sum("volume").over(connector_window) / F.sum("syncs").over(
        connector_window
    )
    seasonal_index = F.when(overall_mean > 0, F.col("mean_total") / overall_mean)
    return slot_stats.withColumn("seasonal_index", seasonal_index).drop("volume")


def compute_volume_quantiles(facts: DataFrame) -> DataFrame:
    """Return the exact min and max and the approximate quantiles of table row counts per connector."""
    probabilities = list(VOLUME_QUANTILES.values())
    summary = facts.groupBy("connector_id").agg(
        F.count("*").alias("facts"),
        F.min("rows_updated").alias("min_rows"),
        F.percentile_approx("rows_updated", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("rows_updated").alias("max_rows"),
    )
    quantiles = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(VOLUME_QUANTILES)
    ]
    return summary.select("connector_id", "facts", "min_rows", *quantiles, "max_rows")


def estimate_daily_activity(reports: DataFrame) -> DataFrame:
    """Estimate the distinct connectors and series that synced per day and per trailing 7-day window.

    The reports are scanned once into two HyperLogLog sketches per day, which are merged for the
    7-day counts. Duplicates do not affect a sketch, so the reports need not be deduplicated first.
    """
    daily_sketches = reports.groupBy(utc_date("sync_time").alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("connector_id"), HLL_LG_CONFIG_K).alias(
            "connectors"
        ),
        F.hll_sketch_agg(F.xxhash64(*SERIES_KEY), HLL_LG_CONFIG_K).alias("series"),
        F.max("sync_time").alias("last_sync_time"),
    )
    is_same_day = F.col("sync_date") == F.col("day")
    sketch_cols = ["connectors", "series"]
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn("sync_date", F.date_add("day", "age"))
        .groupBy("sync_date")
        .agg(
            *(
                F.max(F.when(is_same_day, F.hll_sketch_estimate(s))).alias(s)
                for s in sketch_cols
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(s)).alias(f"{s}_7d")
                for s in sketch_cols
            ),
            F.max(F.when(is_same_day, F.col("last_sync_time"))).alias("last_sync_time"),
        )
        .filter(F.col("last_sync_time").isNotNull())
    )
