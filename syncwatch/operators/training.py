"""Training data preparation: time filtering, feature scaling and training eligibility."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwatch.functions.skew import GroupSizes
from syncwatch.functions.times import instant
from syncwatch.schemas import MODEL_KEY, ROW_KEY, SERIES_KEY
from syncwatch.settings import DEFAULT_MODEL_SETTINGS, ModelSettings

# Input features of the forest models, in feature vector order.
MODEL_FEATURE_COLUMNS = [
    "rows_updated",
    "rows_pct_change",
    "z_score",
    "rolling_mean_7d",
    "rolling_std_7d",
    "rolling_mean_30d",
    "rolling_std_30d",
    "rows_lag1",
    "rows_lag2",
    "rows_lag3",
    "day_of_week",
    "hour_of_day",
    "is_weekend",
]
TRAINING_COLUMNS = [*ROW_KEY, "connector_name", *MODEL_FEATURE_COLUMNS]

# Scaled values with a smaller magnitude are floating-point error and are treated as zero.
ZERO_TOLERANCE = 1e-9


def filter_by_sync_time(
    df: DataFrame, since: datetime, before: datetime | None = None
) -> DataFrame:
    """Return rows with `sync_time` at or after `since` and, if given, strictly before `before`."""
    df = df.filter(F.col("sync_time") >= instant(since))
    return df if before is None else df.filter(F.col("sync_time") < instant(before))


def get_available_feature_columns(features_df: DataFrame) -> list[str]:
    """Return the model feature columns present in the DataFrame, in feature vector order."""
    return [name for name in MODEL_FEATURE_COLUMNS if name in features_df.columns]


def standardize_features(
    features_df: DataFrame,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Standardize features within each series, dropping series with too few samples.

    Nulls are filled with 0, and a feature that is constant within its series scales to 0. Pass
    `sizes` to avoid recounting the rows per series.
    """
    feature_cols = get_available_feature_columns(features_df)
    agg_exprs = {
        "samples": F.count("*"),
        **{f"{name}_mean": F.avg(name) for name in feature_cols},
        **{f"{name}_spread": F.stddev_pop(name) for name in feature_cols},
    }

    def add_stats_by_window(df: DataFrame) -> DataFrame:
        series_window = Window.partitionBy(*SERIES_KEY)
        return df.withColumns(
            {name: expr.over(series_window) for name, expr in agg_exprs.items()}
        )

    def add_stats_by_join(df: DataFrame) -> DataFrame:
        # Merging partial aggregates can give a constant feature a tiny nonzero standard deviation.
        stddev_exprs = {
            f"{c}_spread": F.when(F.min(c) < F.max(c), F.stddev_pop(c))
            for c in feature_cols
        }
        agg_cols = [
            expr.alias(name) for name, expr in (agg_exprs | stddev_exprs).items()
        ]
        return df.join(df.groupBy(*SERIES_KEY).agg(*agg_cols), SERIES_KEY)

    def standardize_column(name: str) -> Column:
        z_score = F.try_divide(F.col(name) - F.col(f"{name}_mean"), f"{name}_spread")
        return (
            F.when(F.abs(z_score) >= ZERO_TOLERANCE, z_score).otherwise(0.0).alias(name)
        )

    filled_df = features_df.select(*ROW_KEY, *feature_cols).fillna(0, feature_cols)
    stats_df = (sizes or GroupSizes.of(filled_df, SERIES_KEY)).process(
        filled_df, add_stats_by_window, add_stats_by_join
    )
    eligible_df = stats_df.filter(F.col("samples") >= settings.min_samples)
    return eligible_df.select(*ROW_KEY, *map(standardize_column, feature_cols))


def build_training_groups(
    features_df: DataFrame, sync_totals_df: DataFrame
) -> DataFrame:
    """Return one row per candidate model, with its sample count and latest sync time.

    A `forest` is trained per series and a `forecast` per connector. `sync_totals_df` has one row
    per connector sync. Forecasts use the empty string as their table name.
    """
    agg_cols = [
        F.count("*").alias("samples"),
        F.max("sync_time").alias("last_sync_time"),
    ]
    series_df = features_df.groupBy(*SERIES_KEY).agg(*agg_cols)
    connectors_df = sync_totals_df.groupBy("connector_id").agg(*agg_cols)
    return build_model_index(series_df, connectors_df, "samples", "last_sync_time")


def build_model_index(
    forests_df: DataFrame, forecasts_df: DataFrame, *columns: str
) -> DataFrame:
    """Union forest and forecast rows, keyed by model type, connector and table."""
    series_df = forests_df.select(
        F.lit("forest").alias("model_type"), *SERIES_KEY, *columns
    )
    connectors_df = forecasts_df.withColumns(
        {"model_type": F.lit("forecast"), "table_name": F.lit("")}
    )
    return series_df.unionByName(connectors_df.select(*series_df.columns))


def label_training_outcomes(
    groups_df: DataFrame, stored_models_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Label each group `trained` if it has a stored model trained at `as_of`, else `skipped`."""
    trained_df = stored_models_df.filter(F.col("trained_at") == instant(as_of))
    outcome = F.when(F.col("trained_at").isNull(), "skipped").otherwise("trained")
    return groups_df.join(trained_df, MODEL_KEY, "left").withColumn("outcome", outcome)


def summarize_training(outcomes_df: DataFrame) -> DataFrame:
    """Count trained models, skipped models and training samples used per model type."""
    is_trained = F.col("outcome") == "trained"
    return outcomes_df.groupBy("model_type").agg(
        F.count_if(is_trained).alias("trained"),
        F.count_if(~is_trained).alias("skipped"),
        F.sum(F.when(is_trained, F.col("samples")).otherwise(0)).alias("samples"),
    )


def compute_training_eligibility(
    reports_df: DataFrame,
    as_of: datetime,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """Summarize, per connector, the models that a training run at `as_of` would fit or skip."""
    sync_time = F.col("sync_time")
    recent_sync_time = F.when(
        sync_time >= instant(as_of - settings.lookback), sync_time
    )
    recent_count = F.col("recent")
    is_eligible = F.col("recent") >= settings.min_samples
    forests_df = (
        reports_df.groupBy(*SERIES_KEY)
        .agg(F.count_distinct(recent_sync_time).alias("recent"))
        .groupBy("connector_id")
        .agg(
            F.count_if(is_eligible).alias("forests_eligible"),
            F.count_if(~is_eligible & (recent_count > 0)).alias("forests_skipped"),
            F.count_if(recent_count == 0).alias("series_idle"),
            F.sum(F.when(is_eligible, recent_count).otherwise(0)).alias(
                "training_rows"
            ),
        )
    )
    forecasts_df = reports_df.groupBy("connector_id").agg(
        F.count_distinct(recent_sync_time).alias("recent")
    )
    forecasts_df = forecasts_df.select(
        "connector_id",
        recent_count.alias("forecast_points"),
        is_eligible.alias("forecast_eligible"),
    )
    return forests_df.join(forecasts_df, "connector_id")
