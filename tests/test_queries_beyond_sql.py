"""Tests for the ML and approximate queries, evaluated on the sample tables."""

import numpy as np
import pandas as pd
import pytest
from syncwatch.queries import alerts_sql, common_sql, features_sql
from syncwatch.queries.catalog import QUERIES
from syncwatch.queries.common import AS_OF
from syncwatch.schemas import ALERT_KEY, FORECAST, ROW_KEY, SERIES_KEY, SYNC_KEY
from tests.support import (
    REFERENCE_SQL,
    assert_same_rows,
    run_sql,
    running_queries,
)


@pytest.fixture(scope="module")
def table_of(spark, data_root):
    """Yield a function that returns a query's result by name. Each query runs only once."""
    query_names = [name for name in QUERIES if name not in REFERENCE_SQL]
    with running_queries(
        spark, data_root / "sf0.01", reversed(query_names)
    ) as wait_for:
        yield lambda name: wait_for(name)[1]


@pytest.fixture
def result(table_of):
    return lambda name: table_of(name).to_pandas()


@pytest.fixture
def exact(data_root):
    return lambda sql: run_sql(data_root / "sf0.01", sql).to_pandas()


def covered(points: pd.DataFrame) -> pd.Series:
    return points["rows_total"].between(
        points["forecast_lower"], points["forecast_upper"]
    )


def assert_same_keys(actual: pd.DataFrame, expected: pd.DataFrame):
    assert len(actual) == len(expected) == len(actual.merge(expected, on=ROW_KEY))


def assert_near_quantile(estimate, values, quantile):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= 0.005 * len(values) + 1


def test_forests_flag_five_percent_of_training_rows_and_most_extreme_outliers(
    result, exact
):
    models = result("forest_train").set_index(SERIES_KEY)
    scores = result("forest_score_history")
    assert_same_keys(scores, exact(features_sql.FEATURE_STANDARDIZE))
    assert models["cut"].between(0.45, 0.8).mean() >= 0.99
    assert (models["deepest"] <= models["depth_limit"]).all()
    assert (models["flagged"] <= np.ceil(0.05 * models["samples"])).all()
    assert (
        scores.groupby(SERIES_KEY)["is_anomaly"].sum().to_dict()
        == models["flagged"].to_dict()
    )
    assert 0.04 <= scores["is_anomaly"].mean() <= 0.07
    assert scores.query("abs(z_score) >= 6")["is_anomaly"].mean() >= 0.5


def test_forests_score_unseen_outliers_below_inliers(result):
    scores = result("forest_score_unseen")
    assert (scores["has_model"] == scores["anomaly_score"].notna()).all()
    scores = scores.query("has_model")
    is_outlier = scores["z_score"].abs() >= 6
    outlier_scores, inlier_scores = (
        scores["anomaly_score"][mask].to_numpy() for mask in (is_outlier, ~is_outlier)
    )
    assert scores["is_anomaly"].mean() <= 0.3
    assert (outlier_scores[:, None] < inlier_scores).mean() >= 0.75


def test_streaming_scores_match_batch_scores(table_of):
    assert_same_rows(table_of("stream_forest_scoring"), table_of("forest_score_unseen"))


def test_forecasts_fit_training_data(result):
    points = result("forecast_fit")
    np.testing.assert_allclose(
        points.eval("trend + weekly + daily"), points["forecast_value"]
    )
    assert np.isfinite(points[list(FORECAST)]).all(axis=None)
    assert 0.9 <= covered(points).mean() <= 0.99

    by_connector = points.eval("error = (rows_total - forecast_value) ** 2").groupby(
        "connector_id"
    )
    stddev = by_connector["rows_total"].std(ddof=0)
    assert (by_connector["error"].mean() ** 0.5 / stddev)[stddev > 0].median() < 0.93


def test_horizon_forecast_stays_near_recent_totals(result):
    horizon = result("forecast_horizon")
    points = result("forecast_fit").sort_values(SYNC_KEY)
    assert (horizon.groupby("connector_id").size() == 24).all()
    recent_median = (
        points.groupby("connector_id")
        .tail(30)
        .groupby("connector_id")["rows_total"]
        .median()
    )
    horizon_ends = horizon.query("is_horizon_end").set_index("connector_id")[
        "forecast_value"
    ]
    assert (horizon_ends / recent_median)[recent_median > 0].between(
        0.5, 2
    ).mean() >= 0.75


def test_forecasts_generalize_to_next_day(result):
    points = result("forecast_aligned_breaches").query("has_model")
    assert (points["breach"] != covered(points)).all()
    assert (
        points["breach"].mean() <= 0.15 and points["deviation_pct"].abs().median() < 20
    )

    folds = result("forecast_backtest")
    assert folds["trained_at"].nunique() == 7
    assert folds["covered"].sum() >= 0.8 * folds["test_points"].sum()
    assert (folds["mae"] < folds["baseline_mae"]).mean() > 0.5


def test_changepoints_form_one_continuous_trend_per_connector(result):
    changepoints = result("forecast_changepoints").sort_values(
        ["connector_id", "changed_at"]
    )
    assert (
        changepoints["connector_id"].nunique() >= 20
        and changepoints["connector_id"].duplicated().any()
    )
    assert changepoints["converged"].all() and (changepoints["slope_change"] != 0).all()
    previous_slopes = (
        changepoints.groupby("connector_id")["slope_after"].shift().dropna()
    )
    np.testing.assert_allclose(
        previous_slopes, changepoints["slope_before"][previous_slopes.index]
    )


def test_scoring_job_matches_individual_models(result, exact):
    scored = result("hourly_scoring_job")
    assert_same_keys(scored, exact(features_sql.LATEST_FEATURES))
    history = scored[ROW_KEY].merge(result("forest_score_history"), "left")
    np.testing.assert_array_equal(scored["anomaly_score"], history["anomaly_score"])
    horizon_ends = scored[ROW_KEY].merge(
        result("forecast_horizon").query("is_horizon_end"), "left"
    )
    np.testing.assert_array_equal(scored[list(FORECAST)], horizon_ends[list(FORECAST)])
    assert (scored["is_alert"] == (scored["alert_reasons"].map(len) > 0)).all()


def get_pending_predictions(predictions: pd.DataFrame, run_at) -> pd.DataFrame:
    is_fresh = predictions["scored_at"].between(run_at - pd.Timedelta(hours=2), run_at)
    is_unalerted_anomaly = predictions["is_anomaly"].eq(True) & predictions[
        "alerted"
    ].eq(False)
    return predictions[is_fresh & is_unalerted_anomaly]


def get_suppressed_alert_keys(alert_log: pd.DataFrame, run_at) -> set[tuple]:
    recent_alerts = alert_log[
        alert_log["fired_at"].between(run_at - pd.Timedelta(hours=1), run_at)
    ]
    return set(recent_alerts[ALERT_KEY].itertuples(index=False))


def simulate_alert_dispatch(
    run_reference_sql, runs: list[tuple]
) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    """Return the candidate alerts and the fired alerts for each `(polled_at, run_at)` run."""
    alert_log = run_reference_sql("FROM alert_log")
    predictions = run_reference_sql("FROM ml_predictions")
    outcomes = []
    for polled_at, run_at in runs:
        rule_alerts = run_reference_sql(
            alerts_sql.rule_alerts_sql(
                *(f"TIMESTAMPTZ '{t}'" for t in (polled_at, run_at))
            )
        )
        model_alerts = get_pending_predictions(predictions, run_at).assign(
            alert_type="ml_anomaly", issue="ml_anomaly"
        )
        sort_columns = [
            "severity",
            "scored_at",
            "table_name",
            "sync_time",
            "page_id",
            "item_pos",
        ]
        ascending = [name not in ("scored_at", "sync_time") for name in sort_columns]
        candidates = pd.concat([rule_alerts, model_alerts]).sort_values(
            sort_columns, ascending=ascending
        )
        deduplicated = candidates.drop_duplicates(ALERT_KEY).assign(fired_at=run_at)
        fired = deduplicated[
            ~deduplicated.set_index(ALERT_KEY).index.isin(
                get_suppressed_alert_keys(alert_log, run_at)
            )
        ]
        alert_log = pd.concat([alert_log, fired[[*ALERT_KEY, "fired_at"]]])
        predictions = predictions[
            ~predictions["prediction_id"].isin(fired["prediction_id"])
        ]
        outcomes.append((candidates, fired))
    return outcomes


def test_consecutive_dispatch_runs_match_sequential_simulation(result, exact):
    polls = sorted(exact("SELECT DISTINCT polled_at FROM listing_pages")["polled_at"])
    outcomes = simulate_alert_dispatch(exact, [(poll, poll) for poll in polls])
    expected = pd.concat(fired for _, fired in outcomes)
    actual = result("consecutive_dispatch_runs")
    matched = actual.merge(
        expected, on=[*ALERT_KEY, "fired_at", "table_name", "sync_time"]
    )
    assert (
        len(actual) == len(expected) == len(matched)
        and actual["fired_at"].nunique() == 3
    )
    assert (
        matched.query("alert_type != 'ml_anomaly'").eval("reason_x == reason_y").all()
    )


def test_scheduled_runs_use_latest_poll_within_an_hour_or_fail(result, exact):
    polls = exact("SELECT DISTINCT polled_at FROM listing_pages")["polled_at"]
    runs = result("scheduled_dispatch_job").sort_values("run_at")
    latest_polls = [
        polls[polls.between(t - pd.Timedelta(hours=1), t)].max() for t in runs["run_at"]
    ]
    assert list(runs["polled_at"]) == latest_polls and set(runs["ok"]) == {True, False}
    assert runs.query("not ok").drop(columns=["run_at", "ok"]).isna().all(axis=None)

    runs = runs.query("ok")
    outcomes = simulate_alert_dispatch(
        exact, list(zip(runs["polled_at"], runs["run_at"]))
    )
    for run, (candidates, fired) in zip(runs.itertuples(), outcomes, strict=True):
        assert (run.fired, run.suppressed) == (len(fired), len(candidates) - len(fired))
        assert run.health_alerts + run.row_alerts + run.ml_alerts == len(candidates)
        assert run.delayed == candidates["issue"].eq("delayed").sum()


def test_aligned_scoring_uses_per_sync_total_and_forecast(result, exact):
    aligned = result("aligned_scoring_job")
    join_keys = [*ROW_KEY, "anomaly_score", "merge_action"]
    assert len(aligned) == len(
        aligned.merge(result("hourly_scoring_job"), on=join_keys)
    )
    assert len(aligned) == len(aligned.merge(exact(features_sql.CONNECTOR_TOTALS)))
    fitted = aligned.merge(result("forecast_fit"), on=SYNC_KEY)
    assert len(fitted) and fitted.eval("forecast_value_x == forecast_value_y").all()
    latest = (
        aligned.query("has_forecast")
        .sort_values("sync_time")
        .groupby("connector_id")
        .tail(1)
    )
    assert 0 < latest["breach"].mean() <= 0.2
    assert not aligned.eval("pending and not is_alert").any()


def test_day_replay_uses_point_in_time_data(result, exact):
    scores = result("day_replay_job")
    assert (
        scores["scored_at"].nunique() == 24
        and scores.eval("sync_time <= scored_at").all()
    )
    assert not scores[scores["scored_at"].dt.hour < 2]["has_forest"].any()
    forest_scores = scores.query("has_forest")
    assert 0.02 <= forest_scores["is_anomaly"].mean() <= 0.4
    assert (
        forest_scores.query("abs(z_score) >= 6")["is_anomaly"].mean()
        > forest_scores["is_anomaly"].mean()
    )

    run_at = AS_OF.replace(hour=3, minute=30)
    expected = exact(
        f"""WITH sync_records AS (FROM main.sync_records WHERE ingested_at <= '{run_at}'),
            snapshot_files AS (FROM main.snapshot_files WHERE modified_at <= '{run_at}')
        FROM ({features_sql.MERGED_LATEST_FEATURES})"""
    )
    actual = scores[scores["scored_at"] == run_at]
    assert_same_keys(actual, expected)
    joined = actual.merge(expected, on=ROW_KEY)
    np.testing.assert_allclose(joined["z_score_x"], joined["z_score_y"], atol=1e-9)


def test_approx_quantiles_are_within_rank_tolerance(result, exact):
    row_counts = exact(common_sql.FACTS).groupby("connector_id")["rows_updated"]
    volume_quantiles = result("approx_volume_quantiles")
    assert len(volume_quantiles) == row_counts.ngroups
    for row in volume_quantiles.itertuples():
        values = row_counts.get_group(row.connector_id)
        assert (row.facts, row.min_rows, row.max_rows) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in [
            (row.p05, 0.05),
            (row.p50, 0.5),
            (row.p95, 0.95),
            (row.p99, 0.99),
        ]:
            assert_near_quantile(estimate, values, quantile)

    scores = (
        exact("FROM ml_predictions")
        .dropna(subset="anomaly_score")
        .groupby("connector_id")
    )
    cutoffs = result("approx_score_cutoffs")
    assert len(cutoffs) == scores.ngroups
    for row in cutoffs.itertuples():
        values = scores.get_group(row.connector_id)["anomaly_score"]
        expected_shares = [(values < 0).mean(), (values < -0.1).mean()]
        assert [row.share_negative, row.share_below_threshold] == pytest.approx(
            expected_shares
        )
        assert_near_quantile(row.cutoff, values, 0.05)
        assert_near_quantile(row.median_score, values, 0.5)


def test_approx_distinct_counts_are_within_five_percent(result, exact):
    facts = exact(common_sql.FACTS)
    dates = facts["sync_time"].dt.date
    daily_counts = result("approx_active_series")
    assert sorted(daily_counts["sync_date"]) == sorted(dates.unique())
    for day in daily_counts.to_dict("records"):
        for suffix, window_days in [("", 1), ("_7d", 7)]:
            window_start = day["sync_date"] - pd.Timedelta(days=window_days - 1)
            series = facts.loc[
                dates.between(window_start, day["sync_date"]), SERIES_KEY
            ].drop_duplicates()
            estimates = [day[f"connectors{suffix}"], day[f"series{suffix}"]]
            exact_counts = [series["connector_id"].nunique(), len(series)]
            assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
