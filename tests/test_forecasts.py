"""Tests for forecasts, using synthetic series with known trend, seasonality and noise."""

import numpy as np
import pytest
from syncwatch.queries.models import forecast_changepoints
from syncwatch.settings import ModelSettings
from tests.builders import time_at, make_df, make_record, write_inputs
from tests.support import rows

TOTALS_SCHEMA = {
    "connector_id": "string",
    "sync_time": "timestamp",
    "rows_total": "bigint",
}

# Sixty days of hourly syncs before `NOW` and two days after it. The slope changes on day -31.2,
# the 15th of the 25 candidate changepoints for a model trained on those days.
HOURS = np.arange(-60 * 24, 48)
TREND = 10_000 + 100 * HOURS / 24 - 150 * np.maximum(HOURS / 24 + 31.2, 0)
WEEKLY_SEASONALITY = 400 * np.sin(2 * np.pi * HOURS / (7 * 24))
DAILY_SEASONALITY = 600 * np.cos(2 * np.pi * HOURS / 24)
NOISE_SCALE = 50


def make_totals_df(spark, series: dict[str, list[tuple]]):
    records = [
        (connector_id, *point)
        for connector_id, points in series.items()
        for point in points
    ]
    return make_df(
        spark, TOTALS_SCHEMA, [dict(zip(TOTALS_SCHEMA, record)) for record in records]
    )


@pytest.fixture(scope="module")
def totals(spark):
    values = (
        TREND
        + WEEKLY_SEASONALITY
        + DAILY_SEASONALITY
        + np.random.default_rng(1).normal(0, NOISE_SCALE, len(HOURS))
    )
    return make_totals_df(
        spark,
        {"shop": [(time_at(hours=int(h)), int(v)) for h, v in zip(HOURS, values)]},
    )


def test_detects_changepoints_beyond_lookback_window(spark, tmp_path):
    records = [
        make_record(time_at(days=-day), 1000 + 10 * abs(day - 150) + day % 3)
        for day in range(250)
    ]
    changepoints_df = forecast_changepoints(
        spark, write_inputs(tmp_path, sync_records=records)
    )
    slope_changes, change_times = zip(
        *rows(changepoints_df, "slope_change", "changed_at")
    )
    # Candidate changepoints are eight days apart.
    assert time_at(days=-158) < change_times[-1] < time_at(days=-142) and sum(
        slope_changes
    ) == pytest.approx(20, rel=0.02)


@pytest.mark.parametrize("hours", [0, None])
def test_horizon_defaults_to_24_hours(hours):
    assert ModelSettings(horizon_hours=hours).horizon_hours == 24
