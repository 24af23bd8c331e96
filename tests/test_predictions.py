"""Tests for alert decisions on scores, the prediction table, and the training and scoring jobs."""

import json

import pytest

from syncwatch.operators import predictions, scoring
from syncwatch.settings import AlertSettings
from tests.builders import NOW, time_at, forecast, make_df, make_prediction
from tests.support import get_single_row, rows


def test_with_verdicts_flags_alerts_and_lists_reasons(spark):
    low_forecast = forecast(-0.4, 2000, 4150.5)
    records = [
        make_prediction(
            "both", anomaly_score=-0.1234, rows_updated=12345, **low_forecast
        ),
        make_prediction("on the bound", anomaly_score=0.0, **forecast(50, 80, 100)),
        make_prediction("no models", anomaly_score=None),
        make_prediction("below zero", anomaly_score=0.9, **forecast(-500, -1, 500)),
    ]
    verdicts_df = scoring.with_verdicts(make_df(spark, "score_feed", records))
    assert rows(
        verdicts_df, "table_name", "confidence", "deviation_pct", "is_alert"
    ) == [
        ("below zero", 0, 0, False),
        ("both", pytest.approx(0.6234), pytest.approx(517.25), True),
        ("no models", None, None, False),
        ("on the bound", 0.5, 25, False),
    ]
    assert get_single_row(verdicts_df.filter("size(alert_reasons) > 0"))[
        "alert_reasons"
    ] == [
        "ML anomaly detected (score=-0.123, confidence=62.3%)",
        "Outside forecast bounds (actual=12,345, expected=2,000 [-0–4,150])",
    ]


def test_model_alerts_include_only_pending_predictions(spark):
    records = [
        make_prediction(
            "just fresh", scored_at=time_at(-120), alert_reasons=["a", None, "b"]
        ),
        make_prediction("wordless", alert_reasons=[None]),
        make_prediction("stale", scored_at=time_at(-120, microseconds=-1)),
        make_prediction("sent", alerted=True),
        make_prediction("unknown", alerted=None),
        make_prediction("breach only", is_anomaly=False),
    ]
    predictions_df = make_df(spark, "ml_predictions", records)
    pending = rows(
        predictions.build_model_alerts(predictions_df, NOW),
        "table_name",
        "reason",
        "details",
    )
    reasons = {table: reason for table, reason, _ in pending}
    assert reasons == {"just fresh": "a; b", "wordless": "ML anomaly detected"}
    assert json.loads(pending[0][2])["alert_reasons"] == ["a", None, "b"]
    with_breaches_df = predictions.build_model_alerts(
        predictions_df, NOW, AlertSettings(alert_on_breach=True)
    )
    assert with_breaches_df.count() == 3
