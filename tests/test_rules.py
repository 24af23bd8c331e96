"""Tests for the health and volume rules, including threshold boundary cases."""

import pytest

from syncwatch.operators import health
from syncwatch.settings import AlertSettings
from tests.builders import (
    NOW,
    time_at,
    entry,
    make_record,
    make_reports_df,
    make_snapshot,
    make_snapshots_df,
    zulu,
)
from tests.support import rows

STALE_TIMESTAMP = zulu(time_at(hours=-5))


def make_row_count_history(previous, current) -> list[dict]:
    return [entry(orders=current), entry(orders=previous)]


def test_detects_health_issues(spark):
    stale_fields = {"succeeded_at": STALE_TIMESTAMP}
    cases = {
        "healthy": ({}, []),
        "nothing known": (dict(status=None, paused=None, succeeded_at=None), []),
        "error": (dict(sync_state="ERROR", paused=True, **stale_fields), ["broken"]),
        "padded": (dict(sync_state=" error"), []),
        "flag": (
            dict(paused=True, sync_state="rescheduled", **stale_fields),
            ["paused"],
        ),
        "broken update": (
            dict(update_state="Incomplete", **stale_fields),
            ["broken", "delayed"],
        ),
        "paused state": (
            dict(sync_state="paused", **stale_fields),
            ["delayed", "paused"],
        ),
        "rescheduled": (dict(sync_state="rescheduled"), ["rescheduled"]),
        "just in time": (dict(succeeded_at=zulu(time_at(-120))), []),
        "just too late": (
            dict(succeeded_at=zulu(time_at(-120, microseconds=-1))),
            ["delayed"],
        ),
        "no plan": (dict(sync_frequency=0, **stale_fields), []),
        "rarely": (dict(sync_frequency=2**31 - 1, **stale_fields), []),
        "unreadable": (dict(succeeded_at="2020-01-01T00:00:00+00:00"), []),
    }
    snapshots_df = make_snapshots_df(
        spark, [make_snapshot(name, **fields) for name, (fields, _) in cases.items()]
    )
    actual = dict(
        rows(health.with_health_issues(snapshots_df), "connector_id", "issues")
    )
    assert actual == {name: issues for name, (_, issues) in cases.items()}


def test_health_alerts_have_expected_severity_and_reason(spark):
    snapshots = [
        make_snapshot(
            "a", sync_state="Error", failed_at=zulu(time_at(-179)), succeeded_at=""
        ),
        make_snapshot(
            "b",
            sync_state=None,
            update_state="failed",
            schema=None,
            succeeded_at="once",
        ),
        make_snapshot("c", paused=True, succeeded_at=None, schema=""),
        make_snapshot("d", sync_state="rescheduled", succeeded_at=STALE_TIMESTAMP),
    ]
    alerts_df = health.build_health_alerts(
        make_snapshots_df(spark, snapshots), AlertSettings(source_label="X")
    )
    assert rows(alerts_df, "connector_id", "connector_name", "severity", "reason") == [
        (
            "a",
            "A",
            "critical",
            "Connector in 'error' (failing ~2h). Last success: never",
        ),
        ("b", "b", "critical", "Connector in ''. Last success: once"),
        ("c", "", "warning", "Connector paused. Last sync: never"),
        ("d", "D", "warning", "Last sync 300 min ago; expected every 60 min"),
        ("d", "D", "warning", f"Sync rescheduled by X. Last sync: {STALE_TIMESTAMP}"),
    ]


@pytest.mark.parametrize("limit", [100_000, 2], ids=["whole", "split"])
def test_outage_spans_missing_hours_and_ends_at_healthy_snapshot(
    spark, max_group_rows, limit
):
    max_group_rows(limit)
    pause_states = [
        (-9, True),
        (-5, True),
        (-4, True),
        (-4, False),
        (-2, True),
        (-1, True),
    ]
    snapshots = [
        make_snapshot(time=time_at(hours=hour), paused=paused)
        for hour, paused in pause_states
    ]
    outages_df = health.find_outages(make_snapshots_df(spark, snapshots))
    assert rows(
        outages_df, "started_at", "resolved_at", "snapshots", "duration_minutes"
    ) == [
        (time_at(hours=-9), time_at(hours=-4), 2, 300),
        (time_at(hours=-2), None, 2, 60),
    ]


def test_detects_past_delays_across_day_boundaries(spark):
    sync_times = [
        time_at(days=-5),
        time_at(days=-5, hours=2),
        time_at(days=-2),
        time_at(-121),
    ]
    frequencies = [60, 60, None, 60]
    records = [
        make_record(sync_time, 1, sync_frequency=frequency)
        for sync_time, frequency in zip(sync_times, frequencies)
    ]
    delays_df = health.find_past_delays(make_reports_df(spark, records), until=NOW)
    assert rows(
        delays_df, "last_success_at", "next_success_at", "delayed_from", "gap_minutes"
    ) == [
        (sync_times[1], sync_times[2], time_at(days=-5, hours=4), 70 * 60),
        (sync_times[3], None, time_at(-1), 121),
    ]
