"""Tests for the timestamp, number, text and JSON column expressions."""

import html
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from syncwatch.functions import text, times
from syncwatch.functions.documents import parse_json_object
from syncwatch.settings import AlertSettings, ModelSettings
from tests.builders import time_at, make_df

VALUE_COLUMN = "value"


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    input_df = make_df(
        spark, {VALUE_COLUMN: data_type}, [{VALUE_COLUMN: value} for value in values]
    )
    return input_df.select(expression).toArrow()[0].to_pylist()


def test_parse_connector_time_accepts_only_service_format(spark):
    valid_cases = {
        "2025-03-10T12:00:05Z": utc_datetime(2025, 3, 10, 12, 0, 5),
        "2025-03-10T12:00:05": utc_datetime(2025, 3, 10, 12, 0, 5),
        "2025-03-10T12:00:05.5ZZ": utc_datetime(2025, 3, 10, 12, 0, 5, 500_000),
        "2024-02-29T23:59:59.999999Z": utc_datetime(2024, 2, 29, 23, 59, 59, 999_999),
    }
    invalid_inputs = [
        "2025-03-10T12:00:05+00:00",
        "2025-03-10T12:00:05.1234567Z",
        "2025-03-10T12:00:05Z\n",
        "2025-03-10 12:00:05",
        "2025-02-29T12:00:05Z",
        "2025-03-10T24:00:00Z",
        "2025-03-10T12:00:60Z",
        "2025-03-10",
        "",
        None,
    ]
    actual = evaluate_expression(
        spark, times.parse_connector_time(VALUE_COLUMN), [*valid_cases, *invalid_inputs]
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_instant_requires_timezone(spark):
    expected = {
        "2025-03-10T12:00:05Z": utc_datetime(2025, 3, 10, 12, 0, 5),
        "2025-03-10T12:00:05.25+05:30": utc_datetime(2025, 3, 10, 6, 30, 5, 250_000),
        "2025-03-10T12:00-0100": utc_datetime(2025, 3, 10, 13, 0),
        "2025-03-10T12:00:05": None,
        "2025-13-10T12:00:05Z": None,
        "pending": None,
    }
    assert evaluate_expression(
        spark, times.parse_instant(F.col(VALUE_COLUMN)), expected
    ) == list(expected.values())


def test_calendar_columns_and_formatting_use_utc_in_any_session_timezone(spark):
    timestamps = [
        time_at(),
        time_at(microseconds=120),
        utc_datetime(2024, 12, 30, 0, 0),
        utc_datetime(1969, 12, 28, 23, 59, 1),
    ]
    calendar = times.calendar_columns(VALUE_COLUMN)
    parts = F.struct(
        *calendar.values(),
        times.hour_path(VALUE_COLUMN),
        times.format_iso_timestamp(VALUE_COLUMN),
    )
    for timestamp, actual in zip(
        timestamps, evaluate_expression(spark, parts, timestamps, "timestamp")
    ):
        assert list(actual.values()) == [
            timestamp.isoweekday() % 7 + 1,
            timestamp.hour,
            timestamp.isoweekday() > 5,
            timestamp.isocalendar().week,
            f"{timestamp:%Y/%m/%d/%H}",
            timestamp.isoformat(),
        ]


def test_floor_to_units_rounds_toward_negative_infinity(spark):
    micros = [0, times.MINUTE - 1, times.MINUTE, -1, -times.MINUTE, 2**62]
    actual = evaluate_expression(
        spark, times.floor_to_units(F.col(VALUE_COLUMN), times.MINUTE), micros, "bigint"
    )
    assert actual == [value // times.MINUTE for value in micros]


@pytest.mark.parametrize("decimals, grouped", [(0, True), (1, False), (3, False)])
def test_format_decimal_matches_python_formatting(spark, decimals, grouped):
    rng = random.Random(decimals)
    rounding_ties = [(n + 0.5) / 10**decimals for n in range(-2000, 2000)]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-6, 13) for _ in range(2000)
    ]
    values = [*rounding_ties, *random_values, 0.0, -1e-12, 31.25]
    format_expr = text.format_decimal(F.col(VALUE_COLUMN), decimals, grouped=grouped)
    actual = evaluate_expression(spark, format_expr, values, "double")
    assert actual == [format(value, f"{',' * grouped}.{decimals}f") for value in values]


def test_escapes_html_and_sanitizes_header_characters(spark):
    name = "R&D <b> \"x\" 'y' café 注 🚚"
    assert evaluate_expression(
        spark, text.escape_html(F.col(VALUE_COLUMN)), [name]
    ) == [html.escape(name)]
    assert evaluate_expression(
        spark, text.sanitize_header(F.col(VALUE_COLUMN)), [name]
    ) == [name[:-3] + "? ?"]


def test_parse_json_object_accepts_only_a_single_complete_object(spark):
    # Synthetic malformed documents.
    malformed = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}, {"n": 2}',
        '[{"n": 1}]',
        "{'n': 1}",
        "<html>",
    ]
    malformed += [
        '{"n": 1}],"x":[1',
        '{"n": 1},{}]}',
        '{}],"items":[{"n": 1}',
        '{"n": 1},{"x":[1',
    ]
    non_objects = ["null", "7", " ", "", None]
    valid_cases = {' {"other": [1, {}], "n": 1} ': {"n": 1}, "{}": {"n": None}}
    actual = evaluate_expression(
        spark,
        parse_json_object(VALUE_COLUMN, "struct<n int>"),
        [*valid_cases, *malformed, *non_objects],
    )
    assert actual == [*valid_cases.values(), *[None] * len(malformed + non_objects)]


def test_broken_states_are_normalized_and_include_builtin_states():
    states = AlertSettings(broken_states=" Degraded,, ERROR ").all_broken_states
    assert states == ["broken", "degraded", "error", "failed"]


@pytest.mark.parametrize(
    "kind, values",
    [
        (AlertSettings, {"drop_pct": 0}),
        (AlertSettings, {"cooldown_minutes": -1}),
        (ModelSettings, {"min_samples": 1}),
        (ModelSettings, {"contamination": 0.7}),
    ],
)
def test_rejects_invalid_settings(kind, values):
    with pytest.raises(ValueError, match=next(iter(values))):
        kind(**values)
