"""Timestamp expressions. All use UTC, regardless of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

SUNDAY, SATURDAY = 1, 7

_DATETIME_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"
_CONNECTOR_TIME_PATTERN = rf"({_DATETIME_PREFIX_PATTERN}:\d\d(?:\.\d{{1,6}})?)Z*\z"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def instant(moment: datetime) -> Column:
    """Return a timestamp literal that is independent of the system time zone."""
    return F.lit(as_utc(moment))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_to_units(micros: Column, unit: int) -> Column:
    """Convert microseconds to whole units, rounding toward negative infinity."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the period containing the timestamp."""
    return floor_to_units(F.unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def calendar_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return weekday (Sunday is 1), hour, weekend flag (0 or 1) and ISO week by column name."""
    date = utc_date(timestamp)
    weekday = F.dayofweek(date)
    return {
        "day_of_week": weekday,
        "hour_of_day": utc_hour(timestamp),
        "is_weekend": weekday.isin(SUNDAY, SATURDAY).cast("int"),
        "week_of_year": F.weekofyear(date),
    }


def hour_path(timestamp: Column | str) -> Column:
    """Format a timestamp as `YYYY/MM/DD/HH`, the prefix of a snapshot's object key."""
    date = F.translate(utc_date(timestamp).cast("string"), "-", "/")
    return F.format_string("%s/%02d", date, utc_hour(timestamp))


def hour_partition(object_key: Column | str) -> Column:
    """Convert an object key's hour prefix to a `YYYY-MM-DD-HH` partition value."""
    return F.translate(F.substring(object_key, 1, len("YYYY/MM/DD/HH")), "/", "-")


def format_hour_partition(moment: datetime) -> str:
    """Format a datetime as a `YYYY-MM-DD-HH` partition value."""
    return as_utc(moment).strftime("%Y-%m-%d-%H")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp like `2025-03-10T22:45:07.120000+00:00`, omitting a zero fraction."""
    fraction = F.pmod(F.unix_micros(timestamp), F.lit(SECOND))
    return F.format_string(
        "%sT%02d:%02d:%02d%s+00:00",
        utc_date(timestamp).cast("string"),
        utc_hour(timestamp),
        F.pmod(period_index(timestamp, MINUTE), F.lit(60)),
        F.pmod(period_index(timestamp, SECOND), F.lit(60)),
        F.when(fraction > 0, F.format_string(".%06d", fraction)).otherwise(""),
    )


def parse_connector_time(text: Column | str) -> Column:
    """Parse a connector's success or failure timestamp, returning null if it is malformed.

    The service writes these in UTC with any number of trailing `Z` characters and up to six
    fractional digits. Offsets and other formats are deliberately rejected.
    """
    datetime_text = F.regexp_extract(text, _CONNECTOR_TIME_PATTERN, 1)
    return F.concat(datetime_text, F.lit("Z")).try_cast("timestamp")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in `Z` or an offset. Return null for anything else."""
    has_seconds = text.rlike(
        rf"{_DATETIME_PREFIX_PATTERN}:\d\d(?:[.,]\d+)?{_ZONE_OFFSET_PATTERN}"
    )
    omits_seconds = text.rlike(_DATETIME_PREFIX_PATTERN + _ZONE_OFFSET_PATTERN)
    return (
        F.when(has_seconds, F.replace(text, F.lit(","), F.lit(".")))
        .when(omits_seconds, F.regexp_replace(text, _DATETIME_PREFIX_PATTERN, "$0:00"))
        .try_cast("timestamp")
    )
