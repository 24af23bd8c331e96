"""String column expressions for formatting reasons and messages."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML special characters. The ampersand must come first to avoid double-escaping the others.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def fill(template: str, **values: Column) -> Column:
    """Replace each `{name}` with the matching keyword argument, or else the column of that name.

    The result is null if any substituted value is null.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(
                (values[name] if name in values else F.col(name)).cast("string")
            )
    return F.concat(*parts)


def format_decimal(
    value: Column, decimals: int = 0, *, grouped: bool = False
) -> Column:
    """Format a number with fixed decimal places, rounding its exact value half to even.

    If `grouped` is true, use commas as thousands separators.
    """
    if decimals:
        # The JVM treats the double closest to half the last decimal place (e.g. 0.0005) as a tie.
        half_unit = float(f"5e-{decimals + 1}")
        rounded = F.signum(value) * round(half_unit, decimals)
        value = F.when(F.abs(value) == half_unit, rounded).otherwise(value)
    formatted = F.format_number(value, decimals)
    return formatted if grouped else F.replace(formatted, F.lit(","))


def map_lookup(key: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Look up `key` in `mapping` by exact match, falling back to `default`."""
    map_col = F.create_map(
        *(F.lit(text) for entry in mapping.items() for text in entry)
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def escape_html(text: Column) -> Column:
    """Escape text for use in HTML element content or a quoted attribute."""
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def sanitize_header(text: Column) -> Column:
    """Replace each non-Latin-1 character with `?` so the text can be encoded in an HTTP header."""
    return F.regexp_replace(text, r"[^\x00-\xFF]", "?")


def to_title_case(identifier: Column | str) -> Column:
    """Convert a snake_case identifier to title case, e.g. `row_anomaly` to `Row Anomaly`."""
    return F.initcap(F.translate(identifier, "_", " "))
