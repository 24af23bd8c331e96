"""Strict JSON parsing for text that may be truncated or malformed."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# The field name is random so that input text cannot spoof the sentinel.
_SENTINEL_FIELD = f"seal_{uuid4().hex}"


def parse_json_object(text: Column | str, struct_type: str) -> Column:
    """Parse text into a struct, returning null unless it is exactly one complete JSON object.

    On its own, `from_json` returns partial results for malformed documents and ignores trailing
    content after valid ones. Wrapping the text in an array that ends with a sentinel detects both:
    the sentinel is the second and last element only if the text was a single, complete value.
    Unknown fields are ignored.
    """
    item_type = f"{struct_type.removesuffix('>')}, {_SENTINEL_FIELD} boolean>"
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_FIELD}":['),
            text,
            F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
        ),
        f"{_SENTINEL_FIELD} array<{item_type}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed[_SENTINEL_FIELD]
        is_valid = (
            parsed["unreadable"].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_SENTINEL_FIELD]
        )
        return F.when(is_valid, F.get(items, 0).dropFields(_SENTINEL_FIELD))

    # Binding the result to a lambda variable parses the text once, however many fields are read.
    return F.get(F.transform(F.array(envelope), unwrap), 0)
