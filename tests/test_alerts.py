"""Tests for alert ordering, suppression and message formatting."""

import random
import re

import pytest

from syncwatch.functions.rows import with_global_row_number
from tests.builders import time_at
from tests.support import rows


def test_rows_are_numbered_across_partitions(spark, session_setting):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = with_global_row_number(
        spark.range(1000).selectExpr("id * 7 % 1000 AS value"), ["value"], "n"
    )
    assert rows(numbered_df, "value", "n") == [
        (value, value + 1) for value in range(1000)
    ]
