"""Tests for splitting text batches and limiting the size of Arrow batches sent to Python."""

import pyarrow as pa

from syncwatch.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    map_batches,
    split_batches_by_bytes,
)
from tests.support import rows


def test_splits_batches_by_bytes_without_splitting_texts():
    batch = pa.record_batch({"text": ["abc", None, "abcd", "x" * 50, "", "ab"]})
    actual = [
        chunk["text"].to_pylist()
        for chunk in split_batches_by_bytes([batch, batch[:0]], limit=5)
    ]
    assert actual == [["abc", None, "abcd"], ["x" * 50], ["", "ab"]]


def test_session_config_overrides_default_batch_size_limit(spark, session_setting):
    texts_df = spark.range(0, 3000, 1, 1).selectExpr("repeat('x', 4000) || id AS text")

    def get_max_batch_bytes() -> int:
        def measure_batches(batches):
            return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

        return max(rows(map_batches(texts_df, measure_batches, "bytes bigint")))[0]

    assert get_max_batch_bytes() < 1.1 * BATCH_BYTES
    session_setting(BATCH_BYTES_CONF_KEY, 8 * BATCH_BYTES)
    assert get_max_batch_bytes() > 2 * BATCH_BYTES
