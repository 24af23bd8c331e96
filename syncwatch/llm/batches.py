"""Helpers for running NumPy and Arrow code over text columns in size-bounded batches."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from syncwatch.functions.arrow import build_result_schemas
from syncwatch.schemas import Schema

# A slice's intermediate arrays use roughly 30 times as much memory as its text.
SLICE_BYTES = 1 << 20

# Spark's 64 MB default is too large: each task holds several copies, in the JVM and in Python.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunks(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) ranges whose total weight, excluding the last item, is below `limit`."""
    chunk_ids = lengths_to_offsets(weights)[:-1] // limit
    return pairwise([*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(weights)])


def split_batches_by_bytes(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `limit` bytes of `text`."""
    for batch in batches:
        for start, stop in chunks(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        ):
            yield batch[start:stop]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the `data` segments delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _release_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow`, tuned for executors with little memory overhead.

    Sets a small Arrow batch size on the session unless one is already configured. Python workers
    are reused across tasks, so freed memory is returned to the OS at the end of each task.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_free_memory()

    return df.mapInArrow(process_partition, schema)


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Mapping], added_schema: Schema
) -> DataFrame:
    """Add the columns that `compute` derives from an array of texts, without a shuffle."""
    base_df = docs.drop(*added_schema)
    spark_schema, arrow_schema = build_result_schemas(added_schema)

    def append_columns(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            values = compute(batch["text"])
            for field in arrow_schema:
                batch = batch.append_column(
                    field, pa.array(values[field.name], field.type)
                )
            yield batch

    return map_batches(
        base_df, append_columns, StructType([*base_df.schema, *spark_schema])
    )
