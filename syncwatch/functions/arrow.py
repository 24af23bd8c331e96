"""Arrow input and output helpers for Python functions that run on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from syncwatch.schemas import Schema, to_ddl


def build_result_schemas(schema: Schema) -> tuple[StructType, pa.Schema]:
    """Return the Spark and Arrow result schemas. Arrow timestamps must be UTC in any session."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark_schema, to_arrow_schema(spark_schema)


def to_single_row_table(row: dict, schema: pa.Schema) -> pa.Table:
    """Build a single-row table from Python values, NumPy values and Arrow scalars."""
    return pa.Table.from_batches(to_record_batches([row], schema))


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert row dicts to record batches, kept small because each row may contain a model."""
    for chunk in batched(rows, 64):
        python_rows = [
            {
                name: v.as_py() if isinstance(v, pa.Scalar) else v
                for name, v in row.items()
            }
            for row in chunk
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(python_rows, pa.struct(schema)))


def iter_groups(
    batches: Iterable[pa.RecordBatch], min_rows: int = 1
) -> Iterator[pa.Table]:
    """Yield each group with at least `min_rows` rows from `partition_and_sort_by_time` output.

    Slicing groups out of batches is cheaper than sending small groups to Python individually.
    """
    group_batches = []
    for batch in batches:
        group_starts = set(np.flatnonzero(batch["place"].to_numpy() == 1).tolist())
        for start, stop in pairwise(sorted({0, *group_starts, len(batch)})):
            if start in group_starts:
                if sum(map(len, group_batches)) >= min_rows:
                    yield pa.Table.from_batches(group_batches)
                group_batches = []
            group_batches.append(batch.slice(start, stop - start))
    if sum(map(len, group_batches)) >= min_rows:
        yield pa.Table.from_batches(group_batches)


def iter_key_runs(
    batch: pa.RecordBatch, key: Sequence[str]
) -> Iterator[tuple[list, slice]]:
    """Yield the key values and row slice of each run of consecutive rows with the same key."""
    key_columns = [batch[name] for name in key]
    key_changed = np.any(
        [pc.not_equal(column[1:], column[:-1]) for column in key_columns], axis=0
    )
    for start, stop in pairwise(
        sorted({0, *np.flatnonzero(key_changed) + 1, len(batch)})
    ):
        yield [column[start].as_py() for column in key_columns], slice(start, stop)
