"""Tests for the five-stage corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import SCHEMA
from tests.support import rows


def write_inputs(path, documents: list[dict], labels: pa.Table) -> str:
    table = pa.Table.from_pylist(documents, SCHEMA)
    for name in ("score", "kept", "spans", "shard", "ids"):
        table = table.append_column(name, pa.repeat("junk", len(table)))
    pq.write_table(table, path / "documents.parquet")
    pq.write_table(labels, path / "labels.parquet")
    return str(path)


def test_empty_input_produces_no_sequences(spark, data_root, tmp_path):
    labels = pq.read_table(data_root / "sf0.001" / "labels.parquet")
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [], labels)).count() == 0
