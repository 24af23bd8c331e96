"""Tests that every query expressible in SQL matches its DuckDB reference query."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import REFERENCE_SQL, assert_same_rows, run_sql, running_queries

# Nullable columns by table. The sample data has few nulls, so the test injects more.
NULLABLE_COLUMNS = {
    "sync_records": ["connector_name", "rows_updated", "sync_status", "sync_frequency"],
    "connector_snapshots": ["history"],
    "snapshot_files": ["payload"],
    "listing_pages": ["group_id", "http_status", "body"],
    "history_responses": ["http_status", "body"],
    "ml_predictions": [
        "rows_updated",
        "anomaly_score",
        "is_anomaly",
        "alert_reasons",
        "alerted",
    ],
    "score_feed": ["anomaly_score"],
    "alert_candidates": [
        "connector_name",
        "reason",
        "table_name",
        "sync_time",
        "scored_at",
    ],
    "alert_log": ["connector_name", "reason", "table_name", "sync_time", "scored_at"],
    "connector_metadata": ["connector_name", "paused", "last_seen_at"],
    "connector_groups": ["group_name"],
}


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    """Copy the sample tables, nulling 5% of nullable values consistently across duplicate rows."""
    folder = tmp_path_factory.mktemp("inputs")
    rng = np.random.default_rng(1)
    for table_name, columns in NULLABLE_COLUMNS.items():
        table = pq.read_table(data_root / "sf0.01" / f"{table_name}.parquet")
        unique_ids, inverse_indices = np.unique(
            table[0].to_numpy(), return_inverse=True
        )
        for column in columns:
            null_mask = (rng.random(len(unique_ids)) < 0.05)[inverse_indices]
            values = table[column].take(pa.array(np.arange(len(table)), mask=null_mask))
            table = table.set_column(table.column_names.index(column), column, values)
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def outcome_of(request, spark, folder):
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with running_queries(
        spark, folder, [test.callspec.id for test in selected_tests]
    ) as wait_for:
        yield wait_for


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(outcome_of, folder, capsys, name):
    expected = run_sql(folder, REFERENCE_SQL[name])
    result_df, actual = outcome_of(name)
    assert len(expected) > 0
    assert_same_rows(actual, expected)

    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )
