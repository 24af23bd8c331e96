"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from syncwatch.cli import COMMANDS, main
from tests.builders import (
    NOW,
    make_alert,
    make_arrow_table,
    time_at,
    connector,
    entry,
    make_hourly_records,
    make_listing_page,
    make_history_response,
    make_snapshot,
    make_snapshot_file,
    write_inputs,
)
from tests.support import rows

AS_OF_ARGS = ["--as-of", NOW.isoformat()]
SMALL_DROP_HISTORY = [entry(time=NOW, orders=85), entry(time=time_at(-30), orders=100)]


@pytest.fixture
def run(warehouse, capsys):
    """Provide a command runner for the test warehouse that returns (exit code, report lines)."""

    def run_command(*args):
        exit_code = main([*map(str, args), "--root", warehouse.root])
        reports = map(json.loads, capsys.readouterr().out.splitlines())
        return exit_code, [line for report in reports for line in report["lines"]]

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_jobs_run_in_sequence(warehouse, run, tmp_path):
    input_dir = write_inputs(
        tmp_path / "inputs",
        sync_records=make_hourly_records([100] * 10),
        listing_pages=[make_listing_page(connector())],
        history_responses=[make_history_response(data=SMALL_DROP_HISTORY)],
        connector_snapshots=[make_snapshot()],
    )
    input_args = ["--inputs", input_dir]
    assert run("import-tables", *input_args, "--tables", "sync_records") == (0, [])
    assert (
        run("ingest", *input_args, "--poll", NOW, "--group", "main")[1][0]["succeeded"]
        == 1
    )
    assert run("connectors", *input_args, *AS_OF_ARGS) == (
        0,
        [{"merge_action": "inserted", "count": 1}],
    )
    assert run("merge-features", "--hour", "2025/03/10/23")[1][0]["files"] == 1
    assert run("train", *AS_OF_ARGS)[0] == 1
    assert run("train", *AS_OF_ARGS, "--min-samples", 12)[0] == 0
    assert run("score", *AS_OF_ARGS)[1][0]["scored"] == 1
    assert (
        run("dispatch", *input_args, *AS_OF_ARGS, "--drop-pct", 10)[1][0]["row_alerts"]
        == 1
    )
    assert run("dispatch", *input_args, "--as-of", time_at(61), "--replay")[0] == 1
    assert [line["sent"] for line in run("export-files", "--target", tmp_path)[1]] == [
        12,
        1,
    ]
    compacted_tables = [line["table"] for line in run("compact")[1]]
    assert warehouse.predictions.path in compacted_tables


def test_imports_individual_snapshot_files(run, tmp_path):
    snapshot_file = make_snapshot_file(history=SMALL_DROP_HISTORY)
    path = tmp_path / "bucket" / snapshot_file["object_key"]
    path.parent.mkdir(parents=True)
    path.write_text(json.dumps(json.loads(snapshot_file["payload"]), indent=2))
    run("import-files", "--files", tmp_path / "bucket")
    assert run("hourly-features", "--hour", "2025/03/10/23")[1][0]["rows_written"] == 2


def test_stream_processes_available_files(warehouse, run, tmp_path):
    (tmp_path / "source").mkdir()
    candidates = make_arrow_table(
        "alert_candidates", [make_alert(time_at(minute)) for minute in (0, 5, 11)]
    )
    pq.write_table(candidates, tmp_path / "source" / "part.parquet")
    run("watch", "cooldown", "--source", tmp_path / "source", "--cooldown-minutes", 10)
    assert rows(warehouse.alert_log.read(), "fired_at") == [
        (time_at(0),),
        (time_at(11),),
    ]


def test_query_command_writes_output(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "inputs", connector_snapshots=[make_snapshot(paused=True)]
    )
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "connector_status_board",
            "--inputs",
            input_dir,
            *AS_OF_ARGS,
            "--output",
            output_path,
        ]
    )
    assert rows(spark.read.parquet(output_path), "health_issues", "light") == [
        ("paused", "amber")
    ]
