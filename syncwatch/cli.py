"""Command-line interface. Each job prints a JSON report and exits with code 1 on failure."""

import inspect
import time
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import SparkSession

from syncwatch.operators.snapshots import flatten_connector
from syncwatch.plans.bootstrap import IMPORTERS, import_tables
from syncwatch.plans.cycle import run_cycle
from syncwatch.plans.dispatch import dispatch_polls, run_dispatch
from syncwatch.plans.export import run_export, run_file_export
from syncwatch.plans.features import run_feature_merge, run_hourly_features
from syncwatch.plans.ingest import land_files, refresh_connectors, run_ingest
from syncwatch.plans.replay import replay_day
from syncwatch.plans.report import JobReport, build_job_report
from syncwatch.plans.scoring import run_scoring
from syncwatch.plans.training import run_training
from syncwatch.plans.upkeep import run_compaction, run_metrics
from syncwatch.queries.catalog import QUERIES
from syncwatch.session import create_session_builder
from syncwatch.settings import AlertSettings, ModelSettings
from syncwatch.sources.inputs import (
    read_polls,
    read_snapshot_folder,
    read_table,
    read_input_stream,
)
from syncwatch.sources.relational import JDBC_URL_CONF_KEY, Database
from syncwatch.sources.warehouse import Warehouse
from syncwatch.streaming import alerts, health, tables

SNAPSHOT_STREAM = "snapshot-features"

# Stream name -> (input table, writer). Writers in ALERT_STREAMS also take alert settings.
TABLE_STREAMS = {
    "record-features": ("sync_records", tables.features_from_records),
    "forest-scores": ("sync_records", tables.forest_scores),
    "daily-totals": ("sync_records", tables.connector_volumes),
    "predictions": ("score_feed", tables.predictions_from_scores),
}
ALERT_STREAMS = {
    "health-changes": ("connector_snapshots", health.store_health_changes),
    "rule-alerts": ("connector_snapshots", alerts.log_rule_alerts),
    "cooldown": ("alert_candidates", alerts.log_candidates),
}

OPTIONS = {
    "--root": dict(required=True, help="storage root of the warehouse"),
    "--partition-days": dict(
        type=int, help="days per partition of a new root (default: 7)"
    ),
    "--inputs": dict(required=True, help="folder of the input tables"),
    "--as-of": dict(
        required=True, type=datetime.fromisoformat, help="the run's time, ISO 8601"
    ),
    "--poll": dict(
        type=datetime.fromisoformat, help="the poll to ingest (default: all)"
    ),
    "--group": dict(help="ingest only this group's connectors"),
    "--hour": dict(help="the hour to process, as YYYY/MM/DD/HH (default: all)"),
    "--last-hour": dict(help="process all hours from --hour up to this one"),
    "--since": dict(
        type=datetime.fromisoformat, help="skip what is older (default: nothing)"
    ),
    "--until": dict(
        type=datetime.fromisoformat, help="skip what is newer (default: nothing)"
    ),
    "--replay": dict(
        action="store_true", help="ignore all that is dated after --as-of"
    ),
    "--day": dict(
        required=True, type=date.fromisoformat, help="the UTC day, as YYYY-MM-DD"
    ),
    "--target": dict(required=True, help="folder that receives the exports"),
    "--tables": dict(
        nargs="+", choices=IMPORTERS, default=list(IMPORTERS), help="what to import"
    ),
    "--files": dict(
        required=True, help="folder of snapshots, as YYYY/MM/DD/HH/<name>.json"
    ),
    "stream": dict(choices=[SNAPSHOT_STREAM, *TABLE_STREAMS, *ALERT_STREAMS]),
    "--source": dict(
        required=True, help="folder in which Parquet files or JSON snapshots arrive"
    ),
    "--every": dict(
        type=int, help="seconds between batches (default: take what is there and end)"
    ),
    "query": dict(choices=QUERIES, metavar="query", help="one of: %(choices)s"),
    "--output": dict(
        help="write the result to this new Parquet folder (default: show some rows)"
    ),
}
_WAREHOUSE_OPTIONS = ["--root", "--partition-days"]
_RUN_OPTIONS = [*_WAREHOUSE_OPTIONS, "--inputs", "--as-of"]
_PERIOD_OPTIONS = [*_WAREHOUSE_OPTIONS, "--inputs", "--since", "--until"]


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.root, args.partition_days)


def _build_settings[S](settings_cls: type[S], args: Namespace) -> S:
    return settings_cls(
        **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
    )


def _import_tables(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Bootstrap the warehouse from the tables of an existing installation."""
    import_tables(_create_warehouse(spark, args), args.inputs, args.tables)
    return []


def _import_files(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Import snapshots stored as individual files."""
    land_files(
        _create_warehouse(spark, args),
        read_snapshot_folder(spark, args.files, args.hour),
    )
    return []


def _ingest(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Convert landed listings and histories into hourly JSON snapshots."""
    polls = read_polls(spark, args.inputs)
    return [run_ingest(_create_warehouse(spark, args), *polls, args.poll, args.group)]


def _update_connectors(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Refresh the connector dimension table."""
    snapshots_df = flatten_connector(
        read_table(spark, args.inputs, "connector_snapshots")
    )
    changes_df = refresh_connectors(
        _create_warehouse(spark, args), snapshots_df, args.as_of
    )
    return [build_job_report("connectors", changes_df.groupBy("merge_action").count())]


def _overwrite_hourly_features(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Overwrite the selected hours of the hourly feature table from each hour's snapshots."""
    return [
        run_hourly_features(_create_warehouse(spark, args), args.hour, args.last_hour)
    ]


def _merge_features(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Merge snapshots from the selected hours into the feature store."""
    return [
        run_feature_merge(_create_warehouse(spark, args), args.hour, args.last_hour)
    ]


def _train(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Train and save the forest and forecast models."""
    settings = _build_settings(ModelSettings, args)
    cutoff = args.as_of if args.replay else None
    return [run_training(_create_warehouse(spark, args), args.as_of, settings, cutoff)]


def _score(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Score the latest sync of each table and upsert the predictions."""
    settings = _build_settings(ModelSettings, args)
    return [
        run_scoring(
            _create_warehouse(spark, args), args.as_of, settings, replay=args.replay
        )
    ]


def _dispatch(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Generate alerts, suppress duplicates, then log and enqueue the alerts that fire."""
    polls = read_polls(spark, args.inputs)
    settings = _build_settings(AlertSettings, args)
    return [
        run_dispatch(
            _create_warehouse(spark, args),
            *polls,
            args.as_of,
            settings,
            replay=args.replay,
        )
    ]


def _dispatch_polls(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Dispatch alerts for each poll in a time range, in order and as of its poll time."""
    polls = read_polls(spark, args.inputs)
    settings = _build_settings(AlertSettings, args)
    return dispatch_polls(
        _create_warehouse(spark, args), *polls, settings, args.since, args.until
    )


def _replay_day(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Replay a past day's training and hourly scoring into a new warehouse."""
    settings = _build_settings(ModelSettings, args)
    return [replay_day(_create_warehouse(spark, args), args.inputs, args.day, settings)]


def _cycle(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Run the full cycle: ingest, merge features, train, score and dispatch."""
    warehouse = _create_warehouse(spark, args)
    polls = read_polls(spark, args.inputs)
    settings = _build_settings(AlertSettings, args), _build_settings(
        ModelSettings, args
    )
    return run_cycle(
        warehouse, *polls, args.as_of, *settings, args.since, replay=args.replay
    )


def _store_metrics(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Store the monitoring metrics (gauges and counters)."""
    return [
        run_metrics(
            _create_warehouse(spark, args), *read_polls(spark, args.inputs), args.as_of
        )
    ]


def _export(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Upsert features, predictions and alerts into the database at spark.syncwatch.jdbcUrl."""
    database = Database(spark, spark.conf.get(JDBC_URL_CONF_KEY))
    return [run_export(_create_warehouse(spark, args), database)]


def _export_files(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Write features and predictions that changed since the last export to Parquet."""
    return [run_file_export(_create_warehouse(spark, args), args.target)]


def _compact(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Compact the tables and list obsolete directories."""
    return [run_compaction(_create_warehouse(spark, args))]


def _run_stream(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Run a streaming job on files arriving in a directory."""
    while args.stream == SNAPSHOT_STREAM:
        tables.ingest_snapshot_folder(_create_warehouse(spark, args), args.source)
        if not args.every:
            return []
        time.sleep(args.every)
    table, build_writer = (TABLE_STREAMS | ALERT_STREAMS)[args.stream]
    settings = (
        [_build_settings(AlertSettings, args)] if args.stream in ALERT_STREAMS else []
    )
    writer = build_writer(
        read_input_stream(spark, args.source, table),
        _create_warehouse(spark, args),
        *settings,
    )
    trigger = (
        {"processingTime": f"{args.every} seconds"}
        if args.every
        else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()
    return []


def _run_query(spark: SparkSession, args: Namespace) -> list[JobReport]:
    """Run a predefined query on the input tables."""
    query = QUERIES[args.query]
    query_kwargs = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    result_df = query(spark, args.inputs, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
    return []


# Command name -> (handler, options, settings classes whose fields become additional options).
COMMANDS = {
    "import-tables": (
        _import_tables,
        [*_WAREHOUSE_OPTIONS, "--inputs", "--tables"],
        [],
    ),
    "import-files": (_import_files, [*_WAREHOUSE_OPTIONS, "--files", "--hour"], []),
    "ingest": (_ingest, [*_WAREHOUSE_OPTIONS, "--inputs", "--poll", "--group"], []),
    "connectors": (_update_connectors, _RUN_OPTIONS, []),
    "hourly-features": (
        _overwrite_hourly_features,
        [*_WAREHOUSE_OPTIONS, "--hour", "--last-hour"],
        [],
    ),
    "merge-features": (
        _merge_features,
        [*_WAREHOUSE_OPTIONS, "--hour", "--last-hour"],
        [],
    ),
    "train": (_train, [*_WAREHOUSE_OPTIONS, "--as-of", "--replay"], [ModelSettings]),
    "score": (_score, [*_WAREHOUSE_OPTIONS, "--as-of", "--replay"], [ModelSettings]),
    "dispatch": (_dispatch, [*_RUN_OPTIONS, "--replay"], [AlertSettings]),
    "dispatch-polls": (_dispatch_polls, _PERIOD_OPTIONS, [AlertSettings]),
    "cycle": (
        _cycle,
        [*_RUN_OPTIONS, "--since", "--replay"],
        [AlertSettings, ModelSettings],
    ),
    "replay-day": (
        _replay_day,
        [*_WAREHOUSE_OPTIONS, "--inputs", "--day"],
        [ModelSettings],
    ),
    "metrics": (_store_metrics, _RUN_OPTIONS, []),
    "export": (_export, _WAREHOUSE_OPTIONS, []),
    "export-files": (_export_files, [*_WAREHOUSE_OPTIONS, "--target"], []),
    "compact": (_compact, _WAREHOUSE_OPTIONS, []),
    "watch": (
        _run_stream,
        ["stream", *_WAREHOUSE_OPTIONS, "--source", "--every"],
        [AlertSettings],
    ),
    "query": (_run_query, ["query", "--inputs", "--as-of", "--output"], []),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("syncwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options, settings_classes) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        for settings_cls in settings_classes:
            _add_settings_arguments(subparser, settings_cls)
    return parser


def _add_settings_arguments(parser: ArgumentParser, settings_cls: type) -> None:
    group = parser.add_argument_group(inspect.getdoc(settings_cls).partition(".")[0])
    for field in fields(settings_cls):
        is_flag = field.type is bool
        kwargs = {"action": BooleanOptionalAction} if is_flag else {"type": field.type}
        option = "--" + field.name.replace("_", "-")
        group.add_argument(
            option, default=field.default, help="default: %(default)s", **kwargs
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    reports = args.run(
        SparkSession.getActiveSession() or create_session_builder().getOrCreate(), args
    )
    for report in reports:
        print(report.to_json())
    return 0 if all(report.ok for report in reports) else 1
