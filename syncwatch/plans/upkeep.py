"""Maintenance jobs: operational metrics and storage compaction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.functions.times import instant
from syncwatch.operators import metrics
from syncwatch.operators.connectors import parse_connector_listings
from syncwatch.operators.histories import resolve_histories
from syncwatch.plans.dispatch import run_name, run_time
from syncwatch.plans.report import JobReport, build_job_report
from syncwatch.sources.store import KeyedTable
from syncwatch.sources.warehouse import Warehouse


def run_metrics(
    warehouse: Warehouse, pages_df: DataFrame, responses_df: DataFrame, as_of: datetime
) -> JobReport:
    """Store the gauge and counter values after the dispatch at `as_of`.

    The job is incremental: it reads only the polls and alerts dated after the previous metrics
    run, and adds them to that run's values.
    """
    current_run = run_name(as_of)
    previous_run = max(
        (name for name in warehouse.metrics.runs() if name < current_run), default=""
    )
    since = run_time(previous_run) if previous_run else None

    def filter_new_rows(df: DataFrame, time_col: str) -> DataFrame:
        df = df.filter(F.col(time_col) <= instant(as_of))
        return df.filter(F.col(time_col) > instant(since)) if since else df

    listings_df = parse_connector_listings(filter_new_rows(pages_df, "polled_at"))
    dispatch_runs = {
        name
        for name in warehouse.raised_alerts.runs()
        if previous_run < name <= current_run
    }
    raised_df = warehouse.raised_alerts.read_runs(dispatch_runs)
    new_metrics_df = metrics.ingest_metrics(
        resolve_histories(listings_df, filter_new_rows(responses_df, "polled_at"))
    ).union(
        metrics.alert_metrics(
            raised_df, filter_new_rows(warehouse.alert_log.read(since), "fired_at")
        )
    )
    if dispatch_runs:
        latest_alerts_df = warehouse.raised_alerts.read_runs([max(dispatch_runs)])
        new_metrics_df = new_metrics_df.union(metrics.health_metrics(latest_alerts_df))
    metrics_df = metrics.carried_over(
        warehouse.metrics.read_runs([previous_run]), new_metrics_df
    ).union(
        metrics.model_metrics(warehouse.predictions.read(), warehouse.forests.read())
    )
    stored_df = warehouse.metrics.append(
        current_run, metrics_df.withColumn("as_of", instant(as_of))
    )
    return build_job_report(
        "metrics", stored_df.groupBy("metric").count(), metrics=stored_df
    )


def run_compaction(warehouse: Warehouse) -> JobReport:
    """Compact the patches of all keyed tables, refresh the tails, and report superseded folders.

    Running jobs may still be reading those folders, so deleting them is left to the operator.
    """
    summary_rows = []
    for table in warehouse.tables():
        if isinstance(table, KeyedTable):
            table.compact()
        if superseded := table.superseded_folders():
            summary_rows.append({"table": table.path, "superseded": superseded})
    return JobReport("compaction", True, summary_rows)
