"""Bootstrap a new warehouse from the tables of an existing installation."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from syncwatch.operators.facts import reports_from_records
from syncwatch.plans.features import merge_reports
from syncwatch.plans.ingest import land_files
from syncwatch.plans.steps import run_in_parallel
from syncwatch.sources.inputs import read_table
from syncwatch.sources.warehouse import Warehouse


def _import_records(warehouse: Warehouse, records: DataFrame) -> None:
    merge_reports(warehouse, reports_from_records(records))


def _import_predictions(warehouse: Warehouse, predictions: DataFrame) -> None:
    warehouse.predictions.fill(predictions)


def _import_connectors(warehouse: Warehouse, connectors: DataFrame) -> None:
    warehouse.connectors.fill(connectors)


def _import_alert_log(warehouse: Warehouse, log: DataFrame) -> None:
    warehouse.alert_log.append(
        "imported", log.withColumnRenamed("alert_id", "source_id")
    )


IMPORTERS = {
    "sync_records": _import_records,
    "snapshot_files": land_files,
    "ml_predictions": _import_predictions,
    "connector_metadata": _import_connectors,
    "alert_log": _import_alert_log,
}


def import_tables(
    warehouse: Warehouse, input_dir: str, table_names: Iterable[str] = IMPORTERS
) -> Warehouse:
    """Copy input tables into the warehouse. Reimporting does not revert changes made by jobs."""
    spark = warehouse.spark
    tables = {name: read_table(spark, input_dir, name) for name in table_names}
    run_in_parallel(
        spark, *(partial(IMPORTERS[name], warehouse, tables[name]) for name in tables)
    )
    return warehouse
