"""Point-in-time snapshots of a connector and its recent syncs, as JSON files or typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwatch.functions.documents import parse_json_object
from syncwatch.functions.rows import top_n_per_key, with_column_evaluated_once
from syncwatch.functions.text import fill
from syncwatch.functions.times import (
    hour_partition,
    hour_path,
    format_iso_timestamp,
    parse_instant,
)
from syncwatch.operators.connectors import connector_columns
from syncwatch.schemas import SNAPSHOT_JSON

# Target number of files per task. Parsed files are much larger in memory than in storage.
FILES_PER_TASK = 10_000

_PAYLOAD_TEMPLATE = (
    '{{"ingested_at":"{time}","connector":{connector_json},"history":[{entries}]}}'
)


def to_snapshot_files(resolved: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build one JSON snapshot per hour and connector from its latest poll that did not fail.

    If `per` is given, build one for each combination of values in those columns.
    """
    keyed_polls = resolved.filter(F.col("outcome") != "failed").withColumn(
        "object_key", fill("{hour}/{connector_id}.json", hour=hour_path("polled_at"))
    )
    order = [F.desc("polled_at"), F.desc("page_id"), F.desc("item_pos")]
    entries = F.array_join("history_json", ",", null_replacement="null")
    return top_n_per_key(keyed_polls, ["object_key", *per], order).select(
        "object_key",
        F.col("polled_at").alias("modified_at"),
        fill(
            _PAYLOAD_TEMPLATE, time=format_iso_timestamp("polled_at"), entries=entries
        ).alias("payload"),
    )


def merge_uploads(stored: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert files by object key. An upload replaces the stored file unless the stored one is newer."""
    files = stored.unionByName(
        uploads.withColumn("new", F.lit(True)), allowMissingColumns=True
    )
    return top_n_per_key(
        files, ["object_key"], [F.desc("modified_at"), F.desc("new")]
    ).drop("new")


def filter_by_hour_range(
    files: DataFrame, start_hour: str, end_hour: str | None = None
) -> DataFrame:
    """Filter files to a single hour or an inclusive range of hours, given as `YYYY/MM/DD/HH`."""
    end_hour = end_hour or start_hour
    key = F.col("object_key")
    return files.filter(
        (key >= start_hour) & ((key < end_hour) | key.startswith(end_hour))
    )


def parse_snapshot_files(files: DataFrame) -> DataFrame:
    """Add each file's hour partition `dt`, a validation `verdict` and, if `ok`, the snapshot columns.

    The failure verdicts, in evaluation order, are `empty`, `malformed`, `no_id` and `bad_time`.
    A history entry with an unparseable timestamp is kept with a null `sync_time`.
    """
    parsed = with_column_evaluated_once(
        files, "document", parse_json_object("payload", SNAPSHOT_JSON)
    )
    ingested_at = parse_instant(F.col("document.ingested_at"))
    verdict = (
        F.when(F.coalesce("payload", F.lit("")) == "", "empty")
        .when(F.col("document").isNull(), "malformed")
        .when(F.coalesce("document.connector.id", F.lit("")) == "", "no_id")
        .when(ingested_at.isNull(), "bad_time")
        .otherwise("ok")
    )
    is_valid = F.col("verdict") == "ok"
    history = F.transform(
        "document.history",
        lambda entry: entry.withField("sync_time", parse_instant(entry["sync_time"])),
    )
    return (
        with_column_evaluated_once(parsed, "verdict", verdict)
        .withColumns(
            {
                "dt": hour_partition("object_key"),
                "connector_id": F.when(is_valid, F.col("document.connector.id")),
                "ingested_at": F.when(is_valid, ingested_at),
                "connector": F.when(is_valid, F.col("document.connector")),
                "history": F.when(is_valid, history),
            }
        )
        .transform(flatten_connector)
        .drop("document")
    )


def flatten_connector(snapshots: DataFrame) -> DataFrame:
    """Flatten the `connector` struct into the same columns that connector listings use."""
    return snapshots.withColumns(connector_columns()).drop("connector")


def history_count_columns() -> dict[str, Column]:
    """Return expressions for a history's entry count, table stats count and total updated rows, by name."""
    zero = F.lit(0).cast("bigint")

    def sum_array(values: Column) -> Column:
        return F.coalesce(
            F.aggregate(F.array_compact(values), zero, lambda acc, x: acc + x), zero
        )

    tables = F.col("history.data")
    return {
        "entries": F.coalesce(F.array_size("history"), F.lit(0)),
        "table_stats": sum_array(
            F.transform(tables, lambda t: F.array_size(F.map_keys(t)))
        ),
        "rows_updated_sum": sum_array(
            F.transform(tables, lambda t: sum_array(F.map_values(t)["rows_updated"]))
        ),
    }


def explode_history(snapshots: DataFrame) -> DataFrame:
    """Explode to one row per snapshot, history entry and table. The latest entry has `history_pos` 0.

    Snapshots without entries and entries without tables each keep one row, filled with nulls.
    """
    snapshot_cols = [name for name in snapshots.columns if name != "history"]
    entries = snapshots.select(
        *snapshot_cols, F.posexplode_outer("history").alias("history_pos", "entry")
    )
    tables = entries.select(
        *snapshot_cols,
        "history_pos",
        "entry.status",
        "entry.sync_time",
        F.explode_outer("entry.data").alias("table_name", "counts"),
    )
    return tables.select("*", "counts.*").drop("counts")


def get_latest_snapshots(snapshots: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest snapshot per connector, optionally also grouped by the `per` columns."""
    order = [F.desc("ingested_at"), F.desc("snapshot_id")]
    return top_n_per_key(snapshots, ["connector_id", *per], order)
