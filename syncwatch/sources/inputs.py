"""Readers for the monitor's inputs."""

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from syncwatch import schemas
from syncwatch.files import create_file, glob
from syncwatch.schemas import to_ddl
from syncwatch.sources.warehouse import JSON_OPTIONS, RAW_OPTIONS

INPUT_SCHEMAS = {
    "sync_records": schemas.SYNC_RECORDS,
    "connector_snapshots": schemas.CONNECTOR_SNAPSHOTS,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "listing_pages": schemas.LISTING_PAGES,
    "history_responses": schemas.HISTORY_RESPONSES,
    "ml_predictions": schemas.PREDICTIONS,
    "score_feed": schemas.SCORE_FEED,
    "alert_candidates": schemas.ALERT_CANDIDATES,
    "alert_log": schemas.ALERT_LOG,
    "connector_metadata": schemas.CONNECTOR_METADATA,
    "connector_groups": schemas.CONNECTOR_GROUPS,
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ALL_HOURS_GLOB = "*/*/*/*"
_BUNDLE_GLOB = "*.json.gz"

# By default, a file stream ignores new files more than a week older than the latest one it has seen.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the input table at `<input_dir>/<table_name>.parquet`, a file or a directory."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[table_name])).parquet(
        f"{input_dir}/{table_name}.parquet"
    )


def read_polls(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw listing pages and history responses."""
    pages_df = read_table(spark, input_dir, "listing_pages")
    return pages_df, read_table(spark, input_dir, "history_responses")


def _object_key_from_path(path: Column) -> Column:
    key = F.substring_index(path, "/", -5)
    return F.coalesce(F.try_url_decode(F.replace(key, F.lit("+"), F.lit("%2B"))), key)


def _load_snapshot_files(
    reader: DataFrameReader | DataStreamReader, path_glob: str
) -> DataFrame:
    return reader.load(
        path_glob, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter="*.json"
    ).select(
        _object_key_from_path(F.col("path")).alias("object_key"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("payload"),
    )


def read_snapshot_folder(
    spark: SparkSession, root: str, hour_glob: str | None = None
) -> DataFrame:
    """Read snapshots stored one per file as `<root>/YYYY/MM/DD/HH/<name>.json`.

    The result has the `snapshot_files` schema. `hour_glob` is a single hour or a pattern such as
    `2025/03/10/0[0-5]`. File names may be percent-encoded. Spark lists zero-byte files but does
    not scan them, so they are recovered with an anti join and have a null timestamp and payload.
    """
    scanned_df = _load_snapshot_files(
        spark.read, f"{root}/{hour_glob or _ALL_HOURS_GLOB}"
    )
    paths = pa.array([unquote(path) for path in scanned_df.inputFiles()], pa.string())
    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    keys_df = paths_df.select(_object_key_from_path(F.col("path")).alias("object_key"))
    empty_files_df = keys_df.join(scanned_df, "object_key", "left_anti")
    return scanned_df.unionByName(empty_files_df, allowMissingColumns=True)


def write_snapshot_folder(
    files_df: DataFrame, root: str, *, bundled: bool = False
) -> None:
    """Write `snapshot_files` rows in parallel, one file per row unless `bundled` is set.

    A bundle, `<root>/<name>.json.gz`, stores many snapshots as JSON Lines with the object key,
    upload time and payload. A file stream lists and tracks every file on the driver, so large
    deployments need bundles.
    """
    if bundled:
        writer = files_df.select(*schemas.SNAPSHOT_FILES).write.options(**RAW_OPTIONS)
        writer.json(root, mode="append")
        return

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, payload in zip(
                batch["object_key"].to_pylist(), batch["payload"].to_pylist()
            ):
                *hour_parts, filename = key.split("/", 4)
                # Percent-encode a leading dot or underscore, or Spark treats the file as hidden.
                filename = re.sub(
                    "^[._]",
                    lambda match: f"%{ord(match[0]):X}",
                    quote(filename, safe=""),
                )
                with create_file("/".join([root, *hour_parts, filename])) as file:
                    file.write((payload or "").encode())
        yield from ()

    files_df.mapInArrow(write_batches, "written int").count()


def has_unbundled_snapshots(spark: SparkSession, root: str) -> bool:
    """Return whether `root` contains hourly directories, which hold one file per snapshot."""
    return bool(glob(spark, f"{root}/{_ALL_HOURS_GLOB}"))


def has_snapshot_bundles(spark: SparkSession, root: str) -> bool:
    """Return whether `root` contains snapshot bundles."""
    return bool(glob(spark, f"{root}/{_BUNDLE_GLOB}"))


def read_snapshot_bundle_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream `snapshot_files` rows from the bundles arriving in `root`."""
    reader = spark.readStream.options(**_NO_FILE_AGE_LIMIT_OPTIONS, **JSON_OPTIONS)
    return reader.schema(to_ddl(schemas.SNAPSHOT_FILES)).json(f"{root}/{_BUNDLE_GLOB}")


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str | StructType
) -> DataFrame:
    """Stream the Parquet files arriving in `input_dir`."""
    reader = spark.readStream.options(
        **_NO_FILE_AGE_LIMIT_OPTIONS, recursiveFileLookup="true"
    )
    return reader.schema(schema).parquet(input_dir)


def read_input_stream(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read an input table as a file stream: JSON for raw snapshots, Parquet otherwise."""
    if table_name == "snapshot_files":
        return _load_snapshot_files(
            spark.readStream.options(**_NO_FILE_AGE_LIMIT_OPTIONS),
            f"{input_dir}/{_ALL_HOURS_GLOB}",
        )
    return read_parquet_stream(spark, input_dir, to_ddl(INPUT_SCHEMAS[table_name]))
