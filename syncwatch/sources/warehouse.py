"""Definitions of the tables that the jobs store under one storage root."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from syncwatch import schemas
from syncwatch.files import glob, create_directory
from syncwatch.functions.ratios import ratio_columns
from syncwatch.functions.times import hour_partition, utc_date
from syncwatch.schemas import LONG_WINDOW_SIZE, ROW_KEY, SERIES_KEY, Schema
from syncwatch.scratch import COMPACT_PARQUET_OPTIONS, create_scratch_dir
from syncwatch.sources.series import SeriesTable
from syncwatch.sources.store import KeyedTable, PartitionedTable, RunLog, Table

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# Snapshots are repetitive and compress well. Gzip is not splittable, so cap the records per file.
RAW_OPTIONS = JSON_OPTIONS | {"compression": "gzip", "maxRecordsPerFile": "1000"}

# Each forest is tens of kilobytes, so use small row groups to keep read batches small.
FOREST_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}

# Counts rarely repeat but adjacent values are close, so delta encoding beats dictionary encoding.
FEATURE_OPTIONS = COMPACT_PARQUET_OPTIONS | {
    f"parquet.enable.dictionary#{name}": "false"
    for name in schemas.FEATURES
    if name.startswith(("rows_", "rolling_"))
}

# Typical lookback of an hourly run, in syncs, plus headroom: a snapshot contains the last 20
# syncs, and scoring reads only the latest.
FEATURE_TAIL_ROWS = 32
PREDICTION_TAIL_ROWS = 3

DEFAULT_PARTITION_DAYS = 7


class Warehouse:
    """Names, keys and partitioning of the stored tables.

    Attributes:
        root: Any path or URI accessible to all executors.
        partition_days: Days per partition in the time-partitioned tables. Reads and compaction
            process whole partitions, so use 1 for large deployments. The value is fixed when
            the root is first opened.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_days: int | None = None
    ) -> None:
        marker_prefix = f"{root}/_partition_days="
        stored_days = next(
            (int(path.rpartition("=")[2]) for path in glob(spark, f"{marker_prefix}*")),
            None,
        )
        if stored_days and partition_days not in (None, stored_days):
            raise ValueError(
                f"{root} has partitions of {stored_days} days, not {partition_days}"
            )
        self.spark, self.root = spark, root
        self.partition_days = stored_days or partition_days or DEFAULT_PARTITION_DAYS
        if not stored_days:
            create_directory(spark, f"{marker_prefix}{self.partition_days}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def tables(self) -> list[Table]:
        """Return all tables that are stored as versioned writes."""
        names = [
            name
            for name, member in vars(Warehouse).items()
            if isinstance(member, property)
        ]
        return [
            table for name in names if isinstance(table := getattr(self, name), Table)
        ]

    @property
    def snapshots(self) -> PartitionedTable:
        """Raw snapshots partitioned by hour, as JSON Lines of object key, upload time and payload."""
        table_kwargs = dict(
            period=hour_partition("object_key"), file_format="json", options=RAW_OPTIONS
        )
        return self._partitioned("raw", schemas.SNAPSHOT_FILES, **table_kwargs)

    @property
    def rejected_files(self) -> KeyedTable:
        """Invalid snapshot files, with their payload and rejection reason."""
        period = hour_partition("object_key")
        return self._keyed(
            "rejected_files", schemas.REJECTED_FILES, ["object_key"], period=period
        )

    @property
    def seen_files(self) -> KeyedTable:
        """Files already ingested from the watched snapshot directory, with modification times."""
        period = hour_partition("object_key")
        return self._keyed(
            "seen_files", schemas.PROCESSED_FILES, ["object_key"], period=period
        )

    @property
    def hourly_features_path(self) -> str:
        """Path of the Parquet table of per-hour features, partitioned by `dt`."""
        return f"{self.root}/hourly_features"

    @property
    def features(self) -> SeriesTable:
        """Features per sync and table, with the source of the highest-precedence report."""
        table_kwargs = dict(
            context=LONG_WINDOW_SIZE, generated=ratio_columns(), options=FEATURE_OPTIONS
        )
        return self._by_sync(
            "features", schemas.FEATURES, FEATURE_TAIL_ROWS, **table_kwargs
        )

    @property
    def facts(self) -> KeyedTable:
        """Deduplicated reports processed by the daily totals stream."""
        table_kwargs = dict(
            period=self._period(utc_date("sync_time")), options=COMPACT_PARQUET_OPTIONS
        )
        return self._keyed("facts", schemas.REPORTS, ROW_KEY, **table_kwargs)

    @property
    def daily_totals(self) -> KeyedTable:
        """Each connector's volume per UTC day."""
        key = ["connector_id", "sync_date"]
        period = self._period(F.col("sync_date"))
        return self._keyed("daily_totals", schemas.DAILY_TOTALS, key, period=period)

    @property
    def forests(self) -> PartitionedTable:
        """The latest isolation forest for each series."""
        schema = dict(**schemas.FORESTS, trained_at="timestamp")
        table_kwargs = dict(options=FOREST_OPTIONS, bucket_key=SERIES_KEY)
        return self._partitioned("models/forests", schema, **table_kwargs)

    @property
    def forecasts(self) -> PartitionedTable:
        """The latest forecast model for each connector."""
        schema = dict(**schemas.FORECASTS, trained_at="timestamp")
        return self._partitioned("models/forecasts", schema)

    @property
    def predictions(self) -> SeriesTable:
        """Both models' predictions for scored syncs, and whether an alert has been sent."""
        return self._by_sync("predictions", schemas.PREDICTIONS, PREDICTION_TAIL_ROWS)

    @property
    def forest_scores(self) -> KeyedTable:
        """Isolation forest scores for the syncs processed by the scoring stream."""
        period = self._period(utc_date("sync_time"))
        return self._keyed(
            "forest_scores", schemas.FOREST_SCORES, ROW_KEY, period=period
        )

    @property
    def replayed_scores(self) -> RunLog:
        """Results of each scoring run in a replayed day."""
        return self._log("replayed_scores", schemas.REPLAYED_SCORES)

    @property
    def connectors(self) -> KeyedTable:
        """The connector dimension table."""
        return self._keyed("connectors", schemas.CONNECTOR_METADATA, ["connector_id"])

    @property
    def raised_alerts(self) -> RunLog:
        """Each dispatch run's alerts before suppression."""
        return self._log("raised_alerts", schemas.RAISED_ALERTS)

    @property
    def alert_log(self) -> RunLog:
        """Log of fired alerts, which also serves as the cooldown state."""
        return self._log(
            "alert_log", schemas.LOGGED_ALERTS, self._period(utc_date("fired_at"))
        )

    @property
    def push_outbox(self) -> RunLog:
        """Push messages queued for delivery."""
        return self._log("outbox/push", schemas.MESSAGE_KEY | schemas.PUSH_MESSAGE)

    @property
    def email_outbox(self) -> RunLog:
        """Emails queued for delivery."""
        return self._log("outbox/email", schemas.MESSAGE_KEY | schemas.EMAIL_MESSAGE)

    @property
    def digests(self) -> RunLog:
        """The counts, colour and subject of each dispatch run's digest."""
        return self._log("outbox/digests", schemas.DIGESTS)

    @property
    def digest_parts(self) -> RunLog:
        """Digest emails queued for delivery, split into numbered parts."""
        return self._log("outbox/digest_parts", schemas.DIGEST_PARTS)

    @property
    def digest_lines(self) -> RunLog:
        """The rule-based alerts listed in each digest."""
        return self._log("outbox/digest_lines", schemas.DIGEST_LINES)

    @property
    def metrics(self) -> RunLog:
        """Monitoring gauges and counters for each run."""
        return self._log("metrics", schemas.METRICS)

    @property
    def health_changes(self) -> RunLog:
        """Log of connector health changes."""
        return self._log("health_changes", schemas.HEALTH_CHANGES)

    @property
    def known_health(self) -> KeyedTable:
        """Each connector's last known health, used as state by the health change stream."""
        return self._keyed("known_health", schemas.HEALTH_STATE, ["connector_id"])

    def stream_checkpoint(self, name: str) -> str:
        """Return the named stream's checkpoint location, under the same root as its sink tables."""
        return f"{self.root}/checkpoints/{name}"

    def _period(self, date: Column) -> Column:
        return F.date_sub(date, F.pmod(F.unix_date(date), F.lit(self.partition_days)))

    def _partitioned(
        self, name: str, schema: Schema, **table_kwargs
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/{name}", schema, **table_kwargs
        )

    def _keyed(
        self, name: str, schema: Schema, key: list[str], **table_kwargs
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{name}", schema, key=key, **table_kwargs
        )

    def _by_sync(
        self, name: str, schema: Schema, reach: int, **table_kwargs
    ) -> SeriesTable:
        table_args = (
            self.spark,
            f"{self.root}/{name}",
            schema,
            self._period(utc_date("sync_time")),
        )
        table_kwargs = (
            dict(options=COMPACT_PARQUET_OPTIONS, bucket_key=SERIES_KEY) | table_kwargs
        )
        return SeriesTable(*table_args, **table_kwargs, key=ROW_KEY, reach=reach)

    def _log(self, name: str, schema: Schema, period: Column | None = None) -> RunLog:
        return RunLog(self.spark, f"{self.root}/{name}", schema, period)
