"""JDBC access to the relational database used by downstream consumers."""

from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.functions.times import as_utc, instant
from syncwatch.scratch import checkpoint_dataframe, is_local, create_scratch_dir
from syncwatch.sources.warehouse import JSON_OPTIONS

JDBC_URL_CONF_KEY = "spark.syncwatch.jdbcUrl"
MAX_STAGING_ATTEMPTS = 3

_DERBY_URL_PREFIX = "jdbc:derby:"


def _surrogate_key(key_columns: Sequence[str]) -> Column:
    return F.sha2(F.to_json(F.struct(*key_columns), JSON_OPTIONS), 224)


def _row_hash(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))


@dataclass(frozen=True)
class Database:
    """A JDBC database that upserts by natural key using plain SQL, not a vendor-specific MERGE.

    Each table has two extra columns. `row_key` is a hash of the natural key: unlike the raw
    values, it fits within any index size limit, and distinct keys stay distinct under any
    collation. `row_hash` is used for change detection.

    Attributes:
        properties: Connection properties, such as the user and password.
        connections: Maximum number of tasks that access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by `spark.syncwatch.jdbcUrl`.

        If it is unset, a local session falls back to a temporary embedded Derby database,
        which remote executors would not be able to reach.
        """
        url = spark.conf.get(JDBC_URL_CONF_KEY, None)
        if url:
            return cls(spark, url)
        if not is_local(spark):
            raise ValueError(
                f"set {JDBC_URL_CONF_KEY} to a database that all executors can reach"
            )
        db_dir = create_scratch_dir(spark, "database").removeprefix("file:")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
        return cls(spark, f"{_DERBY_URL_PREFIX}{db_dir}/data;create=true")

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        skip_unchanged: bool = True,
    ) -> int:
        """Upsert rows by key and return the number of rows written.

        With `skip_unchanged`, all existing keys are read and only new or changed rows are
        written. Spark writes them to a staging table in parallel, and a single transaction then
        publishes them, so readers never see a partial load.
        """
        df = df.withColumns(
            {"row_key": _surrogate_key(key_columns), "row_hash": _row_hash(df.columns)}
        )
        table_exists = self.has_table(table)
        if table_exists and skip_unchanged:
            existing_df = self._read(table, "row_hash", -(2**63), 2**63 - 1)
            df = checkpoint_dataframe(
                df.join(existing_df, ["row_key", "row_hash"], "left_anti")
            )
        row_count = df.count()
        if table_exists and not row_count:
            return 0
        staging_table = f"{table}_{uuid4().hex[:8]}"
        self._write(df.limit(0), staging_table, "error")
        try:
            self._stage(df, row_count, staging_table)
            self._publish(staging_table, table, df.columns, table_exists)
        finally:
            if self.has_table(staging_table):
                with self._transaction() as connection:
                    connection.createStatement().execute(f"DROP TABLE {staging_table}")
        return row_count

    def read_period(self, table: str, since: datetime, until: datetime) -> DataFrame:
        """Read rows from `since` onward. `until` only sets the upper JDBC partitioning bound."""
        bounds = (as_utc(time).strftime("%Y-%m-%d %H:%M:%S") for time in (since, until))
        df = self._read(table, "sync_time", *bounds)
        return df.filter(F.col("sync_time") >= instant(since)).drop(
            "row_key", "row_hash"
        )

    def _read(
        self,
        table: str,
        partition_column: str,
        lower_bound: int | str,
        upper_bound: int | str,
    ) -> DataFrame:
        reader = self.spark.read.options(
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )
        return reader.jdbc(self.url, table, properties=self.properties)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.options(
            numPartitions=self.connections, createTableColumnTypes="row_key CHAR(56)"
        )
        writer.jdbc(self.url, table, mode, self.properties)

    def _stage(self, df: DataFrame, expected_count: int, staging_table: str) -> None:
        """Stage each row exactly once, even if Spark retries a task that has already committed."""
        for _ in range(MAX_STAGING_ATTEMPTS):
            self._write(df, staging_table, "overwrite")
            with self._transaction() as connection:
                result_set = connection.createStatement().executeQuery(
                    f"SELECT count(*) FROM {staging_table}"
                )
                if result_set.next() and result_set.getLong(1) == expected_count:
                    return
        raise RuntimeError(f"could not stage each row exactly once in {staging_table}")

    def _publish(
        self, staging_table: str, table: str, columns: Sequence[str], table_exists: bool
    ) -> None:
        """Merge staged rows into the target, or rename the staging table if there is no target."""
        with self._transaction() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            key_column = f"{quote}row_key{quote}"
            column_list = ", ".join(f"{quote}{name}{quote}" for name in columns)
            execute = connection.createStatement().execute
            execute(
                f"CREATE UNIQUE INDEX {staging_table}_key ON {staging_table} ({key_column})"
            )
            if table_exists:
                execute(
                    f"DELETE FROM {table} WHERE {key_column} IN (SELECT {key_column} FROM {staging_table})"
                )
                execute(
                    f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
                )
            elif self.url.startswith(_DERBY_URL_PREFIX):
                execute(f"RENAME TABLE {staging_table} TO {table}")
            else:
                execute(f"ALTER TABLE {staging_table} RENAME TO {table}")

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            identifier = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            namespace = connection.getCatalog(), connection.getSchema()
            return metadata.getTables(*namespace, identifier, None).next()

    @contextmanager
    def _transaction(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
