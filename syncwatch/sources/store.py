"""File-based tables with atomic commits.

Each commit is a regular DataFrame write to a new numbered directory, and becomes visible once
Spark writes its `_SUCCESS` marker. Files are never modified or deleted, so a DataFrame is a
snapshot of the table at read time, and a job can write to a table it is reading from. Only one
job at a time may modify a table's rows.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.files import glob, create_directory
from syncwatch.functions.rows import current_rows, top_n_per_key
from syncwatch.functions.skew import GroupSizes
from syncwatch.functions.times import format_hour_partition
from syncwatch.schemas import Schema, to_ddl
from syncwatch.scratch import COMPACT_PARQUET_OPTIONS, create_scratch_dir

_PATCH_LABEL = "patch"
_COMPACTED_PREFIX = "compacted-to-"
_BUCKETS_PREFIX = "_buckets-"
_VERSION_SCHEMA = {"version": "int"}
_INITIAL_LOAD_VERSION = 1

# Enough shuffle partitions that two periods in the same write rarely hash to the same one.
_PERIOD_BUCKETS = 128

# A table is rebucketed only when it needs more than this multiple of its current bucket count.
_BUCKET_GROWTH_FACTOR = 4


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer treat it as an empty relation."""
    return spark.createDataFrame([], to_ddl(schema)).limit(0)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a plain Parquet table, or return an empty DataFrame if the path does not exist."""
    if not glob(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def _generate_temp_table_name() -> str:
    """Generate a unique name for temporarily registering a directory as an external table.

    Spark only supports bucketing through its catalog. Dropping an external table keeps its files.
    """
    return f"syncwatch_{uuid4().hex}"


def _get_commit_dir(folder: str) -> str:
    return dirname(folder) if basename(folder).startswith("dt=") else folder


def _period(folder: str) -> str:
    return basename(folder).removeprefix("dt=")


def _parse_commit_number(write: str) -> int:
    return int(basename(write).partition("-")[0])


def _parse_commit_label(write: str) -> str:
    return basename(write).partition("-")[2]


def _is_patch(write: str) -> bool:
    return _parse_commit_label(write).startswith(_PATCH_LABEL)


def _get_last_compacted_version(commits: list[str]) -> int:
    versions = (
        _parse_commit_label(commit).partition(_COMPACTED_PREFIX)[2]
        for commit in commits
    )
    return max((int(version) for version in versions if version), default=0)


def _get_uncompacted_patches(commits: list[str]) -> list[str]:
    """Return the patch commits that have not been compacted yet."""
    compacted_version = _get_last_compacted_version(commits)
    return [
        commit
        for commit in commits
        if _is_patch(commit) and _parse_commit_number(commit) > compacted_version
    ]


def _get_latest_version(commits: list[str]) -> int:
    base_version = _INITIAL_LOAD_VERSION if commits else 0
    return max(
        base_version,
        _get_last_compacted_version(commits),
        *map(_parse_commit_number, _get_uncompacted_patches(commits)),
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table stored in directories named `<path>/<number>-<label>/dt=<period>`.

    `period` is the expression for the start date or hour of a row's partition. Without it, the
    table has a single partition. Writes that specify `buckets` are bucketed by `bucket_key`, so
    joins, aggregations and windows on that key avoid a shuffle. Bucketed writes do not
    repartition their input, so it should already be partitioned to match.

    `generated` columns are derived from other columns in the row. They are computed on read
    instead of being stored.
    """

    spark: SparkSession
    path: str
    schema: Schema
    period: Column | None = None
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    bucket_key: Sequence[str] = ()
    generated: dict[str, Column] = field(default_factory=dict)

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the table, pruning partitions that lie entirely outside the time range."""
        commits = self._writes()
        partitions = self._current_partitions(commits)
        if since and self.period is not None:
            start = format_hour_partition(since)
            first_period = max(
                (p for p in map(_period, partitions) if p <= start), default=start
            )
            partitions = [
                folder for folder in partitions if _period(folder) >= first_period
            ]
        if until and self.period is not None:
            partitions = [
                folder
                for folder in partitions
                if _period(folder) <= format_hour_partition(until)
            ]
        return self._rows_in(partitions, commits)

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the table, scanning only the partitions that `rows` belong to."""
        return self._partitions_of(rows, self._writes())

    def written_after(self, version: int) -> tuple[DataFrame, int]:
        """Return the current rows written after `version`, and the latest version they cover.

        Version 0 is the empty table.
        """
        newer_commits = [
            commit
            for commit in self._writes()
            if _parse_commit_number(commit) > version
        ]
        df = self._load(self._current_partitions(newer_commits), self.schema)
        return df, max(map(_parse_commit_number, newer_commits), default=version)

    def is_empty(self) -> bool:
        """Return whether the table has no commits."""
        return not self._writes()

    def buckets(self) -> int | None:
        """Return the bucket count shared by all current data, or None if there isn't one."""
        commits = self._writes()
        return self._buckets_of(
            [*self._current_partitions(commits), *_get_uncompacted_patches(commits)]
        )

    def sizes_of(self, rows: DataFrame) -> GroupSizes:
        """Compute group sizes for `rows`, using one task per bucket while that is sufficient."""
        sizes = GroupSizes.of(rows, self.bucket_key)
        buckets = self.buckets()
        fits_buckets = buckets and sizes.tasks <= buckets * _BUCKET_GROWTH_FACTOR
        return replace(sizes, tasks=buckets) if fits_buckets else sizes

    def superseded_folders(self) -> list[str]:
        """List directories that new readers do not need, safe to delete once no job is running."""
        commits = self._writes()
        stale_partitions = set(self._partitions(commits)) - set(
            self._current_partitions(commits)
        )
        last_obsolete_patch = self._last_spent_patch(commits)
        return sorted(
            stale_partitions.union(
                c
                for c in commits
                if _is_patch(c) and _parse_commit_number(c) <= last_obsolete_patch
            )
        )

    def _last_spent_patch(self, commits: list[str]) -> int:
        return _get_last_compacted_version(commits)

    def _writes(self) -> list[str]:
        """List commit directories, oldest first. Call once per operation for a consistent view."""
        return [
            dirname(marker) for marker in glob(self.spark, f"{self.path}/*/_SUCCESS")
        ]

    def _labelled(self, label: str) -> str | None:
        return next(
            (
                commit
                for commit in self._writes()
                if _parse_commit_label(commit) == label
            ),
            None,
        )

    def _partitions(self, commits: list[str]) -> list[str]:
        committed_dirs = set(commits)
        folders = glob(self.spark, f"{self.path}/*/dt=*") if committed_dirs else []
        return [folder for folder in folders if dirname(folder) in committed_dirs]

    def _current_partitions(self, commits: list[str]) -> list[str]:
        return list(
            {_period(folder): folder for folder in self._partitions(commits)}.values()
        )

    def _partitions_of(self, rows: DataFrame, commits: list[str]) -> DataFrame:
        return self._rows_in(
            self._partitions_in(self._periods_of(rows), commits), commits
        )

    def _periods_of(self, rows: DataFrame) -> set[str]:
        return {
            str(row.dt) for row in rows.select(self._partition()).distinct().collect()
        }

    def _partitions_in(self, periods: Collection[str], commits: list[str]) -> list[str]:
        return [
            folder
            for folder in self._current_partitions(commits)
            if _period(folder) in periods
        ]

    def _partition(self) -> Column:
        return (F.lit("all") if self.period is None else self.period).alias("dt")

    def _rows_in(self, partitions: list[str], commits: list[str]) -> DataFrame:
        return self._load(partitions, self.schema)

    def _load(self, folders: list[str], schema: Schema) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        if not self.generated:
            return self._load_files(folders, schema)
        stored_schema = {
            name: dtype for name, dtype in schema.items() if name not in self.generated
        }
        return (
            self._load_files(folders, stored_schema)
            .withColumns(self.generated)
            .selectExpr(*schema)
        )

    def _load_files(self, folders: list[str], schema: Schema) -> DataFrame:
        if buckets := self._buckets_of(folders):
            return self._load_buckets(folders, schema, buckets)
        reader = self.spark.read.options(**self.options, recursiveFileLookup="true")
        return reader.load(folders, self.file_format, to_ddl(schema))

    def _buckets_of(self, folders: list[str]) -> int | None:
        markers = (
            glob(self.spark, f"{self.path}/*/{_BUCKETS_PREFIX}*")
            if self.bucket_key
            else []
        )
        buckets_by_commit = {
            basename(dirname(m)): int(basename(m).removeprefix(_BUCKETS_PREFIX))
            for m in markers
        }
        bucket_counts = {
            buckets_by_commit.get(basename(_get_commit_dir(folder)))
            for folder in folders
        }
        return bucket_counts.pop() if len(bucket_counts) == 1 else None

    def _load_buckets(
        self, folders: list[str], schema: Schema, buckets: int
    ) -> DataFrame:
        root = dirname(_get_commit_dir(folders[0]))
        temp_table = _generate_temp_table_name()
        escaped_paths = (
            re.sub(r"[\\,{}\[\]*?]", r"\\\g<0>", f[len(root) + 1 :]) for f in folders
        )
        path_glob = (
            f"{root}/{{{','.join(escaped_paths)}}}" if len(folders) > 1 else folders[0]
        )
        location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
        try:
            self.spark.sql(
                f"CREATE TABLE {temp_table} ({to_ddl(schema)}) USING {self.file_format} "
                f"OPTIONS (recursiveFileLookup 'true') CLUSTERED BY ({', '.join(self.bucket_key)}) "
                f"INTO {buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(temp_table)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _new_folder(self, label: str) -> str:
        existing_dirs = glob(self.spark, f"{self.path}/[0-9]*-*")
        return f"{self.path}/{max(map(_parse_commit_number, existing_dirs), default=0) + 1:08d}-{label}"

    def _save(
        self,
        rows: DataFrame,
        folder: str,
        partition_by: str | None = None,
        buckets: int | None = None,
        order: Sequence[str] = (),
    ) -> None:
        if order and not buckets:
            rows = rows.sortWithinPartitions(partition_by, *order)
        writer = (
            rows.drop(*self.generated)
            .write.format(self.file_format)
            .options(**self.options)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        if not buckets:
            writer.save(folder, partitionBy=partition_by)
            return
        writer = writer.bucketBy(buckets, *self.bucket_key)
        temp_table = _generate_temp_table_name()
        try:
            writer = writer.sortBy(*order) if order else writer
            writer.saveAsTable(temp_table, partitionBy=partition_by, path=folder)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
        # If the job stops just before creating this marker, the commit is read as unbucketed.
        create_directory(self.spark, f"{folder}/{_BUCKETS_PREFIX}{buckets}")

    def _typed(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        casts = (
            f"CAST({name} AS {dtype}) {name}" for name, dtype in self.schema.items()
        )
        return rows.selectExpr(*casts, *extra_exprs)

    def _write_partitions(
        self,
        rows: DataFrame,
        label: str,
        *extra_exprs: str,
        order: Sequence[str] = (),
        buckets: int | None = None,
    ) -> str:
        rows = self._typed(rows, *extra_exprs).select("*", self._partition())
        if self.period is not None and not buckets:
            # Coalesce small partitions and split large ones to get evenly sized files.
            rows = rows.hint("rebalance", _PERIOD_BUCKETS, "dt")
        commit_dir = self._new_folder(label)
        self._save(rows, commit_dir, "dt", buckets, order)
        return commit_dir


class PartitionedTable(Table):
    """A table that is updated by overwriting whole partitions."""

    def replace_partitions(self, rows: DataFrame, buckets: int | None = None) -> None:
        """Overwrite the partitions present in `rows`, leaving all others unchanged."""
        self._write_partitions(rows, "version", buckets=buckets)


def materialize_bucketed(rows: DataFrame, sizes: GroupSizes) -> DataFrame:
    """Materialize rows already partitioned by `sizes` (see `dealt`) as a bucketed table.

    A checkpoint would lose the partitioning, so every later aggregation on the same key would
    shuffle again.
    """
    spark = rows.sparkSession
    options = {"parquet.enable.dictionary": "false"}
    table_args = spark, create_scratch_dir(spark, "staged"), dict(rows.dtypes)
    table = PartitionedTable(
        *table_args, options=COMPACT_PARQUET_OPTIONS | options, bucket_key=sizes.key
    )
    table.replace_partitions(rows, sizes.buckets)
    return table.read()


class RunLog(Table):
    """An append-only table where each named run writes its rows exactly once."""

    def append(
        self, run: str, rows: DataFrame, buckets: int | None = None
    ) -> DataFrame:
        """Append the rows unless this run has already committed, and return its stored rows."""
        commit_dir = self._labelled(run) or self._write_partitions(
            rows, run, buckets=buckets
        )
        return self._load([commit_dir], self.schema)

    def runs(self) -> list[str]:
        """Return the names of completed runs in commit order."""
        return [_parse_commit_label(commit) for commit in self._writes()]

    def folders_of(self, run_names: Collection[str]) -> list[str]:
        """Return the commit directories of the given runs."""
        return [
            commit
            for commit in self._writes()
            if _parse_commit_label(commit) in run_names
        ]

    def read_runs(self, run_names: Collection[str]) -> DataFrame:
        """Read the rows appended by the given runs."""
        return self._load(self.folders_of(run_names), self.schema)

    def _current_partitions(self, commits: list[str]) -> list[str]:
        return self._partitions(commits)


@dataclass(frozen=True, eq=False, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per key.

    `period` must be derived from the key so that rows never move between partitions.

    Because of late-arriving data and idle connectors, every hourly run updates a few rows in
    every partition. An upsert therefore writes only the changed rows, as a *patch* that is merged
    with the base partitions on read. Patches are compacted into the base partitions once there
    are more than `max_patches`.

    Each row stores the `version` of the commit that last changed it. Partitions are sorted by
    key so that selective reads can skip most data pages.
    """

    key: list[str]
    max_patches: int = 24

    def fill(self, rows: DataFrame, buckets: int | None = None) -> None:
        """Perform the initial load. Does nothing if the table already has commits."""
        if self.is_empty():
            version_expr = f"{_INITIAL_LOAD_VERSION} AS version"
            self._write_partitions(
                rows, "filled", version_expr, order=self.key, buckets=buckets
            )

    def upsert(
        self, changes_df: DataFrame, run: str | None = None, buckets: int | None = None
    ) -> DataFrame:
        """Upsert one row per key and return those rows, read back from storage.

        Columns outside the table schema are kept in the patch as metadata about why a row
        changed. Named runs are idempotent: a rerun returns the rows from the original commit.
        """
        metadata_schema = {
            name: dtype for name, dtype in changes_df.dtypes if name not in self.schema
        }
        label = f"{_PATCH_LABEL}-{run}" if run else _PATCH_LABEL
        commit_dir = self._labelled(label) if run else None
        if commit_dir is None:
            commit_dir = self._new_folder(label)
            patch_df = self._typed(
                changes_df,
                *metadata_schema,
                f"{_parse_commit_number(commit_dir)} AS version",
            )
            self._save(patch_df, commit_dir, None, buckets)
        if len(_get_uncompacted_patches(self._writes())) > self.max_patches:
            self.compact()
        return self._load([commit_dir], self.schema | metadata_schema)

    def versions(self) -> DataFrame:
        """Return current and superseded rows. The highest `version` of each key is current.

        This avoids a join, so it suits callers that deduplicate by key anyway.
        """
        commits = self._writes()
        return self._versions_in(
            [*self._current_partitions(commits), *_get_uncompacted_patches(commits)]
        )

    def versions_near(self, rows: DataFrame) -> DataFrame:
        """Return `versions` pruned to the partitions and leading key column range of `rows`."""
        return self._versions_at(
            rows.select(self.key[0], self._partition()), self._writes()
        )

    def last_version(self) -> int:
        """Return the version of the latest committed change, or 0 for an empty table."""
        return _get_latest_version(self._writes())

    def written_after(self, version: int) -> tuple[DataFrame, int]:
        commits = self._writes()
        newer_commits = [
            commit for commit in commits if _parse_commit_number(commit) > version
        ]
        df = self._versions_in(
            [
                *self._current_partitions(newer_commits),
                *_get_uncompacted_patches(newer_commits),
            ]
        )
        return current_rows(
            df.filter(F.col("version") > version), self.key
        ), _get_latest_version(commits)

    def patches_after(self, version: int, **metadata_schema: str) -> DataFrame:
        """Read all patches after `version`, compacted or not, with the given metadata columns."""
        patches = [
            c
            for c in self._writes()
            if _is_patch(c) and _parse_commit_number(c) > version
        ]
        return self._load(patches, self.schema | _VERSION_SCHEMA | metadata_schema)

    def has_patches(self) -> bool:
        """Return whether there are uncompacted patches to merge on read."""
        return bool(_get_uncompacted_patches(self._writes()))

    def compact(self) -> None:
        """Rewrite the partitions that have patches. Other jobs may upsert concurrently.

        A table that has outgrown its bucket count is rewritten in full.
        """
        commits = self._writes()
        if not (patches := _get_uncompacted_patches(commits)):
            return
        partitions = self._current_partitions(commits)
        current_buckets = self._buckets_of(partitions)
        buckets = current_buckets and self.sizes_of(self.versions()).buckets
        if buckets == current_buckets:
            partitions = self._partitions_in(
                self._periods_of(self._versions_in(patches)), commits
            )
        merged_df = self._patched(partitions, commits)
        label = f"{_COMPACTED_PREFIX}{_parse_commit_number(patches[-1])}"
        if buckets:
            merged_df = merged_df.repartition(buckets, *self.bucket_key)
        self._write_partitions(
            merged_df, label, "version", order=self.key, buckets=buckets
        )

    def _versions_in(self, folders: list[str]) -> DataFrame:
        return self._load(folders, self.schema | _VERSION_SCHEMA).fillna(
            {"version": _INITIAL_LOAD_VERSION}
        )

    def _versions_at(self, lookup_df: DataFrame, commits: list[str]) -> DataFrame:
        leading_key = F.col(self.key[0])
        periods = F.collect_set(F.col("dt").cast("string"))
        periods, min_key, max_key = lookup_df.agg(
            periods, F.min(leading_key), F.max(leading_key)
        ).first()
        folders = (
            [*self._partitions_in(periods, commits), *_get_uncompacted_patches(commits)]
            if periods
            else []
        )
        return self._versions_in(folders).filter(leading_key.between(min_key, max_key))

    def _rows_in(self, partitions: list[str], commits: list[str]) -> DataFrame:
        return self._patched(partitions, commits).drop("version")

    def _patched(self, partitions: list[str], commits: list[str]) -> DataFrame:
        patches = _get_uncompacted_patches(commits)
        if not patches:
            return self._versions_in(partitions)
        if self._buckets_of(folders := [*partitions, *patches]):
            return top_n_per_key(
                self._versions_in(folders), self.key, [F.desc("version")]
            )
        base_df = self._versions_in(partitions)
        changes_df = self._versions_in(patches)
        unchanged_df = base_df.join(changes_df, self.key, "left_anti")
        if len(patches) > 1:
            changes_df = top_n_per_key(changes_df, self.key, [F.desc("version")])
        return changes_df.unionByName(unchanged_df)
