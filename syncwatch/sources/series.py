"""Read the latest rows of each series, or the rows around a change, without a full table scan."""

from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncwatch.functions.rows import (
    current_rows,
    top_n_per_key,
    union_preserving_partitioning,
)
from syncwatch.functions.skew import broadcast_if_small
from syncwatch.schemas import SERIES, SERIES_KEY
from syncwatch.scratch import checkpoint_dataframe
from syncwatch.sources.store import KeyedTable, PartitionedTable, RunLog


def _get_commit_name(partition: str) -> str:
    return basename(dirname(partition))


@dataclass(frozen=True, eq=False, kw_only=True)
class SeriesTable(KeyedTable):
    """One row per series and sync, plus a snapshot of each series' latest rows (its *tail*).

    Hourly jobs need the latest rows of every series, which for an idle series can be in any
    partition. The tail snapshot and any later patches cover all of these rows. Each compaction
    refreshes the snapshot. A change that goes further back, or arrives before the first
    compaction, requires scanning the partitions that contain its neighbouring rows. Row counts
    per series and partition identify those partitions.

    Attributes:
        reach: Typical lookback of a change, in syncs.
        context: Number of rows needed before and after a change in order to apply it.
    """

    reach: int
    context: int = 0

    def ends(self) -> DataFrame:
        """Return the row versions needed to determine the latest rows of every series."""
        tail_version = self._copied_version()
        return (
            self.versions()
            if tail_version is None
            else self._tails_and_patches(tail_version)
        )

    def around(self, changes_df: DataFrame) -> DataFrame:
        """Return a superset of the row versions for the changed keys and their context rows."""
        tail_version = self._copied_version()
        if tail_version is None:
            return self._history_around(changes_df)
        cutoffs_df = self.tails.read().filter(F.col("place") == self.reach + 1)
        cutoffs_df = cutoffs_df.select(*SERIES_KEY, F.col("sync_time").alias("edge"))
        late_keys_df = (
            changes_df.join(cutoffs_df, SERIES_KEY)
            .filter("sync_time <= edge")
            .select(*self.key)
        )
        late_keys_df = checkpoint_dataframe(late_keys_df.distinct())
        versions_df = self._tails_and_patches(tail_version)
        if late_count := late_keys_df.count():
            series_df = broadcast_if_small(late_keys_df.select(*SERIES_KEY), late_count)
            history_df = self._history_around(late_keys_df).join(
                series_df, SERIES_KEY, "left_semi"
            )
            versions_df = union_preserving_partitioning(versions_df, history_df)
        return versions_df

    def compact(self) -> None:
        """Rewrite the partitions that have patches and refresh the tail snapshot."""
        super().compact()
        if self.last_version() > (self._copied_version() or 0):
            self._refresh_tails()

    @property
    def tails(self) -> PartitionedTable:
        """The tail snapshot, with each row's recency rank (`place`) and the snapshot `version`."""
        schema = self.schema | {"version": "int", "place": "int"}
        table_kwargs = dict(options=self.options, bucket_key=self.bucket_key)
        return PartitionedTable(
            self.spark, f"{self.path}_tails", schema, **table_kwargs
        )

    @property
    def row_counts(self) -> RunLog:
        """Row counts per series and partition, logged under the name of the commit they describe."""
        schema = dict(**SERIES, period="string", rows="bigint")
        return RunLog(self.spark, f"{self.path}_row_counts", schema)

    def superseded_folders(self) -> list[str]:
        active_commits = map(_get_commit_name, self._current_partitions(self._writes()))
        stale_count_dirs = self.row_counts.folders_of(
            set(self.row_counts.runs()).difference(active_commits)
        )
        return (
            super().superseded_folders()
            + self.tails.superseded_folders()
            + stale_count_dirs
        )

    def _write_partitions(
        self, rows: DataFrame, label: str, *extra_exprs: str, **write_kwargs
    ) -> str:
        commit_dir = super()._write_partitions(
            rows, label, *extra_exprs, **write_kwargs
        )
        if self.context:
            self._counted(self._writes())
        return commit_dir

    def _refresh_tails(self) -> None:
        version = self.last_version()
        newest_first = [F.desc("sync_time")]
        versions_df, buckets = self.ends(), self.buckets()
        current_df = current_rows(
            versions_df.repartition(buckets, *SERIES_KEY) if buckets else versions_df
        )
        latest_df = top_n_per_key(
            current_df, SERIES_KEY, newest_first, self.reach + self.context + 1
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(*SERIES_KEY).orderBy(*newest_first)
        )
        tails_df = latest_df.withColumns(
            {"version": F.lit(version), "place": recency_rank}
        )
        self.tails.replace_partitions(tails_df, buckets)

    def _counted(self, commits: list[str]) -> DataFrame:
        """Return `row_counts` for the active commits, backfilling any that are missing."""
        partitions = self._current_partitions(commits)
        period = self._partition().alias("period")
        active_commits = set(map(_get_commit_name, partitions))
        for commit_name in active_commits - set(self.row_counts.runs()):
            commit_df = self._load(
                [p for p in partitions if _get_commit_name(p) == commit_name],
                self.schema,
            )
            counts_df = commit_df.groupBy(*SERIES_KEY, period).agg(
                F.count("*").alias("rows")
            )
            self.row_counts.append(commit_name, counts_df)
        return self.row_counts.read_runs(active_commits).withColumnRenamed(
            "period", "dt"
        )

    def _history_around(self, changes_df: DataFrame) -> DataFrame:
        """Return row versions from partitions fewer than `context` rows away from a changed one.

        The row counts exclude patches. Rows are never deleted, so this can only underestimate
        distances and never skips a required partition.
        """
        if not self.context:
            return self.versions_near(changes_df)
        commits = self._writes()
        dt = self._partition().cast("string").alias("dt")
        is_changed = F.lit(True).alias("hit")
        partition_stats_df = (
            self._counted(commits)
            .unionByName(
                changes_df.select(*SERIES_KEY, dt, is_changed), allowMissingColumns=True
            )
            .groupBy(*SERIES_KEY, "dt")
            .agg(F.zeroifnull(F.max("rows")).alias("rows"), F.max("hit").alias("hit"))
        )
        asc_window = Window.partitionBy(*SERIES_KEY).orderBy("dt")
        desc_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("dt"))
        end_offset = F.col("end")
        start_offset = F.col("end") - F.col("rows")
        distance = F.least(
            start_offset - F.max(F.when(F.col("hit"), end_offset)).over(asc_window),
            F.min(F.when(F.col("hit"), start_offset)).over(desc_window) - end_offset,
        )
        offsets_df = partition_stats_df.withColumn(
            "end", F.sum("rows").over(asc_window)
        )
        nearby_df = offsets_df.withColumn("distance", distance).filter(
            F.col("distance") < self.context
        )
        return self._versions_at(nearby_df, commits)

    def _last_spent_patch(self, commits: list[str]) -> int:
        compacted_version = super()._last_spent_patch(commits)
        tail_version = self._copied_version()
        return (
            compacted_version
            if tail_version is None
            else min(compacted_version, tail_version)
        )

    def _copied_version(self) -> int | None:
        row = (
            None
            if self.tails.is_empty()
            else self.tails.read().select("version").first()
        )
        return row and row.version

    def _tails_and_patches(self, tail_version: int) -> DataFrame:
        tails_df = (
            self.tails.read().drop("place").withColumn("version", F.lit(tail_version))
        )
        return union_preserving_partitioning(tails_df, self.patches_after(tail_version))
