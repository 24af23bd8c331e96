"""Per-key throttling: a row passes only after the cooldown since the last passing row has expired.

Each decision depends on the previous one, so a window function cannot express this. Regular keys
use a fold over their sorted rows. Oversized keys are never collected into one task: each row is
linked to the next row that would pass, and the chain from the first row is traversed by pointer
doubling.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwatch.functions.rows import with_group_row_number
from syncwatch.functions.skew import GroupSizes
from syncwatch.functions.times import micros_between
from syncwatch.scratch import checkpoint_dataframe

# Appending copies the array, so the prefix scan builds its result in chunks of this size.
SCAN_CHUNK_SIZE = 64


def _prefix_scan(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return every intermediate state of a fold over a non-empty array, seeded with its first item."""

    def append_state(states: Column, item: Column) -> Column:
        return F.array_append(states, combine(F.element_at(states, -1), item))

    def append_chunk(chunks: Column, start: Column) -> Column:
        last_state = F.slice(F.element_at(chunks, -1), -1, 1)
        states = F.aggregate(
            F.slice(items, start, SCAN_CHUNK_SIZE), last_state, append_state
        )
        return F.array_append(chunks, F.slice(states, 2, SCAN_CHUNK_SIZE))

    chunk_starts = F.sequence(F.lit(2), F.size(items) + 1, F.lit(SCAN_CHUNK_SIZE))
    return F.flatten(
        F.aggregate(chunk_starts, F.array(F.slice(items, 1, 1)), append_chunk)
    )


def _throttle_by_scan(
    df: DataFrame, key: list[str], time_col: str, cooldown: Column, label_col: str
) -> DataFrame:
    def update_last_passed(last: Column, row: Column) -> Column:
        return F.when(
            micros_between(last[time_col], row[time_col]) > cooldown, row
        ).otherwise(last)

    other_cols = [name for name in df.columns if name not in (*key, time_col)]
    sorted_rows = F.sort_array(F.collect_list(F.struct(time_col, *other_cols))).alias(
        "row"
    )
    rows_with_state = F.arrays_zip(
        "row", _prefix_scan(F.col("row"), update_last_passed).alias("last")
    )
    exploded_df = (
        df.repartition(*key)
        .groupBy(*key)
        .agg(sorted_rows)
        .select(*key, F.inline(rows_with_state))
    )
    passes = (F.col("row")[time_col] == F.col("last")[time_col]).alias("passes")
    return exploded_df.select(
        *key, "row.*", passes, F.col("last")[label_col].alias("last_passed")
    )


def _find_passing_ranks(
    ranked_df: DataFrame, key: list[str], time_col: str, cooldown: Column
) -> DataFrame:
    # With rows and cooldown ends sorted together, each end is preceded by `rank` other ends.
    # Its position minus `rank` is therefore the rank of the first row after that cooldown.
    event_times = F.array(F.unix_micros(time_col), F.unix_micros(time_col) + cooldown)
    events_df = ranked_df.select(
        *key, "rank", F.posexplode(event_times).alias("is_end", "moment")
    )
    cooldown_ends_df = with_group_row_number(
        events_df, key, ["moment", "is_end"], "place"
    ).filter("is_end = 1")
    pointers_df = checkpoint_dataframe(
        cooldown_ends_df.select(*key, "rank", F.expr("place - rank AS next"))
    )

    passed_df = ranked_df.filter("rank = 0").select(*key, "rank")
    while True:
        reached_df = pointers_df.join(passed_df, [*key, "rank"]).select(
            *key, F.col("next").alias("rank")
        )
        if (reached_df := checkpoint_dataframe(reached_df)).isEmpty():
            return passed_df
        passed_df = passed_df.union(reached_df)
        next_hop_df = pointers_df.toDF(*key, "next", "after_next")
        doubled_df = pointers_df.join(next_hop_df, [*key, "next"]).select(
            *key, "rank", "after_next"
        )
        pointers_df = checkpoint_dataframe(doubled_df.toDF(*pointers_df.columns))


def throttle(
    df: DataFrame,
    group_sizes: GroupSizes,
    key: Sequence[str],
    time_col: str,
    cooldown: Column,
    label_col: str,
) -> DataFrame:
    """Add a `passes` flag and `last_passed`, the label of the latest passing row at or before each row.

    Args:
        group_sizes: Group sizes for `key` or a subset of its columns.
        time_col: Timestamp column that is unique within a key.
        cooldown: Duration in microseconds, which may vary by key. The end is inclusive.
    """
    key = list(key)

    def throttle_oversized(oversized_df: DataFrame) -> DataFrame:
        ranked_df = checkpoint_dataframe(
            with_group_row_number(oversized_df, key, [time_col], "rank")
        )
        passed_df = _find_passing_ranks(ranked_df, key, time_col, cooldown).withColumn(
            "passes", F.lit(True)
        )
        flagged_df = checkpoint_dataframe(
            ranked_df.join(passed_df, [*key, "rank"], "left").fillna(False, "passes")
        )
        passing_row = F.when(F.col("passes"), F.struct(time_col, label_col))
        with_last_df = GroupSizes.of(ranked_df, key).with_earlier_maxima(
            flagged_df, time_col, last=passing_row
        )
        return with_last_df.withColumn(
            "last_passed", F.coalesce(passing_row, "last")[label_col]
        ).drop("rank", "last")

    return group_sizes.process(
        df,
        lambda regular_df: _throttle_by_scan(
            regular_df, key, time_col, cooldown, label_col
        ),
        throttle_oversized,
    )
