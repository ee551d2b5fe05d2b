"""Operators for fetch histories and validity intervals.

Fetches can be heavily skewed towards one ticker or address, so no operator here sends a key's
entire history to one task. The history is partitioned into time buckets that are processed
independently, and only the first and last rows of each bucket are compared across buckets.

An interval is a row with an inclusive ``valid_from`` and an exclusive ``valid_to``, which is
null if the interval is still open.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
)

from lowtide.functions.columns import is_distinct_from
from lowtide.functions.dates import time_bucket
from lowtide.operators.series import cumulative_frame, with_run_id

DEFAULT_TIME_BUCKET = timedelta(minutes=10)


def with_previous_fetch(
    fetches: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
    slot: timedelta = DEFAULT_TIME_BUCKET,
) -> DataFrame:
    """Add ``previous``, a struct of the key's prior ``fetched_at`` and ``value_columns``, null on its first fetch."""
    return _with_adjacent_fetch(
        fetches, key, "previous", lag, struct("fetched_at", *value_columns), slot
    )


def build_validity_intervals(
    fetches: DataFrame, key: Sequence[str], slot: timedelta = DEFAULT_TIME_BUCKET
) -> DataFrame:
    """Convert each fetch into an interval that is valid until the key's next fetch."""
    intervals = _with_adjacent_fetch(
        fetches, key, "valid_to", lead, col("fetched_at"), slot
    )
    return intervals.withColumnRenamed("fetched_at", "valid_from")


def _with_adjacent_fetch(
    fetches: DataFrame,
    key: Sequence[str],
    output_column: str,
    offset_fn: Callable[[Column], Column],
    value: Column,
    slot: timedelta,
) -> DataFrame:
    bucket_window = Window.partitionBy(*key, "_slot").orderBy("fetched_at")
    key_window = Window.partitionBy(*key).orderBy("fetched_at")
    flagged_df = _repartition_by_time_bucket(
        fetches, key, "fetched_at", slot
    ).withColumns(
        {
            output_column: offset_fn(value).over(bucket_window),
            "_at_edge": _is_bucket_boundary(bucket_window),
        }
    )
    boundary_df = flagged_df.where("_at_edge").withColumn(
        output_column, coalesce(output_column, offset_fn(value).over(key_window))
    )
    return (
        flagged_df.where(~col("_at_edge"))
        .unionByName(boundary_df)
        .drop("_slot", "_at_edge")
    )


def merge_adjacent_intervals(
    intervals: DataFrame, key: Sequence[str], slot: timedelta = DEFAULT_TIME_BUCKET
) -> DataFrame:
    """Merge each key's intervals wherever one ends as the next begins. ``parts`` counts the intervals merged."""
    bucket_key = [*key, "_slot"]
    bucketed_df = _repartition_by_time_bucket(
        intervals, key, "valid_from", slot
    ).withColumn("parts", lit(1))
    bucket_window = Window.partitionBy(*bucket_key).orderBy("valid_from")
    partially_merged_df = _merge(bucketed_df, bucket_key).withColumn(
        "_at_edge", _is_bucket_boundary(bucket_window)
    )
    interior_df = partially_merged_df.where(~col("_at_edge")).drop("_slot", "_at_edge")
    return interior_df.unionByName(_merge(partially_merged_df.where("_at_edge"), key))


def _merge(intervals: DataFrame, key: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*key).orderBy("valid_from")
    runs_df = with_run_id(
        intervals, is_distinct_from(lag("valid_to").over(window), "valid_from"), window
    )
    merged_df = runs_df.groupBy(*key, "run").agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("parts").alias("parts"),
    )
    return merged_df.drop("run")


def _repartition_by_time_bucket(
    df: DataFrame, key: Sequence[str], timestamp_column: str, slot: timedelta
) -> DataFrame:
    # Force a shuffle: input partitioned by key alone already satisfies a per-bucket window and would stay skewed.
    return df.withColumn("_slot", time_bucket(timestamp_column, slot)).repartition(
        *key, "_slot"
    )


def _is_bucket_boundary(window: WindowSpec) -> Column:
    return lag("_slot").over(window).isNull() | lead("_slot").over(window).isNull()


def merge_overlapping_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Merge each key's possibly overlapping date intervals into the fewest intervals that cover the same days."""
    start_event = struct(col("valid_from").alias("day"), lit(1).alias("step"))
    end_event = struct(col("valid_to").alias("day"), lit(-1).alias("step"))
    date_window = Window.partitionBy(key).orderBy("day")
    is_covered = col("open") > 0
    return (
        intervals.select(key, inline(array(start_event, end_event)))
        .dropna(subset="day")
        .groupBy(key, "day")
        .agg(F.sum("step").alias("step"))
        .withColumn("open", F.sum("step").over(cumulative_frame(date_window)))
        .where(is_covered != (col("open") - col("step") > 0))
        .withColumn("valid_to", lead("day").over(date_window))
        .where(is_covered)
        .select(key, col("day").alias("valid_from"), "valid_to")
    )


def join_intervals(
    df: DataFrame, intervals: DataFrame, key: str, date_column: str, how: str = "left"
) -> DataFrame:
    """Join each row to the interval with the same key that contains its ``date_column``.

    Intended for a few non-overlapping intervals per key. This is an equi-join on the key, so rows
    already partitioned by it are not shuffled again. For a dense history, use ``join_as_of``.
    """
    in_interval = (col("valid_from") <= col(date_column)) & (
        isnull("valid_to") | (col(date_column) < col("valid_to"))
    )
    joined_df = df.join(
        intervals.withColumnRenamed(key, "_key"),
        (col(key) == col("_key")) & in_interval,
        how,
    )
    return joined_df.drop("_key", "valid_from", "valid_to")


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, asked: str, dated: str
) -> DataFrame:
    """Join each row to its key's latest ``history`` row whose ``dated`` column is on or before its ``asked`` column.

    The distinct (key, date) lookups are unioned with the history, sorted and forward-filled. A hot key
    therefore adds at most one row per day, and no lookup is compared with every history row.
    """
    value_columns = [name for name in history.columns if name != key]
    history_df = history.select(
        key, col(dated).alias(asked), struct(*value_columns).alias("_row")
    )
    lookup_keys_df = df.select(key, asked).dropna().distinct()
    window = Window.partitionBy(key).orderBy(asked, isnull("_row"))
    matches_df = (
        history_df.unionByName(lookup_keys_df, allowMissingColumns=True)
        .withColumn(
            "_answer", last("_row", ignorenulls=True).over(cumulative_frame(window))
        )
        .where(isnull("_row"))
        .select(key, asked, "_answer.*")
    )
    return df.join(matches_df, [key, asked], "left")
