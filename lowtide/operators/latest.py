"""Deduplicate to one row per key.

These functions use aggregates rather than windows: map-side partial aggregation means that even a
heavily skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    dayofmonth,
    desc,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    when,
    zeroifnull,
)

from lowtide.functions.columns import null_as_false
from lowtide.operators.series import preceding_frame
from lowtide.workspace import materialize


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], by: Sequence[str] = ("fetched_at",)
) -> DataFrame:
    """Return the row with the maximum ``by`` for each key. Tied rows must be exact duplicates."""
    return _select_row_per_key(max_by, df, key_cols, by)


def get_first_per_key(
    df: DataFrame, key_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the row with the minimum ``by`` for each key. Tied rows must be exact duplicates."""
    return _select_row_per_key(min_by, df, key_cols, by)


def get_latest_per_day(
    versions: Sequence[DataFrame], key_col: str, date_col: str
) -> DataFrame:
    """Return one row per key and day, from the last of the ``versions`` that has it, without shuffling most rows.

    Each version must have at most one row per key and day. Each month's days are packed into a bitmask, and only
    the bitmasks are shuffled to find superseded rows. For each key and version, months before the first superseded
    row are kept and months after the last surviving row are dropped; rows in between are checked individually.
    """
    versioned_dfs = (df.withColumn("_version", lit(i)) for i, df in enumerate(versions))
    unioned = reduce(DataFrame.union, versioned_dfs).withColumn(
        "_month", trunc(date_col, "month")
    )
    month = col("_month")
    day_mask = col("_days")
    superseded_mask = col("_lost")
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), dayofmonth(date_col))
    newer_mask = bit_or(day_mask).over(
        preceding_frame(Window.partitionBy(key_col, month).orderBy(desc("_version")))
    )
    monthly_masks = unioned.groupBy(key_col, "_version", month).agg(
        bit_or(day_bit).alias("_days")
    )
    monthly_masks = materialize(
        monthly_masks.withColumn("_lost", day_mask.bitwiseAND(zeroifnull(newer_mask))),
        "months",
    )
    overlap_bounds = monthly_masks.groupBy(key_col, "_version").agg(
        F.min(when(superseded_mask != 0, month)).alias("_first_lost"),
        F.max(when(superseded_mask != day_mask, month)).alias("_last_kept"),
    )
    joined = unioned.join(
        materialize(overlap_bounds.dropna(subset="_first_lost"), "reach"),
        [key_col, "_version"],
        "left",
    )
    may_be_superseded = null_as_false(month >= col("_first_lost"))
    overlap_df = joined.where(may_be_superseded & (month <= col("_last_kept"))).join(
        monthly_masks, [key_col, "_version", "_month"]
    )
    retained_dfs = joined.where(~may_be_superseded), overlap_df.where(
        superseded_mask.bitwiseAND(day_bit) == 0
    )
    return reduce(
        DataFrame.union, (df.select(*versions[0].columns) for df in retained_dfs)
    )


def _select_row_per_key(
    agg_func: Callable[[str, Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    sort_key = col(by[0]) if len(by) == 1 else struct(*by)
    # Aggregating each column separately lets numeric rows use hash aggregation and allows column pruning.
    agg_exprs = [
        agg_func(name, sort_key).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs)
