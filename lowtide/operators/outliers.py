"""Iterative sigma clipping for groups of any size.

Each pass aggregates every group into a fine-grained histogram with exact per-bin moments. Several
clipping iterations can run on the histogram alone, as long as each limit falls between bins. Once
a limit falls inside a bin, the next pass rebuilds the histogram from the remaining rows.
"""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    asinh,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    lit,
    nullif,
    struct,
    var_pop,
    zip_with,
)

from lowtide.workspace import materialize, materialize_with_metrics

# Bins per unit of asinh(value). Values up to 1e22 in magnitude need at most 421,000 bins.
BIN_DENSITY = 4096

# Prevents floating-point rounding from clipping a value that lies exactly on a limit.
_ROUNDING_ALLOWANCE = 1 + 1e-12


def with_clipping_round(
    df: DataFrame,
    value_col: str,
    group_col: str,
    num_stddevs: float = 3.0,
    bin_density: int = BIN_DENSITY,
) -> DataFrame:
    """Add ``removed_in_round``: the 1-based iteration that clips the row, or null if it is never clipped.

    Each iteration removes all of a group's remaining rows that lie more than ``num_stddevs`` sample
    standard deviations from their mean. ``value_col`` and ``group_col`` must not contain nulls.
    """
    df = materialize(df, "values")
    value = col(value_col)
    limits, remaining_df = None, df
    for pass_num in itertools.count(1):
        new_limits = _compute_next_limits(
            remaining_df, value_col, group_col, num_stddevs, bin_density
        )
        limits, metrics = materialize_with_metrics(
            (
                new_limits
                if limits is None
                else _append_limits(limits, new_limits, group_col)
            ),
            f"limits-{pass_num}",
            unsettled=count_if(~col("settled")),
        )
        if not metrics["unsettled"]:
            break
        unconverged = limits.where(~col("settled"))
        remaining_df = df.join(unconverged, group_col).where(
            value.between(array_max("lows"), array_min("highs"))
        )

    outlier_flags = zip_with(
        "lows", "highs", lambda low, high: ~value.between(low, high)
    )
    clipping_round = nullif(array_position(outlier_flags, True), lit(0)).cast("int")
    return df.join(limits, group_col).select(
        *df.columns, clipping_round.alias("removed_in_round")
    )


def _compute_next_limits(
    df: DataFrame, value_col: str, group_col: str, num_stddevs: float, bin_density: int
) -> DataFrame:
    histogram = df.groupBy(
        group_col, floor(asinh(value_col) * bin_density).alias("bin")
    ).agg(
        count("*").alias("rows"),
        avg(value_col).alias("centre"),
        var_pop(value_col).alias("variance"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    )

    def clip_group(bins: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [
                (
                    bins[group_col].iloc[0],
                    *_sigma_clip_histogram(bins.sort_values("bin"), num_stddevs),
                )
            ]
        )

    group_type = df.schema[group_col].dataType.simpleString()
    schema = f"{group_col} {group_type}, lows array<double>, highs array<double>, settled boolean"
    return histogram.groupBy(group_col).applyInPandas(clip_group, schema)


def _sigma_clip_histogram(
    bins: pd.DataFrame, num_stddevs: float
) -> tuple[list[float], list[float], bool]:
    """Return the lower and upper limits of each iteration the histogram can resolve, and whether clipping converged."""
    lows, highs = [], []
    while bins["least"].min() < bins["greatest"].max():
        mean = np.average(bins["centre"], weights=bins["rows"])
        sum_of_squares = np.dot(
            bins["rows"], bins["variance"] + (bins["centre"] - mean) ** 2
        )
        threshold = (
            num_stddevs
            * np.sqrt(sum_of_squares / (bins["rows"].sum() - 1))
            * _ROUNDING_ALLOWANCE
        )
        low, high = mean - threshold, mean + threshold
        is_inside = (bins["least"] >= low) & (bins["greatest"] <= high)
        if is_inside.all():
            break
        lows.append(low)
        highs.append(high)
        is_outside = (bins["greatest"] < low) | (bins["least"] > high)
        if not (is_inside | is_outside).all():
            return lows, highs, False
        bins = bins[is_inside]
    return lows, highs, True


def _append_limits(
    limits: DataFrame, new_limits: DataFrame, group_col: str
) -> DataFrame:
    updates = new_limits.select(
        group_col, struct("lows", "highs", "settled").alias("further")
    )
    return limits.join(updates, group_col, "left").select(
        group_col,
        *(
            concat(name, coalesce(f"further.{name}", array())).alias(name)
            for name in ("lows", "highs")
        ),
        coalesce("further.settled", "settled").alias("settled"),
    )
