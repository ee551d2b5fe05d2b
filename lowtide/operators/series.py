"""Linear-time window computations over keyed time series.

A series has at most one row per key and date, so the rows per key are bounded by the calendar
regardless of table size. Use ``timelines`` for histories without such a bound.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

# Weights within a block span at most this many powers of e, well within the range of a double.
_WEIGHT_RANGE = 400

# One lag costs about as much as aggregating this many rows of a sliding frame.
_LAG_COST = 3


@dataclass(frozen=True)
class SeriesSpec:
    """The partition key column and ordering column of a time series."""

    key: str
    order: str

    @property
    def forward(self) -> WindowSpec:
        """Window over one series, oldest row first."""
        return Window.partitionBy(self.key).orderBy(self.order)

    @property
    def backward(self) -> WindowSpec:
        """Window over one series, newest row first."""
        return Window.partitionBy(self.key).orderBy(desc(self.order))


STOCK_DAILY_SERIES = SeriesSpec("stock_id", "price_date")
TICKER_DAILY_SERIES = SeriesSpec("ticker", "price_date")
STOCK_PERIOD_SERIES = SeriesSpec("stock_id", "period_end")


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition through the previous row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def is_last(series: SeriesSpec) -> Column:
    """Return whether the row is the latest in its series."""
    return lead(series.order).over(series.forward).isNull()


def with_run_id(df: DataFrame, is_run_start: Column, window: WindowSpec) -> DataFrame:
    """Add ``run``, an ID that increments on each row where ``is_run_start`` is true."""
    flagged_df = df.withColumn("_starts", is_run_start)
    return flagged_df.withColumn(
        "run", count_if("_starts").over(cumulative_frame(window))
    ).drop("_starts")


def with_rolling_max(
    df: DataFrame, values: Mapping[str, Column], window_size: int, series: SeriesSpec
) -> DataFrame:
    """Add a column for each entry in ``values`` with its maximum over the last ``window_size`` rows, ignoring nulls.

    Spark re-aggregates a sliding frame for every row. To reduce that cost, compute the maximum over a short
    frame and cover the full window with lags of it: 36 operations per row instead of 252 for a year of bars.
    """
    tile_size = min(math.isqrt(_LAG_COST * window_size) + 1, window_size)
    offsets = sorted(
        {*range(tile_size, window_size - tile_size, tile_size), window_size - tile_size}
    )
    window = series.forward
    tile_maxima = {
        name: F.max(value).over(window.rowsBetween(1 - tile_size, 0))
        for name, value in values.items()
    }
    rolling_maxima = {
        name: greatest(name, *(lag(name, offset).over(window) for offset in offsets))
        for name in values
    }
    return df.withColumns(tile_maxima).withColumns(rolling_maxima)


@dataclass(frozen=True)
class DecayedRatio:
    """``sum(w * numerator) / sum(w * denominator)``, where the row at lag k has ``w = (1 - 1/period) ** k``.

    The ratio is null until the running sum of ``observations`` reaches ``period``. The denominator must
    be non-negative, and wherever it is null or 0, the numerator must be too.
    """

    numerator: Column
    denominator: Column
    observations: Column
    period: int

    @property
    def block_length(self) -> int:
        """Number of rows between weight rescalings. A power of two, so that blocks of different periods nest."""
        return 2 ** int(math.log2(_WEIGHT_RANGE / -decay_rate(self.period)))


def decay_rate(period: int) -> float:
    """Return the natural logarithm of the per-row decay factor."""
    if period < 2:
        raise ValueError(f"The period must be at least 2, not {period}")
    return math.log1p(-1 / period)


def with_decayed_ratios(
    df: DataFrame, ratios: Mapping[str, DecayedRatio], series: SeriesSpec
) -> DataFrame:
    """Add an exponentially weighted ratio column for each entry in ``ratios``, without recursion.

    A factor common to all weights cancels, so each row gets a fixed weight based on its position and
    the ratio reduces to two running sums. To avoid overflow and underflow, the sums restart in blocks,
    each carrying over the decayed totals of all previous blocks. Rows that add nothing to the
    denominator are forward-filled with the last ratio, regardless of its age.
    """
    block_lengths = sorted(
        {ratio.block_length for ratio in ratios.values()}, reverse=True
    )
    sort_order = [
        series.key,
        *(f"_block_{length}" for length in block_lengths),
        series.order,
    ]
    result_df = df
    # Apply each step to all ratios at once, so that they share one sort and one pass over the rows.
    for step in zip(
        *(
            _build_ratio_steps(name, ratio, series, sort_order)
            for name, ratio in ratios.items()
        ),
        strict=True,
    ):
        result_df = result_df.withColumns(
            {name: value for columns in step for name, value in columns.items()}
        )
    return result_df.select(
        *(name for name in df.columns if name not in ratios), *ratios
    )


def _build_ratio_steps(
    name: str, ratio: DecayedRatio, series: SeriesSpec, sort_order: list[str]
) -> Iterator[dict[str, Column]]:
    """Yield the column expressions that compute one ratio. Each step depends on the previous one."""
    block_length = ratio.block_length
    rate = decay_rate(ratio.period)
    block_col = f"_block_{block_length}"
    rows_left_col = f"_rows_left_{block_length}"
    (
        numerator_col,
        denominator_col,
        contributes_col,
        observations_col,
        prior_sums_col,
    ) = (f"_{role}_{name}" for role in ("top", "bottom", "counts", "seen", "earlier"))
    partition_depth = sort_order.index(block_col) + 1
    block_window = Window.partitionBy(*sort_order[:partition_depth]).orderBy(
        *sort_order[partition_depth:]
    )
    series_window = Window.partitionBy(series.key).orderBy(*sort_order[1:])

    row_index = row_number().over(series.forward) - 1
    yield {
        block_col: floor(row_index / block_length),
        rows_left_col: block_length - 1 - row_index % block_length,
        numerator_col: ratio.numerator,
        denominator_col: ratio.denominator,
        observations_col: ratio.observations,
    }

    def weighted_block_sum(column: str) -> Column:
        return F.sum(zeroifnull(column) * exp(col(rows_left_col) * rate)).over(
            cumulative_frame(block_window)
        )

    yield {
        numerator_col: weighted_block_sum(numerator_col),
        denominator_col: weighted_block_sum(denominator_col),
        contributes_col: col(denominator_col) > 0,
    }

    prior_block_sums = collect_list(
        when(col(rows_left_col) == 0, struct(numerator_col, denominator_col))
    ).over(preceding_frame(series_window))
    yield {prior_sums_col: prior_block_sums}

    def add_carryover(column: str) -> Column:
        block_decay = math.exp(block_length * rate)
        carryover = aggregate(
            prior_sums_col,
            lit(0.0),
            lambda acc, block_sums: (acc + block_sums[column]) * block_decay,
        )
        return col(column) + when(col(block_col) > 0, carryover).otherwise(0.0)

    yield {
        name: when(
            col(contributes_col),
            try_divide(add_carryover(numerator_col), add_carryover(denominator_col)),
        )
    }

    is_warmed_up = (
        F.sum(observations_col).over(cumulative_frame(series_window)) >= ratio.period
    )
    yield {
        name: when(
            is_warmed_up,
            last(name, ignorenulls=True).over(cumulative_frame(series_window)),
        )
    }


def with_ewma(
    df: DataFrame, values: Mapping[str, Column], period: int, series: SeriesSpec
) -> DataFrame:
    """Add each value's exponentially weighted moving average, null until it has ``period`` non-null observations.

    The average is normalized by the sum of the weights, so no seed value is needed. Rows with a null
    value still decay the earlier weights and are forward-filled with the last average.
    """
    ratios = {}
    for name, value in values.items():
        non_null_flag = value.isNotNull().cast("int")
        ratios[name] = DecayedRatio(value, non_null_flag, non_null_flag, period)
    return with_decayed_ratios(df, ratios, series)
