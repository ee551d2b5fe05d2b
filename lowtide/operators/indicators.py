"""Technical indicators: the Relative Strength Index (RSI) and the 52-week high.

RSI is a stock's gains as a percentage of its total absolute price change to date, with a change
k rows back weighted by ``(1 - 1/period) ** k``. Unlike Wilder's original, it is not seeded with a
simple average, so early values differ. It is null until ``period`` changes have been observed and
the price has moved at least once. A null close excludes the two adjacent changes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from lowtide.operators.series import (
    STOCK_DAILY_SERIES,
    DecayedRatio,
    SeriesSpec,
    decay_rate,
    cumulative_frame,
    with_decayed_ratios,
    with_rolling_max,
)

RSI_PERIOD = 14
BARS_PER_YEAR = 252

# Floor for decayed movement: negligible next to any later change, but keeps a flat stock's RSI defined.
_MIN_MOVEMENT = 1e-100


def price_change(series: SeriesSpec) -> Column:
    """Return the close minus the previous row's close."""
    return col("price_close") - lag("price_close").over(series.forward)


def gain(change: Column) -> Column:
    """Return the change if it is positive, null if it is null, and 0 otherwise."""
    return when(change <= 0, 0.0).otherwise(change)


def with_rsi(
    bars: DataFrame,
    periods: Mapping[str, int] | None = None,
    series: SeriesSpec = STOCK_DAILY_SERIES,
    carried: Column | None = None,
) -> DataFrame:
    """Add the unrounded RSI of ``price_close``, one column per entry of ``periods`` (by default ``rsi``).

    To extend a series incrementally without its history, pass as ``carried`` a column that holds the
    ``momentum`` state from ``compute_latest_indicators`` on the last processed bar and is null elsewhere.
    """
    periods = periods or {"rsi": RSI_PERIOD}
    terms = _rsi_terms(price_change(series), carried)
    ratios = {name: DecayedRatio(*terms, period) for name, period in periods.items()}
    return with_decayed_ratios(bars, ratios, series).withColumns(
        {name: 100 * col(name) for name in periods}
    )


def with_week_52_high(
    bars: DataFrame, series: SeriesSpec = STOCK_DAILY_SERIES
) -> DataFrame:
    """Add ``week_52_high``, the rolling maximum of ``price_high`` over 252 bars, counting bars with a null high."""
    return with_rolling_max(
        bars, {"week_52_high": col("price_high")}, BARS_PER_YEAR, series
    )


def with_indicators(bars: DataFrame, carried: Column | None = None) -> DataFrame:
    """Add the unrounded ``rsi`` and ``week_52_high``. Expects one bar per stock and day."""
    return with_rsi(with_week_52_high(bars), carried=carried)


def compute_latest_indicators(
    bars: DataFrame, carried: Column | None = None
) -> DataFrame:
    """Compute only the latest row of ``with_indicators`` for each stock, using a single sort.

    Two extra columns hold all the state needed for incremental updates: ``momentum``, for the RSI,
    and ``recent_highs``, the dates and highs of up to 252 most recent bars.
    """
    age, change = col("_age"), col("_change")
    gain_term, movement_term, observations = _rsi_terms(change, carried)
    ranked_bars = bars.withColumns(
        {
            "_age": row_number().over(STOCK_DAILY_SERIES.backward) - 1,
            "_change": col("price_close")
            - lead("price_close").over(STOCK_DAILY_SERIES.backward),
        }
    ).withColumn(
        "_quiet_bars",
        F.min(when(movement_term > 0, age)).over(
            cumulative_frame(STOCK_DAILY_SERIES.backward)
        ),
    )

    # Weights are relative to the last price move, so they cannot all underflow to zero after a long flat period.
    rate = decay_rate(RSI_PERIOD)
    weight = exp((age - col("_quiet_bars")) * rate)
    movement = F.sum(movement_term * weight)
    gain_ratio = try_divide(F.sum(gain_term * weight), movement)
    decayed_movement = greatest(
        movement * exp(F.min("_quiet_bars") * rate), lit(_MIN_MOVEMENT)
    )
    is_recent = age < BARS_PER_YEAR
    return ranked_bars.groupBy("stock_id").agg(
        F.max("price_date").alias("price_date"),
        *(
            min_by(name, age).alias(name)
            for name in ("price_close", "price_high", "price_low")
        ),
        when(F.sum(observations) >= RSI_PERIOD, 100 * gain_ratio).alias("rsi"),
        F.max(when(is_recent, col("price_high"))).alias("week_52_high"),
        struct(
            (gain_ratio * decayed_movement).alias("rises"),
            when(movement > 0, decayed_movement).alias("movement"),
            F.sum(observations).alias("changes"),
        ).alias("momentum"),
        collect_list(when(is_recent, struct("price_date", "price_high"))).alias(
            "recent_highs"
        ),
    )


def _rsi_terms(change: Column, carried: Column | None) -> tuple[Column, ...]:
    """Return a row's contributions to total gains, total absolute movement and the observation count."""
    row_terms = {
        "rises": gain(change),
        "movement": F.abs(change),
        "changes": change.isNotNull().cast("int"),
    }
    return tuple(
        term if carried is None else coalesce(carried[name], term)
        for name, term in row_terms.items()
    )
