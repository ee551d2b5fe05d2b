"""Variants of the stored indicators, and roll-ups, computed from the landed bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    isnotnull,
    lag,
    max_by,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from lowtide.functions.dates import week_start
from lowtide.functions.numbers import percent_change
from lowtide.functions.signals import dip_pct, pullback_category
from lowtide.operators.indicators import (
    RSI_PERIOD,
    BARS_PER_YEAR,
    gain,
    price_change,
    with_indicators,
    with_rsi,
)
from lowtide.operators.prices import BAR_KEY, round_for_storage
from lowtide.operators.series import (
    TICKER_DAILY_SERIES,
    SeriesSpec,
    with_rolling_max,
    with_ewma,
)
from lowtide.operators.splits import (
    adjust_for_splits,
    with_split_factors,
    with_step_status,
)
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings


def rsi_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily price change, gain and loss, and the exponentially weighted averages used to compute RSI."""
    bars = Market(spark, data_dir, settings).bars_since_start()
    change = col("price_change")
    price_changes = bars.select(
        *BAR_KEY, price_change(TICKER_DAILY_SERIES).alias("price_change")
    )
    gains_and_losses = price_changes.withColumns(
        {"gain": gain(change), "loss": gain(-change)}
    )
    return with_ewma(
        gains_and_losses,
        {"avg_gain": col("gain"), "avg_loss": col("loss")},
        RSI_PERIOD,
        TICKER_DAILY_SERIES,
    )


def rsi_by_period(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    periods: Sequence[int] = (2, 7, 14, 28),
) -> DataFrame:
    """Compute one RSI column per period, to compare fast and slow signals."""
    rsi_columns = {f"rsi_{period}": period for period in periods}
    bars = Market(spark, data_dir, settings).bars_since_start()
    return with_rsi(bars, rsi_columns, TICKER_DAILY_SERIES).select(
        *BAR_KEY, *rsi_columns
    )


def weekly_rsi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the RSI on each week's last close, to confirm daily signals on a longer timeframe."""
    bars_with_close = (
        Market(spark, data_dir, settings)
        .bars_since_start()
        .dropna(subset="price_close")
    )
    weekly_closes = bars_with_close.groupBy(
        "ticker", week_start("price_date").alias("week_start")
    ).agg(max_by("price_close", "price_date").alias("price_close"))
    return with_rsi(weekly_closes, series=SeriesSpec("ticker", "week_start"))


def week_52_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each ticker's rolling 52-week high and low, the date of the high and the close's position in the range."""
    bars = Market(spark, data_dir, settings).bars_since_start()
    numbered_bars = bars.withColumn(
        "age", row_number().over(TICKER_DAILY_SERIES.backward)
    )
    rolling_max_inputs = {
        "peak": when(
            isnotnull("price_high"), struct("price_high", "price_date", "age")
        ),
        "negated_low": -col("price_low"),
    }
    high = col("peak.price_high")
    low = -col("negated_low")
    return with_rolling_max(
        numbered_bars, rolling_max_inputs, BARS_PER_YEAR, TICKER_DAILY_SERIES
    ).select(
        *BAR_KEY,
        high.alias("week_52_high"),
        low.alias("week_52_low"),
        col("peak.price_date").alias("high_date"),
        (col("peak.age") - col("age")).alias("bars_since_high"),
        try_divide(col("price_close") - low, high - low).alias("range_position"),
    )


def monthly_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate daily bars into monthly high, low, last close and month-over-month return."""
    bars = Market(spark, data_dir, settings).bars()
    monthly = bars.groupBy(
        "ticker", trunc("price_date", "month").alias("month_start")
    ).agg(
        count("*").alias("bars"),
        F.max("price_high").alias("price_high"),
        F.min("price_low").alias("price_low"),
        max_by("price_close", when(isnotnull("price_close"), col("price_date"))).alias(
            "price_close"
        ),
    )
    window = SeriesSpec("ticker", "month_start").forward
    close = col("price_close")
    prev_close = lag("price_close").over(window)
    is_consecutive_month = lag("month_start").over(window) == add_months(
        "month_start", -1
    )
    is_comparable = is_consecutive_month & (close > 0) & (prev_close > 0)
    return monthly.withColumn(
        "return_pct", when(is_comparable, percent_change(close, prev_close))
    )


def split_adjusted_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute the price table on split-adjusted prices, so that a split does not look like a pullback.

    If ``stock_splits`` is landed, exactly the splits it lists are applied. ``split_ratio`` marks the split dates,
    and ``step_status`` flags splits with no matching price jump and jumps with no split, as in ``split_audit``.
    ``adjusted_close`` is the close before rounding.
    """
    market = Market(spark, data_dir, settings)
    bars = adjust_for_splits(
        with_step_status(with_split_factors(market.stock_bars(), market.splits()))
    )
    indicators = with_indicators(bars).withColumn("adjusted_close", col("price_close"))
    prices = round_for_storage(
        indicators, "adjusted_close", "split_ratio", "split_factor", "step_status"
    )
    return prices.withColumns(
        {
            "dip_pct": dip_pct(),
            "pullback_category": pullback_category(settings.pullback_edges),
        }
    )
