"""Screen for profitable stocks above a minimum price, ranked most oversold first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lowtide.functions.columns import null_as_false
from lowtide.functions.margins import (
    to_billions,
    has_negative_margin,
    format_margin,
    profitability,
    rounded_margin,
)
from lowtide.functions.signals import (
    dip,
    dip_pct,
    rsi_level,
    remaining_fraction_after_pullback,
)
from lowtide.operators.ranking import with_sequential_id
from lowtide.settings import Settings
from lowtide.tables import ANNUAL

# Ascending, nulls first. Sort on the numeric margin rather than its formatted string.
SCREEN_ORDER = ("rsi", "net_margin_pct", "ticker")


def passes_screen(settings: Settings) -> Column:
    """Return whether a joined price and fiscal-year row is above the minimum price and not loss-making."""
    return (col("price_close") > settings.min_price) & ~has_negative_margin()


def is_candidate(settings: Settings) -> Column:
    """Return whether a joined row meets the price, pullback and RSI thresholds and has positive net income."""
    close = col("price_close")
    return null_as_false(
        (close > settings.min_price)
        & (
            close
            <= col("week_52_high")
            * remaining_fraction_after_pullback(settings.min_pullback_pct)
        )
        & (col("rsi") <= settings.max_rsi)
        & (col("net_income") > 0)
    )


def screen_stocks(
    master: DataFrame, prices: DataFrame, income: DataFrame, settings: Settings
) -> DataFrame:
    """Return the stocks that pass the screen, with all three tables' columns and the rounded ``net_margin_pct``.

    A stock needs a price row on ``settings.price_date`` and a fiscal year ending exactly on ``settings.period_end``.
    """
    day_prices_df = prices.where(col("price_date") == settings.price_date)
    annual_income_df = income.where(
        (col("period_type") == ANNUAL) & (col("period_end") == settings.period_end)
    )
    joined_df = day_prices_df.join(annual_income_df, "stock_id").join(
        master, "stock_id"
    )
    return joined_df.where(passes_screen(settings)).withColumn(
        "net_margin_pct", rounded_margin()
    )


def screen(
    master: DataFrame, prices: DataFrame, income: DataFrame, settings: Settings
) -> DataFrame:
    """Format the ``screen_stocks`` results for display, ordered by ``screen_rank`` and including ``sp500_flag``."""
    screened_df = screen_stocks(
        master.drop("ticker_description"), prices, income, settings
    )
    ranked_df = with_sequential_id(
        screened_df.drop("price_high", "price_low"), "screen_rank", SCREEN_ORDER
    )
    return ranked_df.orderBy("screen_rank").select(
        "ticker",
        "ticker_name",
        "ticker_sector",
        "price_date",
        "price_close",
        "week_52_high",
        "rsi",
        rsi_level().alias("rsi_level"),
        "period_type",
        "period_end",
        "revenue",
        "net_income",
        to_billions("revenue").alias("revenue_billions"),
        to_billions("net_income").alias("net_income_billions"),
        format_margin("net_margin_pct").alias("net_margin"),
        profitability().alias("profitability"),
        dip().alias("dip"),
        dip_pct().alias("dip_pct"),
        "screen_rank",
        "sp500_flag",
    )
