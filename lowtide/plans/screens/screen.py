"""Daily stock screen, its top candidates and the reasons stocks are filtered out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnull, when

from lowtide.functions.margins import has_negative_margin, format_margin
from lowtide.functions.signals import dip_pct
from lowtide.operators.income import fiscal_years
from lowtide.operators.ranking import with_sequential_id
from lowtide.operators.screen import SCREEN_ORDER, is_candidate, screen_stocks, screen
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings


def stock_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the profitable, non-penny stocks on the price date, most oversold first.

    Profitability is evaluated for the fiscal year ending on ``settings.period_end``. A null margin counts as
    profitable, so run ``purge_incomplete_stocks`` first to exclude such stocks.
    """
    market = Market(spark, data_dir, settings)
    return screen(
        market.master(), market.day_prices(), market.fresh_income(), settings
    ).drop("sp500_flag")


def oversold_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the screen to stocks with an RSI near or below 30, a reported profit and a deep pullback."""
    market = Market(spark, data_dir, settings)
    screened = screen_stocks(
        market.master(), market.day_prices(), market.fresh_income(), settings
    )
    candidates = screened.where(is_candidate(settings)).select(
        "ticker",
        "ticker_name",
        "ticker_sector",
        "price_close",
        "week_52_high",
        "rsi",
        "net_income",
        format_margin("net_margin_pct").alias("net_margin"),
        dip_pct().alias("dip_pct"),
        "net_margin_pct",
    )
    return (
        with_sequential_id(candidates, "candidate_rank", SCREEN_ORDER)
        .drop("net_margin_pct")
        .orderBy("candidate_rank")
    )


def screen_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each stock with the first screen filter it fails, or ``passed`` if it fails none."""
    market = Market(spark, data_dir, settings)
    is_screened_year = col("period_end") == settings.period_end
    income_flags = (
        fiscal_years(market.fresh_income())
        .groupBy("stock_id")
        .agg(
            bool_or(is_screened_year).alias("has_year"),
            bool_or(is_screened_year & has_negative_margin()).alias("made_loss"),
        )
    )
    outcome = (
        when(isnull("price_date"), "no_price_row")
        .when(isnull("has_year"), "no_annual_statement")
        .when(~col("has_year"), "other_period_end")
        .when(isnull("price_close"), "no_close")
        .when(col("price_close") <= settings.min_price, "penny_stock")
        .when(col("made_loss"), "not_profitable")
        .otherwise("passed")
    )
    stocks = (
        market.master()
        .join(market.day_prices(), "stock_id", "left")
        .join(income_flags, "stock_id", "left")
    )
    return stocks.select("stock_id", "ticker", outcome.alias("outcome"))
