"""Per-ticker detail views, covering stocks whether or not they pass the screen."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, isnull, lit, when

from lowtide.functions.margins import net_margin_pct, profitability
from lowtide.functions.signals import dip, dip_pct, pullback_category, rsi_level
from lowtide.functions.text import normalize_ticker
from lowtide.operators.income import get_latest_fiscal_year
from lowtide.operators.timelines import join_as_of
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.tables import TICKER_LOOKUPS

_QUOTE_COLUMNS = ("price_date", "price_close", "rsi", "week_52_high")
_FISCAL_YEAR_COLUMNS = ("period_end", "revenue", "net_income")


def ticker_detail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stock's latest indicators, pullback and fiscal year as of the price date."""
    market = Market(spark, data_dir, settings)
    fiscal_years_df = get_latest_fiscal_year(market.fresh_income(), settings.price_date)
    stocks_df = (
        market.master()
        .join(market.last_prices(), "stock_id", "left")
        .join(fiscal_years_df, "stock_id", "left")
    )
    return stocks_df.select(
        "stock_id",
        "ticker",
        "ticker_name",
        "ticker_sector",
        *_QUOTE_COLUMNS,
        rsi_level().alias("rsi_level"),
        dip_pct().alias("dip_pct"),
        pullback_category(settings.pullback_edges).alias("pullback_category"),
        *_FISCAL_YEAR_COLUMNS,
        net_margin_pct().alias("net_margin_pct"),
        profitability().alias("profitability"),
    )


def ticker_lookup_answers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve ticker lookups in bulk, returning the latest close, RSI and pullback as of each requested date.

    Ticker matching ignores case and surrounding whitespace. A missing date defaults to the price date.
    """
    market = Market(spark, data_dir, settings)
    lookups_df = market.landed(TICKER_LOOKUPS).withColumns(
        {
            "ticker": normalize_ticker("ticker"),
            "as_of_date": coalesce("as_of_date", lit(settings.price_date)),
        }
    )
    stock_lookups_df = lookups_df.join(
        market.master().select("ticker", "stock_id"), "ticker", "left"
    )
    quotes_df = (
        market.prices().dropna(subset="price_close").select("stock_id", *_QUOTE_COLUMNS)
    )
    status = (
        when(isnull("stock_id"), "unknown_ticker")
        .when(isnull("price_date"), "no_prices")
        .otherwise("ok")
    )
    results_df = join_as_of(
        stock_lookups_df, quotes_df, "stock_id", asked="as_of_date", dated="price_date"
    )
    return results_df.select(
        "lookup_id",
        "stock_id",
        status.alias("status"),
        *_QUOTE_COLUMNS,
        dip_pct().alias("dip_pct"),
    )


def pullback_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute and categorize each stock's daily pullback from its 52-week high."""
    prices_df = Market(spark, data_dir, settings).prices()
    return prices_df.select(
        "stock_id",
        "price_date",
        dip().alias("dip"),
        dip_pct().alias("dip_pct"),
        pullback_category(settings.pullback_edges).alias("pullback_category"),
    )


def previous_fiscal_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stock's latest completed fiscal year as of the price date, regardless of its year-end month."""
    market = Market(spark, data_dir, settings)
    fiscal_years_df = get_latest_fiscal_year(
        market.fresh_income(), settings.price_date
    ).join(market.master(), "stock_id")
    return fiscal_years_df.select(
        "stock_id",
        "ticker",
        *_FISCAL_YEAR_COLUMNS,
        datediff(lit(settings.price_date), "period_end").alias("age_days"),
        (col("net_income") > 0).alias("made_profit"),
    )
