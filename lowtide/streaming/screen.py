"""Streaming stock screen over the price and statement feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from lowtide.functions.margins import net_margin_pct
from lowtide.operators.income import (
    get_latest_statements,
    income_rows,
    with_fiscal_year,
)
from lowtide.operators.screen import passes_screen
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sinks.store import Transaction
from lowtide.streaming.feeds import run_stream, read_feed
from lowtide.streaming.indicator_state import IndicatorState, get_latest_prices
from lowtide.tables import (
    AMOUNT_TYPE,
    PRICE_TYPE,
    PRICE_BARS,
    RSI_TYPE,
    STATEMENT_PAYLOADS,
    STOCK_DATA,
    Table,
    columns,
    optional,
    required,
)

LIVE_SCREEN = Table(
    "live_screen",
    columns(
        required("stock_id", LongType()),
        required("ticker", StringType()),
        required("price_date", DateType()),
        required("price_close", PRICE_TYPE),
        optional("rsi", RSI_TYPE),
        optional("week_52_high", PRICE_TYPE),
        required("period_end", DateType()),
        optional("net_margin_pct", DoubleType()),
    ),
    key=("stock_id",),
)

_PERIOD_SCHEMA = columns(
    optional("period_type", StringType()),
    optional("period_end", DateType()),
    optional("revenue", AMOUNT_TYPE),
    optional("net_income", AMOUNT_TYPE),
)
_STATEMENTS = Table(
    "live_screen_statements",
    columns(
        required("stock_id", LongType()),
        required("fetched_at", TimestampType()),
        optional("periods", ArrayType(_PERIOD_SCHEMA)),
    ),
    key=("stock_id",),
    newest_by="fetched_at",
)
_LATEST_PRICES = Table("live_screen_prices", STOCK_DATA.schema, key=("stock_id",))


def stream_live_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain ``live_screen`` from the price and statement feeds, regardless of arrival order.

    The screen runs on the latest price date across all stocks, using each stock's last completed fiscal year.
    """
    market = Market(spark, data_dir, settings)
    state = IndicatorState(market, "live_screen")
    is_bar = isnotnull("price_date")

    def update_screen(txn: Transaction, batch: DataFrame) -> None:
        txn.upsert(
            _LATEST_PRICES, get_latest_prices(state.advance(txn, batch.where(is_bar)))
        )
        txn.upsert(
            _STATEMENTS, get_latest_statements(batch.where(~is_bar), market.master())
        )

        latest_prices = txn.read(_LATEST_PRICES)
        screen_prices = latest_prices.where(
            col("price_date") == latest_prices.agg(F.max("price_date")).scalar()
        )
        candidates = with_fiscal_year(
            screen_prices, income_rows(txn.read(_STATEMENTS)), "inner"
        )
        passing_stocks = candidates.where(passes_screen(settings)).withColumn(
            "net_margin_pct", net_margin_pct()
        )
        txn.report(
            stocks_passed=txn.replace(
                LIVE_SCREEN, passing_stocks.join(market.master(), "stock_id")
            ).count
        )

    bars = read_feed(market, PRICE_BARS)
    payloads = read_feed(market, STATEMENT_PAYLOADS)
    run_stream(
        market,
        "live_screen",
        bars.unionByName(payloads, allowMissingColumns=True),
        update_screen,
    )
    return market.store.read(LIVE_SCREEN)
