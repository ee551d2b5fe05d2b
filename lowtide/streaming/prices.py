"""Streaming jobs over the price feed. Bars may arrive out of order or more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag, struct, when
from pyspark.sql.types import BooleanType, DateType, LongType

from lowtide.functions.columns import is_distinct_from, null_as_false
from lowtide.functions.signals import is_oversold
from lowtide.operators.latest import get_latest_per_key
from lowtide.operators.prices import with_finite_prices
from lowtide.operators.series import STOCK_DAILY_SERIES
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sinks.store import Transaction
from lowtide.streaming.feeds import run_stream, read_feed
from lowtide.streaming.indicator_state import IndicatorState, affected_prices
from lowtide.tables import (
    PRICE_TYPE,
    PRICE_BARS,
    RSI_TYPE,
    STOCK_DATA,
    Table,
    columns,
    optional,
    required,
)

LATEST_QUOTES = Table("latest_quotes", PRICE_BARS.schema, key=("ticker",))

OVERSOLD_ALERTS = Table(
    "oversold_alerts",
    columns(
        required("stock_id", LongType()),
        required("price_date", DateType()),
        optional("previous_rsi", RSI_TYPE),
        optional("rsi", RSI_TYPE),
        optional("price_close", PRICE_TYPE),
        required("stands", BooleanType()),
    ),
    key=STOCK_DATA.key,
)
_ALERT_METRIC_COLUMNS = ("previous_rsi", "rsi", "price_close")


def stream_price_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update the price table to match a full ``price_load``.

    Each micro-batch upserts its own bars. A late or corrected bar also updates that stock's subsequent rows.
    """
    market = Market(spark, data_dir, settings)
    state = IndicatorState(market, "price_indicators")

    def upsert_prices(txn: Transaction, bars: DataFrame) -> None:
        affected = affected_prices(state.advance(txn, bars)).where("is_affected")
        txn.report(rows_upserted=txn.upsert(STOCK_DATA, affected).count)

    run_stream(market, "price_indicators", read_feed(market, PRICE_BARS), upsert_prices)
    return market.store.read(STOCK_DATA)


def stream_oversold_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Raise an alert when a non-penny stock's RSI falls to 30 or below, and return the active alerts.

    Each micro-batch writes only new, updated or retracted alerts to ``oversold_alerts``. Retracted alerts
    are soft-deleted by setting ``stands`` to false, so downstream consumers can detect the retraction.
    """
    market = Market(spark, data_dir, settings)
    state = IndicatorState(market, "oversold_alerts")
    key_columns = list(OVERSOLD_ALERTS.key)
    metrics = struct(*_ALERT_METRIC_COLUMNS)
    became_oversold = (
        (col("price_close") > settings.min_price)
        & is_oversold()
        & ~is_oversold("previous_rsi")
    )

    def upsert_alerts(txn: Transaction, bars: DataFrame) -> None:
        active_alerts = (
            txn.read(OVERSOLD_ALERTS)
            .where("stands")
            .select(*key_columns, metrics.alias("raised_with"))
        )
        changed_alerts = (
            affected_prices(state.advance(txn, bars))
            .withColumn("previous_rsi", lag("rsi").over(STOCK_DAILY_SERIES.forward))
            .where("is_affected")
            .withColumn("stands", null_as_false(became_oversold))
            .join(active_alerts, key_columns, "left")
            .where(is_distinct_from(when(col("stands"), metrics), "raised_with"))
        )
        txn.report(alerts_changed=txn.upsert(OVERSOLD_ALERTS, changed_alerts).count)

    run_stream(market, "oversold_alerts", read_feed(market, PRICE_BARS), upsert_alerts)
    alerts = market.store.read(OVERSOLD_ALERTS).where("stands")
    return alerts.join(market.master(), "stock_id").select(
        *key_columns, "ticker", *_ALERT_METRIC_COLUMNS
    )


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain ``latest_quotes``, which holds the latest price for each ticker.

    Bars without a valid close and late-arriving bars for earlier dates never overwrite a quote.
    """
    market = Market(spark, data_dir, settings)

    def update_quotes(txn: Transaction, bars: DataFrame) -> None:
        quotes = (
            with_finite_prices(bars)
            .dropna(subset="price_close")
            .unionByName(txn.read(LATEST_QUOTES))
        )
        result = txn.replace(
            LATEST_QUOTES,
            get_latest_per_key(quotes, ["ticker"], by=["price_date", "fetched_at"]),
        )
        txn.report(tickers=result.count)

    run_stream(market, "latest_quotes", read_feed(market, PRICE_BARS), update_quotes)
    return market.store.read(LATEST_QUOTES)
