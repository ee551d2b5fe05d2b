"""Episode detection in price series: oversold periods, drawdowns and RSI round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    last,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from lowtide.functions.columns import null_as_false
from lowtide.functions.numbers import percent_change
from lowtide.functions.signals import is_overbought, is_oversold
from lowtide.operators.series import (
    STOCK_DAILY_SERIES,
    TICKER_DAILY_SERIES,
    preceding_frame,
    is_last,
    cumulative_frame,
    with_run_id,
)
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings


def oversold_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each run of consecutive oversold bars per stock, with its length and its lowest RSI and close."""
    prices = (
        Market(spark, data_dir, settings)
        .price_series()
        .withColumn("is_last", is_last(STOCK_DAILY_SERIES))
    )
    oversold = with_run_id(
        prices, ~null_as_false(is_oversold()), STOCK_DAILY_SERIES.forward
    ).where(is_oversold())
    episodes = oversold.groupBy("stock_id", "run").agg(
        F.min("price_date").alias("start_date"),
        F.max("price_date").alias("end_date"),
        count("*").alias("bars"),
        F.min("rsi").alias("lowest_rsi"),
        min_by("price_date", struct("rsi", "price_date")).alias("lowest_rsi_date"),
        F.min("price_close").alias("lowest_close"),
        bool_or("is_last").alias("ongoing"),
    )
    return episodes.drop("run")


def drawdown_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find every drawdown from a ticker's running maximum close, with its depth and recovery date."""
    bars = Market(spark, data_dir, settings).bars().where(col("price_close") > 0)
    close_with_date = struct("price_close", "price_date")
    below_peak = bars.withColumns(
        {
            "peak": F.max(close_with_date).over(
                cumulative_frame(TICKER_DAILY_SERIES.forward)
            ),
            "next_date": lead("price_date").over(TICKER_DAILY_SERIES.forward),
        }
    ).where(col("price_close") < col("peak.price_close"))
    peak_close = F.max("peak.price_close")
    trough_close = F.min("price_close")
    return below_peak.groupBy("ticker", col("peak.price_date").alias("peak_date")).agg(
        peak_close.alias("peak_close"),
        F.min(close_with_date)["price_date"].alias("trough_date"),
        trough_close.alias("trough_close"),
        (-percent_change(trough_close, peak_close)).alias("depth_pct"),
        count("*").alias("bars"),
        max_by("next_date", "price_date").alias("recovery_date"),
    )


def rsi_round_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair each oversold entry with the next overbought exit and compute the return between them."""
    prices = (
        Market(spark, data_dir, settings).price_series().where(col("price_close") > 0)
    )
    # A round trip is open whenever the most recent signal was oversold, so no iteration is needed.
    signal = when(is_oversold(), True).when(is_overbought(), False)
    flagged = prices.withColumn(
        "was_open",
        null_as_false(
            last(signal, ignorenulls=True).over(
                preceding_frame(STOCK_DAILY_SERIES.forward)
            )
        ),
    )
    was_open = col("was_open")
    round_trip_bars = with_run_id(
        flagged.where(was_open | is_oversold()), ~was_open, STOCK_DAILY_SERIES.forward
    )

    entry_close = min_by("price_close", "price_date")
    exit_close = F.max(when(is_overbought(), col("price_close")))
    round_trips = round_trip_bars.groupBy("stock_id", "run").agg(
        F.min("price_date").alias("entry_date"),
        entry_close.alias("entry_close"),
        F.max(when(is_overbought(), col("price_date"))).alias("exit_date"),
        exit_close.alias("exit_close"),
        percent_change(exit_close, entry_close).alias("return_pct"),
        F.min("price_close").alias("lowest_close"),
    )
    return round_trips.drop("run")
