"""Daily market breadth statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, when

from lowtide.functions.numbers import approx_quantiles
from lowtide.functions.signals import is_overbought, is_oversold, mean_rsi
from lowtide.operators.series import STOCK_DAILY_SERIES, cumulative_frame
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings


def market_breadth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the stocks that advanced, declined, were at a 52-week high, or were oversold or overbought each day."""
    prices = Market(spark, data_dir, settings).price_series()
    close = col("price_close")
    prev_close = col("earlier_close")
    has_close = close.isNotNull()
    daily_stats = (
        prices.withColumn("earlier_close", lag(close).over(STOCK_DAILY_SERIES.forward))
        .groupBy("price_date")
        .agg(
            count(close).alias("priced"),
            count_if(close > prev_close).alias("advancers"),
            count_if(close < prev_close).alias("decliners"),
            count_if(has_close & (col("price_high") == col("week_52_high"))).alias(
                "at_high"
            ),
            count_if(has_close & is_oversold()).alias("oversold"),
            count_if(has_close & is_overbought()).alias("overbought"),
            mean_rsi(when(has_close, col("rsi"))).alias("mean_rsi"),
        )
    )
    # The aggregate has one row per date, so an unpartitioned window is safe regardless of market size.
    net_advances = F.sum(col("advancers") - col("decliners")).over(
        cumulative_frame(Window.orderBy("price_date"))
    )
    return daily_stats.withColumn("advance_decline_line", net_advances)


def approx_rsi_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate market-wide RSI quantiles per day, to show how unusual an RSI of 30 is."""
    prices_with_rsi = Market(spark, data_dir, settings).prices().dropna(subset="rsi")
    return prices_with_rsi.groupBy("price_date").agg(
        count("*").alias("stocks"), *approx_quantiles("rsi", "rsi", (10, 50, 90))
    )
