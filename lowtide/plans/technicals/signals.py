"""Historical analysis of the screen's signals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
)

from lowtide.functions.numbers import percent_change
from lowtide.functions.signals import pullback_category, rsi_level
from lowtide.operators.series import STOCK_DAILY_SERIES
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings


def rsi_band_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute bar-to-bar transition frequencies between RSI bands, including staying in the same band."""
    prices = (
        Market(spark, data_dir, settings)
        .price_series()
        .withColumn("to_level", rsi_level())
    )
    transitions = prices.withColumn(
        "from_level", lag("to_level").over(STOCK_DAILY_SERIES.forward)
    ).dropna(subset="from_level")
    return (
        transitions.groupBy("stock_id", "from_level", "to_level")
        .count()
        .groupBy("from_level", "to_level")
        .agg(F.sum("count").alias("moves"), count("*").alias("stocks"))
        .withColumn(
            "share",
            col("moves") / F.sum("moves").over(Window.partitionBy("from_level")),
        )
    )


def signal_forward_returns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    horizons: Sequence[int] = (5, 20, 60),
) -> DataFrame:
    """Backtest the screen's signals: summarize forward returns of non-penny stocks by RSI band and pullback category.

    ``horizons`` are measured in bars.
    """
    prices = Market(spark, data_dir, settings).price_series()
    forward_closes = {
        f"close_in_{n}": lead("price_close", n).over(STOCK_DAILY_SERIES.forward)
        for n in horizons
    }
    horizon_structs = (
        struct(lit(n).alias("horizon"), col(f"close_in_{n}").alias("later_close"))
        for n in horizons
    )
    forward_returns = (
        prices.withColumns(forward_closes)
        .where(col("price_close") > settings.min_price)
        .withColumns(
            {
                "rsi_level": rsi_level(),
                "pullback_category": pullback_category(settings.pullback_edges),
            }
        )
        .select(
            "rsi_level",
            "pullback_category",
            "price_close",
            inline(array(*horizon_structs)),
        )
        .where(col("later_close") > 0)
        .withColumn("return_pct", percent_change("later_close", "price_close"))
    )
    return forward_returns.groupBy("horizon", "rsi_level", "pullback_category").agg(
        count("*").alias("cases"),
        count_if(col("later_close") > col("price_close")).alias("winners"),
        avg("return_pct").alias("mean_return_pct"),
        F.min("return_pct").alias("worst_return_pct"),
        F.max("return_pct").alias("best_return_pct"),
    )
