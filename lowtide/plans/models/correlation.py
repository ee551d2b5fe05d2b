"""Detection of ticker pairs with highly correlated returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    lag,
    size,
    struct,
)

from lowtide.operators.prices import build_trading_calendar
from lowtide.operators.series import TICKER_DAILY_SERIES
from lowtide.operators.similarity import find_correlated_pairs
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.tables import PRICE_BARS


def correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_correlation: float = 0.9,
    min_returns: int = 60,
) -> DataFrame:
    """Find pairs of tickers whose daily returns are highly correlated.

    Returns are compared over all trading days, with missing values treated as 0. Reported correlations
    are exact, but the search misses about 0.1% of the pairs right at the threshold.
    """
    market = Market(spark, data_dir, settings)
    raw_bars_df = market.landed(PRICE_BARS)
    calendar_df = build_trading_calendar(raw_bars_df)
    (ticker_count,) = raw_bars_df.agg(approx_count_distinct("ticker")).first()
    daily_return = (
        col("price_close") / lag("price_close").over(TICKER_DAILY_SERIES.forward) - 1
    )
    returns_df = (
        market.bars()
        .where(col("price_close") > 0)
        .withColumn("value", daily_return)
        .dropna(subset="value")
        .join(calendar_df, "price_date")
        .groupBy(col("ticker").alias("name"))
        .agg(
            collect_list(struct((col("day_no") - 1).alias("place"), "value")).alias(
                "returns"
            )
        )
        .where(size("returns") >= min_returns)
        .select(
            "name",
            col("returns.place").alias("places"),
            col("returns.value").alias("values"),
        )
    )
    return find_correlated_pairs(
        returns_df, calendar_df.count(), ticker_count, min_correlation
    ).toDF("ticker_a", "ticker_b", "correlation")
