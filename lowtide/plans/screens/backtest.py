"""Backtest of the stock screen against a market benchmark."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    product,
    struct,
    trunc,
    when,
)

from lowtide.functions.columns import null_as_false
from lowtide.operators.income import with_fiscal_year
from lowtide.operators.screen import is_candidate
from lowtide.operators.series import STOCK_DAILY_SERIES, cumulative_frame
from lowtide.operators.splits import adjust_for_splits, with_split_factors
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.workspace import materialize


def candidate_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest a portfolio of oversold candidates against a benchmark of all non-penny stocks.

    Portfolios are rebalanced to equal weights on each month's last trading day. Growth uses split-adjusted
    closes, and a holding that stops trading exits at its last price. A month without holdings has zero
    return, and transaction costs are ignored. Returns each portfolio's ``growth`` per period, its
    cumulative ``equity`` starting from 1, and its running peak equity.
    """
    market = Market(spark, data_dir, settings)
    periods_df = materialize(_build_holding_periods(market.stock_bars()), "periods")
    portfolio_filters = {
        "candidates": is_candidate(settings),
        "market": col("price_close") > settings.min_price,
    }

    rebalance_prices_df = market.prices().join(
        periods_df, col("price_date") == col("start_date")
    )
    membership_df = with_fiscal_year(
        rebalance_prices_df, market.income_history()
    ).withColumns(portfolio_filters)
    is_consecutive = lag("end_date").over(STOCK_DAILY_SERIES.forward) == col(
        "start_date"
    )
    position_structs = (
        struct(
            lit(name).alias("portfolio"),
            col(name).alias("is_held"),
            null_as_false(
                is_consecutive & lag(name).over(STOCK_DAILY_SERIES.forward)
            ).alias("was_held"),
        )
        for name in portfolio_filters
    )
    period_results_df = (
        membership_df.withColumn("positions", array(*position_structs))
        .join(_compute_monthly_price_ratios(market), ["stock_id", "price_date"])
        .withColumn(
            "growth",
            when(col("next_date") <= col("end_date"), col("next_ratio")).otherwise(1.0),
        )
        .select("start_date", "growth", inline("positions"))
        .where("is_held")
        .groupBy("portfolio", "start_date")
        .agg(
            count("*").alias("holdings"),
            count_if(~col("was_held")).alias("bought"),
            avg("growth").alias("growth"),
        )
    )
    # Each window partition is small, with only one row per month.
    cumulative_window = cumulative_frame(
        Window.partitionBy("portfolio").orderBy("start_date")
    )
    return (
        periods_df.withColumn("portfolio", explode(lit(list(portfolio_filters))))
        .join(period_results_df, ["portfolio", "start_date"], "left")
        .fillna({"holdings": 0, "bought": 0, "growth": 1.0})
        .withColumn("equity", product("growth").over(cumulative_window))
        .withColumn(
            "peak_equity", greatest(F.max("equity").over(cumulative_window), lit(1.0))
        )
    )


def _build_holding_periods(bars_df: DataFrame) -> DataFrame:
    """Build holding periods between the last trading days of consecutive months."""
    month_ends_df = bars_df.groupBy(trunc("price_date", "month")).agg(
        F.max("price_date").alias("start_date")
    )
    end_date = lead("start_date").over(Window.orderBy("start_date"))
    return month_ends_df.select("start_date", end_date.alias("end_date")).dropna()


def _compute_monthly_price_ratios(market: Market) -> DataFrame:
    """For each stock's last positive adjusted close of a month, return the next such close's date and price ratio."""
    closes_df = adjust_for_splits(
        with_split_factors(market.stock_bars(), market.splits())
    ).where(col("price_close") > 0)
    monthly_closes_df = closes_df.groupBy("stock_id", trunc("price_date", "month")).agg(
        F.max("price_date").alias("price_date"),
        max_by("price_close", "price_date").alias("close"),
    )
    return monthly_closes_df.select(
        "stock_id",
        "price_date",
        lead("price_date").over(STOCK_DAILY_SERIES.forward).alias("next_date"),
        (lead("close").over(STOCK_DAILY_SERIES.forward) / col("close")).alias(
            "next_ratio"
        ),
    )
