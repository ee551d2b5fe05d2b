"""Historical screen results, using each stock's latest completed fiscal year as of each trading day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag, when

from lowtide.functions.margins import rounded_margin
from lowtide.operators.income import with_fiscal_year
from lowtide.operators.ranking import with_row_number
from lowtide.operators.screen import SCREEN_ORDER, is_candidate, passes_screen
from lowtide.operators.series import STOCK_DAILY_SERIES
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings


def screen_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the screen for every trading day, ranking each day's stocks with the most oversold first."""
    market = Market(spark, data_dir, settings)
    passing_df = with_fiscal_year(
        market.prices(), market.income_history(), "inner"
    ).where(passes_screen(settings))
    results_df = passing_df.join(market.master(), "stock_id").select(
        "price_date",
        "stock_id",
        "ticker",
        "price_close",
        "rsi",
        "period_end",
        rounded_margin().alias("net_margin_pct"),
    )
    ranked_df = with_row_number(results_df, SCREEN_ORDER, within=["price_date"])
    return ranked_df.select(*results_df.columns, col("position").alias("screen_rank"))


def candidate_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the dates on which a stock entered or left the candidate set (oversold, profitable and in a pullback)."""
    market = Market(spark, data_dir, settings)
    changes_df = (
        with_fiscal_year(market.price_series(), market.income_history())
        .withColumn("is_candidate", is_candidate(settings))
        .withColumn(
            "was_candidate",
            lag("is_candidate", default=False).over(STOCK_DAILY_SERIES.forward),
        )
        .where(col("is_candidate") != col("was_candidate"))
        .withColumn("change", when(col("is_candidate"), "entered").otherwise("left"))
    )
    enriched_df = changes_df.join(market.master(), "stock_id")
    return enriched_df.select(
        "stock_id", "price_date", "ticker", "change", "price_close", "rsi"
    )
