"""Per-period and trend reports on each stock's stored financials."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    max_by,
    struct,
    unix_date,
    when,
)

from lowtide.functions.columns import null_as_false
from lowtide.functions.margins import (
    to_billions,
    format_margin,
    net_margin_pct,
    profitability,
    rounded_margin,
)
from lowtide.functions.numbers import percent_change
from lowtide.operators.income import PERIOD_KEY, fiscal_years
from lowtide.operators.series import STOCK_PERIOD_SERIES, with_run_id
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.tables import QUARTERLY

# Inclusive ranges in days, wide enough for 52- and 53-week fiscal years.
ONE_YEAR_DAY_RANGE = (350, 380)
THREE_QUARTERS_DAY_RANGE = (260, 290)


def days_since_period(offset: int = 1) -> Column:
    """Return the days between this row's ``period_end`` and that of the stock's row ``offset`` rows earlier."""
    return datediff(
        "period_end", lag("period_end", offset).over(STOCK_PERIOD_SERIES.forward)
    )


def income_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report revenue, net income, net margin and profitability for every stored period."""
    market = Market(spark, data_dir, settings)
    periods_df = market.stored_income().join(market.master(), "stock_id")
    return periods_df.select(
        "id",
        "ticker",
        "period_type",
        "period_end",
        to_billions("revenue").alias("revenue_billions"),
        to_billions("net_income").alias("net_income_billions"),
        format_margin(rounded_margin()).alias("net_margin"),
        profitability().alias("profitability"),
    )


def revenue_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report year-over-year changes for each stored year and quarter, null where the prior period is missing."""
    min_days, max_days = ONE_YEAR_DAY_RANGE
    prior_year_window = (
        Window.partitionBy("stock_id", "period_type")
        .orderBy(unix_date("period_end"))
        .rangeBetween(-max_days, -min_days)
    )
    prior_period = F.max(struct("period_end", "revenue", "net_income")).over(
        prior_year_window
    )
    growth_pct = when(
        col("prior.revenue") > 0, percent_change("revenue", "prior.revenue")
    )
    income_df = Market(spark, data_dir, settings).stored_income()
    return income_df.withColumn("prior", prior_period).select(
        *PERIOD_KEY,
        col("prior.period_end").alias("prior_period_end"),
        growth_pct.alias("revenue_growth_pct"),
        (col("net_income") - col("prior.net_income")).alias("net_income_change"),
    )


def trailing_twelve_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum each window of four consecutive quarters, for a more current view of profit than the last fiscal year."""
    quarters_df = (
        Market(spark, data_dir, settings)
        .stored_income()
        .where(col("period_type") == QUARTERLY)
    )
    ttm_window = STOCK_PERIOD_SERIES.forward.rowsBetween(-3, 0)

    def ttm_sum(column: str) -> Column:
        complete_sum = when(
            count(column).over(ttm_window) == 4, F.sum(column).over(ttm_window)
        )
        return complete_sum.cast("decimal(22,2)").alias(f"ttm_{column}")

    is_consecutive = (
        days_since_period(3).between(*THREE_QUARTERS_DAY_RANGE).alias("is_unbroken")
    )
    return (
        quarters_df.select(
            "stock_id",
            "period_end",
            ttm_sum("revenue"),
            ttm_sum("net_income"),
            is_consecutive,
        )
        .where("is_unbroken")
        .drop("is_unbroken")
        .withColumn("ttm_margin_pct", net_margin_pct("ttm_net_income", "ttm_revenue"))
    )


def profit_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each stock's profitable fiscal years and longest and current streaks. A missing year ends a streak."""
    years_df = fiscal_years(Market(spark, data_dir, settings).stored_income())
    is_profitable = null_as_false(col("net_income") > 0)
    streaks_df = (
        with_run_id(
            years_df,
            ~is_profitable | (days_since_period() > max(ONE_YEAR_DAY_RANGE)),
            STOCK_PERIOD_SERIES.forward,
        )
        .groupBy("stock_id", "run")
        .agg(
            count("*").alias("years"),
            count_if(is_profitable).alias("streak"),
            F.max("period_end").alias("end"),
        )
    )
    return streaks_df.groupBy("stock_id").agg(
        F.sum("years").alias("fiscal_years"),
        F.sum("streak").alias("profitable_years"),
        F.max("streak").alias("longest_streak"),
        max_by("streak", "run").alias("current_streak"),
        F.max("end").alias("last_period_end"),
    )
