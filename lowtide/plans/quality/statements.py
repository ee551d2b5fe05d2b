"""Restatement and reconciliation checks for financial statements."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    unix_date,
    when,
)

from lowtide.functions.columns import any_of, is_distinct_from
from lowtide.operators.timelines import with_previous_fetch
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sources.statements import income_periods
from lowtide.tables import AMOUNT_COLUMNS, ANNUAL, QUARTERLY

# Lookback from a fiscal year end that includes the end of its first quarter but excludes the prior quarter.
_QUARTER_LOOKBACK_DAYS = 349


def statement_restatements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods whose revenue or net income changed between consecutive downloads that include them."""
    payloads_df = Market(spark, data_dir, settings).downloads()
    periods_df = payloads_df.select("ticker", "fetched_at", inline(income_periods()))
    key_cols = ("ticker", "period_type", "period_end")
    is_restated = isnotnull("previous") & any_of(
        is_distinct_from(name, f"previous.{name}") for name in AMOUNT_COLUMNS
    )
    restated_df = with_previous_fetch(
        periods_df, key_cols, AMOUNT_COLUMNS, slot=timedelta(hours=6)
    ).where(is_restated)
    return restated_df.select(
        *key_cols,
        "fetched_at",
        col("previous.fetched_at").alias("previous_fetched_at"),
        col("previous.revenue").alias("old_revenue"),
        "revenue",
        col("previous.net_income").alias("old_net_income"),
        "net_income",
    )


def annual_quarterly_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each stored fiscal year with the sum of its four quarters, where all five periods are complete."""
    income_df = Market(spark, data_dir, settings).stored_income()
    year_window = (
        Window.partitionBy("stock_id")
        .orderBy(unix_date("period_end"))
        .rangeBetween(-_QUARTER_LOOKBACK_DAYS, 0)
    )
    is_quarter = col("period_type") == QUARTERLY
    has_amounts = isnotnull("revenue") & isnotnull("net_income")
    quarter_count = count_if(is_quarter).over(year_window)
    is_complete = (
        has_amounts
        & (quarter_count == 4)
        & (count_if(is_quarter & has_amounts).over(year_window) == 4)
    )
    diff_cols = {
        f"{name}_gap": when(
            is_complete,
            col(name) - F.sum(when(is_quarter, col(name))).over(year_window),
        )
        for name in AMOUNT_COLUMNS
    }
    status = (
        when(isnull("revenue_gap"), "incomplete")
        .when(any_of(col(name) != 0 for name in diff_cols), "mismatch")
        .otherwise("match")
    )
    annual_df = income_df.withColumns({"quarters": quarter_count, **diff_cols}).where(
        col("period_type") == ANNUAL
    )
    return annual_df.select(
        "stock_id",
        "period_end",
        "quarters",
        *(col(name).cast("decimal(22,2)") for name in diff_cols),
        status.alias("status"),
    )
