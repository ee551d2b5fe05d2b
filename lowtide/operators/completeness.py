"""Completeness checks that find stocks with missing or incomplete prices or financials."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from lowtide.functions.columns import any_of
from lowtide.operators.indicators import BARS_PER_YEAR
from lowtide.settings import Settings
from lowtide.tables import AMOUNT_COLUMNS, PERIOD_TYPES


def compute_price_coverage(prices: DataFrame, as_of_date: date) -> DataFrame:
    """Count ``price_rows`` and ``closes`` per stock, and flag ``bad_prices`` if its ``as_of_date`` row has no 52-week high."""
    return _aggregate_coverage(
        prices, bool_or((col("price_date") == as_of_date) & isnull("week_52_high"))
    )


def compute_bar_coverage(bars: DataFrame, as_of_date: date) -> DataFrame:
    """Compute the result of ``compute_price_coverage`` directly from bars, without computing indicators."""
    eligible_date = when(col("price_date") <= as_of_date, col("price_date"))
    last_high_date = F.max(when(isnotnull("price_high"), eligible_date))
    trailing_null_dates = F.filter(
        collect_list(when(isnull("price_high"), eligible_date)),
        lambda d: d > last_high_date,
    )
    has_no_high = last_high_date.isNull() | (size(trailing_null_dates) >= BARS_PER_YEAR)
    return _aggregate_coverage(
        bars, bool_or(col("price_date") == as_of_date) & has_no_high
    )


def _aggregate_coverage(df: DataFrame, has_bad_prices: Column) -> DataFrame:
    counts = count("*").alias("price_rows"), count("price_close").alias("closes")
    return df.groupBy("stock_id").agg(*counts, has_bad_prices.alias("bad_prices"))


def find_incomplete_financials(income: DataFrame, period_end: date) -> DataFrame:
    """Return the annual and quarterly rows ending on ``period_end`` whose revenue or net income is null or 0."""
    has_missing_amount = any_of(
        isnull(name) | (col(name) == 0) for name in AMOUNT_COLUMNS
    )
    is_target_period = (col("period_end") == period_end) & col("period_type").isin(
        *PERIOD_TYPES
    )
    return income.where(is_target_period & has_missing_amount)


def find_incomplete_stocks(
    coverage: DataFrame, income: DataFrame, settings: Settings
) -> DataFrame:
    """Return the stocks with ``bad_prices``, ``bad_income`` or both. A missing row on a checked date is not flagged."""
    price_issues = coverage.where("bad_prices").select(
        "stock_id", lit(True).alias("priced")
    )
    income_issues = find_incomplete_financials(income, settings.period_end).select(
        "stock_id", lit(False)
    )
    return (
        price_issues.union(income_issues)
        .groupBy("stock_id")
        .agg(
            bool_or("priced").alias("bad_prices"),
            bool_or(~col("priced")).alias("bad_income"),
        )
    )


def find_failed_loads(
    master: DataFrame, coverage: DataFrame, statements: DataFrame
) -> DataFrame:
    """Return the master tickers for which the ``prices`` or ``income`` job loaded no usable data, with the reason."""
    downloads = statements.select(
        "stock_id", "fetched_at", array_size("periods").alias("periods")
    )
    failure_reasons = {
        "prices": when(isnull("closes"), "not_fetched").when(
            col("closes") == 0, "no_prices"
        ),
        "income": when(isnull("fetched_at"), "not_fetched")
        .when(isnull("periods"), "unreadable")
        .when(col("periods") == 0, "no_periods"),
    }
    job_results = (
        struct(lit(job).alias("job"), reason.alias("reason"))
        for job, reason in failure_reasons.items()
    )
    return (
        master.join(coverage, "stock_id", "left")
        .join(downloads, "stock_id", "left")
        .select("ticker", inline(array(*job_results)))
        .dropna(subset="reason")
    )
