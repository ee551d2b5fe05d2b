"""Checks for price feed errors that distort or freeze the indicators, across all raw tickers and dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnan,
    isnotnull,
    lag,
    last,
    lead,
    least,
    max_by,
    min_by,
    when,
)

from lowtide.functions.columns import any_of, is_distinct_from
from lowtide.functions.numbers import finite_or_null
from lowtide.operators.prices import (
    BAR_KEY,
    deduplicate_bars_by_ticker,
    build_trading_calendar,
    with_finite_prices,
)
from lowtide.operators.series import (
    TICKER_DAILY_SERIES,
    preceding_frame,
    is_last,
    with_run_id,
)
from lowtide.operators.splits import with_split_factors, with_step_status
from lowtide.operators.timelines import with_previous_fetch
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.tables import PRICE_BARS, PRICE_COLUMNS, PRICE_LIMIT


def price_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ranges of trading days with a missing close, after each ticker's first close."""
    market = Market(spark, data_dir, settings)
    calendar_df = build_trading_calendar(market.landed(PRICE_BARS))
    priced_df = market.bars().dropna(subset="price_close").select(*BAR_KEY)
    next_day_no = lead("day_no").over(TICKER_DAILY_SERIES.forward)
    gaps_df = priced_df.join(calendar_df, "price_date").select(
        "ticker",
        col("day_after").alias("start_date"),
        coalesce(
            lead("day_before").over(TICKER_DAILY_SERIES.forward), "last_day"
        ).alias("end_date"),
        (coalesce(next_day_no - 1, "days") - col("day_no")).alias("missing_days"),
        next_day_no.isNull().alias("ongoing"),
    )
    return gaps_df.where(col("missing_days") > 0)


def stale_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, min_bars: int = 5
) -> DataFrame:
    """Find runs of at least ``min_bars`` identical closes, during which a ticker's RSI stays constant."""
    priced_df = Market(spark, data_dir, settings).bars().dropna(subset="price_close")
    close_changed = is_distinct_from(
        "price_close", lag("price_close").over(TICKER_DAILY_SERIES.forward)
    )
    runs_df = with_run_id(
        priced_df.withColumn("is_last", is_last(TICKER_DAILY_SERIES)),
        close_changed,
        TICKER_DAILY_SERIES.forward,
    )
    run_stats_df = runs_df.groupBy("ticker", "run").agg(
        F.min("price_date").alias("start_date"),
        F.max("price_date").alias("end_date"),
        count("*").alias("bars"),
        F.min("price_close").alias("price_close"),
        bool_or("is_last").alias("ongoing"),
    )
    return run_stats_df.where(col("bars") >= min_bars).drop("run")


def bar_anomalies(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    jump_ratio: float = 1.5,
) -> DataFrame:
    """Flag invalid bars, and closes that differ from the last valid close by more than a factor of ``jump_ratio``."""
    market = Market(spark, data_dir, settings)
    bars_df = deduplicate_bars_by_ticker(market.fetches(), market.fetch_census)
    nan_free_df = bars_df.withColumns(
        {name: when(~isnan(name), col(name)) for name in PRICE_COLUMNS}
    )
    close, high, low = (col(name) for name in PRICE_COLUMNS)
    valid_close = when(close > 0, finite_or_null(close))
    prev_close = col("earlier")
    anomaly_checks = {
        "too_large": greatest(*PRICE_COLUMNS) >= PRICE_LIMIT,
        "not_positive": least(*PRICE_COLUMNS) <= 0,
        "high_below_low": high < low,
        "close_outside_range": (close > high) | (close < low),
        "jump": (valid_close > jump_ratio * prev_close)
        | (prev_close > jump_ratio * valid_close),
    }
    anomalies = array_compact(
        array(*(when(condition, label) for label, condition in anomaly_checks.items()))
    )
    return (
        nan_free_df.withColumn(
            "earlier",
            last(valid_close, ignorenulls=True).over(
                preceding_frame(TICKER_DAILY_SERIES.forward)
            ),
        )
        .where(any_of(anomaly_checks.values()))
        .select(*BAR_KEY, explode(anomalies).alias("fault"))
    )


def split_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile announced splits with the stored closes, and flag jumps that may be splits the feed missed.

    A bar with a split is ``confirmed`` or ``not_shown``; a jump without one is ``suspected``, ``transient``
    or, at either end of a series, ``undecided``.
    """
    market = Market(spark, data_dir, settings)
    closes_df = market.prices().select("stock_id", "price_date", "price_close")
    flagged_df = with_step_status(
        with_split_factors(closes_df, market.splits())
    ).dropna(subset="step_status")
    renamed_cols = col("split_ratio").alias("announced_ratio"), col(
        "step_status"
    ).alias("status")
    return flagged_df.select("stock_id", "price_date", "step", *renamed_cols)


def bar_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the number and size of revisions for each bar that was fetched more than once."""
    market = Market(spark, data_dir, settings)
    non_skewed_df, skewed_df = market.fetch_census.split(
        with_finite_prices(market.fetches())
    )
    bar_window = Window.partitionBy(*BAR_KEY)
    # Most bars of non-skewed tickers are fetched only once, so they are filtered out after this single shuffle.
    refetched_df = (
        non_skewed_df.repartition(market.fetch_census.tasks, "ticker")
        .withColumn(
            "is_refetched",
            F.min("fetched_at").over(bar_window) < F.max("fetched_at").over(bar_window),
        )
        .where("is_refetched")
        .drop("is_refetched")
    )
    fetches_df = refetched_df.distinct().unionByName(skewed_df.distinct())
    is_revised = isnotnull("previous") & any_of(
        is_distinct_from(name, f"previous.{name}") for name in PRICE_COLUMNS
    )
    return (
        with_previous_fetch(fetches_df, BAR_KEY, PRICE_COLUMNS)
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("fetches"),
            count_if(is_revised).alias("revisions"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            min_by("price_close", "fetched_at").alias("first_close"),
            max_by("price_close", "fetched_at").alias("last_close"),
            F.max(F.abs(col("price_close") - col("previous.price_close"))).alias(
                "largest_step"
            ),
        )
        .where(col("first_fetched_at") < col("last_fetched_at"))
    )
