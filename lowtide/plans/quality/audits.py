"""Audit reports on download completeness and load results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    col,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from lowtide.functions.columns import null_as_false
from lowtide.functions.numbers import finite_or_null, percent
from lowtide.operators.completeness import compute_bar_coverage, find_failed_loads
from lowtide.operators.joins import join_aggregate
from lowtide.operators.master import download_order
from lowtide.operators.ranking import with_running_totals
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sources.panels import extract_header_tickers, is_successful_download
from lowtide.tables import PRICE_BARS, PRICE_PANELS, Table

FAILED_TICKERS = Table("failed_tickers")

# HyperLogLog sketches with 2**15 registers have a relative error of about 0.6%.
_SKETCH_BITS = 15


def failed_tickers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish ``failed_tickers``: the stocks to retry because a load produced no usable data."""
    market = Market(spark, data_dir, settings)
    coverage_df = compute_bar_coverage(market.stock_bars(), settings.price_date)
    with market.change() as txn:
        write_result = txn.replace(
            FAILED_TICKERS,
            find_failed_loads(market.master(), coverage_df, market.statements()),
        )
        txn.report(failures=write_result.count)
    return write_result.rows


def price_load_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count raw price rows per ticker by outcome: loaded, before the start date, superseded or unknown ticker."""
    market = Market(spark, data_dir, settings)
    is_in_range = col("price_date") >= settings.start_date
    daily_counts_df = market.landed(PRICE_BARS).groupBy("ticker", "price_date").count()
    ticker_stats_df = daily_counts_df.groupBy("ticker").agg(
        F.sum("count").alias("rows_landed"),
        F.sum(when(~is_in_range, col("count"))).alias("rows_early"),
        F.sum(when(is_in_range, col("count") - 1)).alias("rows_superseded"),
        count_if(is_in_range).alias("rows_loaded"),
        F.min(when(is_in_range, col("price_date"))).alias("first_date"),
        F.max(when(is_in_range, col("price_date"))).alias("last_date"),
    )
    is_known = isnotnull("stock_id")
    known_ticker_cols = (
        "rows_early",
        "rows_superseded",
        "rows_loaded",
        "first_date",
        "last_date",
    )
    return (
        ticker_stats_df.join(market.master(), "ticker", "full")
        .select(
            "ticker",
            "stock_id",
            "rows_landed",
            when(~is_known, col("rows_landed")).alias("rows_unknown"),
            *(when(is_known, col(name)).alias(name) for name in known_ticker_cols),
        )
        .fillna(
            0,
            [
                "rows_landed",
                "rows_unknown",
                "rows_early",
                "rows_superseded",
                "rows_loaded",
            ],
        )
    )


def income_load_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the income load's row counts, failures and progress per batch of tickers, in ticker order."""
    market = Market(spark, data_dir, settings)
    stocks_df = download_order(market.master())
    downloads_df = market.statements().select(
        "stock_id", "fetched_at", array_size("periods").alias("periods")
    )
    batches_df = (
        stocks_df.join(downloads_df, "stock_id", "left")
        .groupBy(col("income_batch").alias("batch_no"))
        .agg(
            F.min("ticker").alias("first_ticker"),
            F.max("position").alias("completed"),
            F.max("group_size").alias("tickers"),
            zeroifnull(F.sum("periods")).alias("rows_loaded"),
            count_if(isnotnull("fetched_at") & isnull("periods")).alias("failures"),
        )
    )
    running_total_cols = {"total_rows": "rows_loaded", "total_failures": "failures"}
    return with_running_totals(batches_df, "batch_no", running_total_cols).select(
        "batch_no",
        "first_ticker",
        "completed",
        (col("tickers") - col("completed")).alias("tickers_left"),
        percent("completed", "tickers").alias("pct_complete"),
        *running_total_cols.values(),
        *running_total_cols,
    )


def panel_losses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find requested tickers missing from a batch download, and flag those recovered by a later download."""
    panels_df = Market(spark, data_dir, settings).landed(PRICE_PANELS)
    missing_df = panels_df.select(
        "panel_id",
        "fetched_at",
        when(is_successful_download(), "ticker_absent")
        .otherwise("batch_failed")
        .alias("reason"),
        explode(
            array_except(array_compact("requested"), extract_header_tickers())
        ).alias("ticker"),
    ).distinct()
    last_delivery_df = (
        panels_df.select(
            "fetched_at", explode(extract_header_tickers()).alias("ticker")
        )
        .groupBy("ticker")
        .agg(F.max("fetched_at").alias("last_delivered_at"))
    )
    is_recovered = null_as_false(col("last_delivered_at") > col("fetched_at")).alias(
        "recovered"
    )
    return join_aggregate(missing_df, last_delivery_df, ["ticker"], "left").select(
        "panel_id", "ticker", "reason", is_recovered
    )


def approx_feed_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the distinct ticker and bar counts in the price feed per month, per year and overall.

    The bars are scanned once and never shuffled: HyperLogLog sketches are built per month, then
    merged for the yearly and overall estimates.
    """
    priced_df = (
        Market(spark, data_dir, settings)
        .landed(PRICE_BARS)
        .where(finite_or_null("price_close").isNotNull())
    )
    key_hashes = {
        "tickers": xxhash64("ticker"),
        "bars": xxhash64("ticker", "price_date"),
    }
    monthly_sketches_df = priced_df.groupBy(
        trunc("price_date", "month").alias("month")
    ).agg(
        count("*").alias("rows_landed"),
        *(
            hll_sketch_agg(key_hash, _SKETCH_BITS).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )
    rollup_keys = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches_df.withColumn("span", explode(rollup_keys))
        .groupBy("span")
        .agg(
            F.sum("rows_landed").alias("rows_landed"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )
