"""Ticker and company reports: the ticker universe, sector history and share classes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lower, substring_index, trim

from lowtide.functions.text import is_blank
from lowtide.operators.components import connected_components, build_edges_by_shared_key
from lowtide.operators.income import fiscal_years
from lowtide.operators.joins import join_aggregate
from lowtide.operators.master import BATCH_SIZES, download_order
from lowtide.operators.timelines import (
    merge_adjacent_intervals,
    build_validity_intervals,
)
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.tables import COMPANY_PROFILES

_SHARE_CLASS_SEPARATOR = " - "
_PROFILE_TIME_BUCKET = timedelta(hours=6)


def ticker_universe(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the master table's tickers in order, with their ids and download batches, as input for the fetchers."""
    stocks = download_order(Market(spark, data_dir, settings).master())
    return stocks.select("ticker", "stock_id", *BATCH_SIZES).orderBy("ticker")


def sector_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each ticker's sector history (SCD Type 2) from the landed profiles. Blank sectors are ignored."""
    profiles = Market(spark, data_dir, settings).landed(COMPANY_PROFILES)
    sectors = (
        profiles.where(~is_blank("ticker_sector"))
        .select("ticker", "fetched_at", "ticker_sector")
        .distinct()
    )
    intervals = build_validity_intervals(sectors, ["ticker"], _PROFILE_TIME_BUCKET)
    merged_intervals = merge_adjacent_intervals(
        intervals, ["ticker", "ticker_sector"], _PROFILE_TIME_BUCKET
    )
    return merged_intervals.select(
        "ticker",
        "valid_from",
        "valid_to",
        "ticker_sector",
        col("parts").alias("profiles"),
    )


def issuer_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group the share classes of one company, so that a screen does not count the issuer twice.

    Stocks are linked if they have the same name before the share class, or identical non-zero revenue and net
    income for a fiscal year. Each group is a connected component, identified by its minimum stock id.
    """
    market = Market(spark, data_dir, settings)
    issuer = lower(trim(substring_index("ticker_name", _SHARE_CLASS_SEPARATOR, 1)))
    issuer_names = (
        market.master()
        .select("stock_id", issuer.alias("issuer"))
        .where(col("issuer") != "")
    )
    nonzero_income = fiscal_years(market.stored_income()).where(
        (col("revenue") != 0) & (col("net_income") != 0)
    )
    financials = nonzero_income.join(market.master(), "stock_id", "left_semi")
    name_edges = build_edges_by_shared_key(issuer_names, "stock_id", ["issuer"])
    financial_edges = build_edges_by_shared_key(
        financials, "stock_id", ["period_end", "revenue", "net_income"]
    )

    components = connected_components(name_edges.union(financial_edges)).toDF(
        "stock_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    stocks = market.master().join(components, "stock_id", "left")
    with_group_id = stocks.withColumn("group_id", coalesce("group_id", "stock_id"))
    with_group_size = join_aggregate(
        with_group_id, group_sizes, ["group_id"], "left"
    ).fillna({"group_size": 1})
    return with_group_size.select("stock_id", "ticker", "group_id", "group_size")
