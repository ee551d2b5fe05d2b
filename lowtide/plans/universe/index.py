"""Index membership reports derived from the saved index pages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    when,
)

from lowtide.functions.dates import ceil_to_utc_date
from lowtide.functions.signals import is_oversold, mean_rsi
from lowtide.functions.text import normalize_index_symbol
from lowtide.operators.latest import get_latest_per_key
from lowtide.operators.master import member_spelling
from lowtide.operators.prices import attach_stock_ids
from lowtide.operators.timelines import (
    merge_overlapping_intervals,
    join_intervals,
    merge_adjacent_intervals,
    build_validity_intervals,
)
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sources.html_tables import with_member_table
from lowtide.sources.index_pages import (
    get_current_members,
    extract_member_lists,
    parse_pages,
)
from lowtide.sources.symbols import has_banned_character
from lowtide.tables import INDEX_PAGES

_PAGE_TIME_BUCKET = timedelta(hours=6)


def index_constituents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the members from every saved page, with the number of times each is listed on that page."""
    pages = extract_member_lists(Market(spark, data_dir, settings).landed(INDEX_PAGES))
    listings = pages.withColumn("ticker", explode("tickers"))
    return listings.groupBy("page_id", "ticker", "url", "fetched_at").agg(
        count("*").alias("listings")
    )


def index_page_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the saved pages that yield no members, with the rejection reason."""
    return (
        parse_pages(Market(spark, data_dir, settings).landed(INDEX_PAGES))
        .dropna(subset="reason")
        .drop("tickers")
    )


def index_tables_any_layout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Like ``index_constituents``, but also handle nested tables, spanning cells, entities and malformed HTML.

    Uses the first table with a symbol header, anywhere on the page. ``complete`` is false if the page is
    truncated inside that table, in which case members may be missing. Simple pages are parsed entirely in the JVM.
    """
    pages = with_member_table(Market(spark, data_dir, settings).landed(INDEX_PAGES))
    listings = pages.withColumn("symbol", explode_outer("table.symbols")).dropna(
        subset="symbol"
    )
    grouped = listings.groupBy(
        "page_id", normalize_index_symbol("symbol").alias("ticker"), "url", "fetched_at"
    )
    return grouped.agg(
        count("*").alias("listings"), bool_and("table.complete").alias("complete")
    )


def index_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the stocks in the master table that are members according to the latest pages, ignoring the stored flag."""
    market = Market(spark, data_dir, settings)
    members = get_current_members(market.landed(INDEX_PAGES)).select(
        col("ticker").alias("member")
    )
    member_stocks = market.master().join(
        members, member_spelling() == col("member"), "left_semi"
    )
    return member_stocks.select("stock_id", "ticker", "ticker_name", "ticker_sector")


def unmatched_index_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the current index members that cannot be flagged because they are missing from the master table."""
    market = Market(spark, data_dir, settings)
    master_tickers = market.master().select(member_spelling().alias("ticker"))
    is_banned = has_banned_character("ticker", settings.banned_characters)
    reason = when(is_banned, "banned_character").otherwise("not_in_master")
    return (
        get_current_members(market.landed(INDEX_PAGES))
        .join(master_tickers, "ticker", "left_anti")
        .withColumn("reason", reason)
    )


def index_membership_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build membership validity intervals per URL from the saved pages. Rejected pages do not close an interval."""
    pages = extract_member_lists(Market(spark, data_dir, settings).landed(INDEX_PAGES))
    page_versions = build_validity_intervals(
        get_latest_per_key(pages, ["url", "fetched_at"], by=["page_id"]),
        ["url"],
        _PAGE_TIME_BUCKET,
    )
    listings = page_versions.select(
        "url",
        explode(array_distinct("tickers")).alias("ticker"),
        "valid_from",
        "valid_to",
    )
    return merge_adjacent_intervals(
        listings, ["url", "ticker"], _PAGE_TIME_BUCKET
    ).withColumnRenamed("parts", "pages")


def index_member_breadth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the index's daily oversold count and mean RSI, using point-in-time membership.

    A stock is included on a given day if it was a member at the start of that day in UTC.
    """
    market = Market(spark, data_dir, settings)
    date_bounds = {name: ceil_to_utc_date(name) for name in ("valid_from", "valid_to")}
    intervals = merge_overlapping_intervals(
        index_membership_history(spark, data_dir, settings).withColumns(date_bounds),
        "ticker",
    )
    prices_with_close = market.prices().dropna(subset="price_close")
    member_prices = join_intervals(
        prices_with_close,
        attach_stock_ids(intervals, market.master()),
        "stock_id",
        "price_date",
        "inner",
    )
    return member_prices.groupBy("price_date").agg(
        count("*").alias("members"),
        count_if(is_oversold()).alias("oversold"),
        mean_rsi().alias("mean_rsi"),
    )
