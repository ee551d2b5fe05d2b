"""Jobs that maintain the stock master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lowtide.functions.text import is_blank
from lowtide.operators.constraints import ConstraintError, validate_keys
from lowtide.operators.master import (
    listed_stocks,
    merge_master,
    rejected_listings,
    with_default_sector,
    with_index_flags,
    with_merge_action,
    with_stock_ids,
)
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sources.index_pages import get_current_members
from lowtide.tables import (
    COMPANY_PROFILES,
    INDEX_PAGES,
    RETIRED_STOCKS,
    STOCK_DATA,
    STOCK_INCOME_DATA,
    STOCKS_MASTER,
    Table,
)

SYMBOL_REJECTS = Table("symbol_rejects")


def read_landed_stocks(market: Market) -> DataFrame:
    """Read the stocks in the landed symbol files, joined to their company profiles."""
    return listed_stocks(market.listings(), market.landed(COMPANY_PROFILES))


def master_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the initial master from the symbol files and profiles, assigning ids in ticker order.

    Rejected lines are written to ``symbol_rejects``. Raises ``ConstraintError`` if other tables
    already reference the ids; in that case use ``master_merge``, which preserves them.
    """
    market = Market(spark, data_dir, settings)
    with market.change() as txn:
        if txn.has_rows(STOCK_DATA) or txn.has_rows(STOCK_INCOME_DATA):
            raise ConstraintError(
                "New ids would attach the stored prices and income to the wrong stocks"
            )
        txn.drop(RETIRED_STOCKS)
        master = txn.replace(STOCKS_MASTER, with_stock_ids(read_landed_stocks(market)))
        rejects = txn.replace(SYMBOL_REJECTS, rejected_listings(market.listings()))
        validate_keys(master.rows, STOCKS_MASTER)
        txn.report(stocks=master.count, rejected_lines=rejects.count)
    return master.rows


def master_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Insert new listings into the master and update names, preserving existing ids.

    Returns every stock with its ``action``: ``inserted``, ``renamed``, ``unchanged``, or ``unlisted``
    if it is no longer in the symbol files. Ids of purged stocks are not reused.
    """
    market = Market(spark, data_dir, settings)
    with market.change() as txn:
        old_master = market.master()
        landed_stocks = read_landed_stocks(market)
        master = txn.replace(
            STOCKS_MASTER,
            merge_master(old_master, landed_stocks, txn.read(RETIRED_STOCKS)),
        )
        validate_keys(master.rows, STOCKS_MASTER)
        txn.report(stocks=master.count)
    return with_merge_action(master.rows, old_master, landed_stocks)


def default_sector(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill blank sectors with the default so that those stocks are not dropped from reports.

    Returns the stored master, with ``defaulted`` true for the updated stocks.
    """
    market = Market(spark, data_dir, settings)
    with market.change() as txn:
        old_master = market.master()
        master = txn.replace(STOCKS_MASTER, with_default_sector(old_master))
        txn.report(stocks=master.count)
    return master.rows.join(
        old_master.select("stock_id", is_blank("ticker_sector").alias("defaulted")),
        "stock_id",
    )


def index_flag_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh every stock's index membership flag from the latest parseable page for each URL.

    Fails without committing if no page lists any members. Returns each stock's old and new flag.
    """
    market = Market(spark, data_dir, settings)
    with market.change() as txn:
        old_master = market.master()
        flagged = with_index_flags(
            old_master, get_current_members(market.landed(INDEX_PAGES))
        )
        master = txn.replace(STOCKS_MASTER, flagged)
        txn.report(
            stocks=master.count, stocks_flagged=master.rows.where("sp500_flag").count()
        )
    old_flags = old_master.select("stock_id", col("sp500_flag").alias("was_flagged"))
    return master.rows.join(old_flags, "stock_id").select(
        "stock_id", "ticker", "was_flagged", "sp500_flag"
    )
