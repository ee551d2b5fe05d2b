"""End-to-end daily refresh job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, zeroifnull

from lowtide.operators.completeness import compute_bar_coverage, find_failed_loads
from lowtide.operators.constraints import validate_keys
from lowtide.operators.income import income_rows
from lowtide.operators.master import (
    merge_master,
    unpurged_master,
    with_default_sector,
    with_index_flags,
)
from lowtide.operators.prices import build_price_table
from lowtide.operators.screen import screen
from lowtide.plans.loads.master import read_landed_stocks
from lowtide.plans.loads.purge import purge_master_and_income
from lowtide.plans.market import Market
from lowtide.plans.quality.audits import FAILED_TICKERS
from lowtide.settings import DEFAULTS, Settings
from lowtide.sources.index_pages import get_current_members
from lowtide.tables import (
    INDEX_PAGES,
    RETIRED_STOCKS,
    STOCK_DATA,
    STOCK_INCOME_DATA,
    STOCKS_MASTER,
    Table,
)
from lowtide.workspace import create_literal_df, materialize_with_metrics

log = logging.getLogger(__name__)

SCREEN = Table("screen")
LOAD_COUNTS = Table("load_counts")


def daily_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the master, reload prices and income, purge incomplete stocks and run the screen.

    Starts from the committed master or, on the first run, from the one in the data directory. Previously
    purged stocks are re-evaluated under their original ids, so the job is idempotent and a stock is
    restored once its data is fixed. The master, price and income tables, ``screen``, ``failed_tickers``,
    ``purged_stocks``, ``retired_stocks`` and ``load_counts`` are committed atomically at the end.
    A failed or interrupted run leaves the existing tables unchanged and is safe to retry.
    Returns the screen results, with each stock's index flag.
    """
    market = Market(spark, data_dir, settings)
    with market.change() as txn:
        retired = txn.read(RETIRED_STOCKS)
        restored_master = unpurged_master(market.master(), retired)
        merged = with_default_sector(
            merge_master(restored_master, read_landed_stocks(market), retired)
        )
        index_members = get_current_members(market.landed(INDEX_PAGES))
        master = txn.replace(STOCKS_MASTER, with_index_flags(merged, index_members))

        coverage, price_counts = materialize_with_metrics(
            compute_bar_coverage(market.stock_bars(), settings.price_date),
            "coverage",
            price_rows_loaded=zeroifnull(F.sum("price_rows")),
        )
        statements, income_counts = materialize_with_metrics(
            market.statements(),
            "statements",
            income_rows_loaded=zeroifnull(F.sum(array_size("periods"))),
        )
        failed = txn.replace(
            FAILED_TICKERS, find_failed_loads(master.rows, coverage, statements)
        )
        txn.report(
            stocks=master.count, **price_counts, **income_counts, failures=failed.count
        )

        # Purge the master first so the large price table is computed and written once, for retained stocks only.
        purge_master_and_income(
            txn, master.rows, coverage, income_rows(statements), settings
        )
        txn.report(
            price_rows_kept=txn.replace(
                STOCK_DATA, build_price_table(market.stock_bars())
            ).count
        )
        validate_keys(market.master(), STOCKS_MASTER)
        validate_keys(market.prices(), STOCK_DATA, market.master())
        validate_keys(market.stored_income(), STOCK_INCOME_DATA, market.master())

        passed = txn.replace(
            SCREEN,
            screen(
                market.master(), market.day_prices(), market.stored_income(), settings
            ),
        )
        txn.report(stocks_passed=passed.count)
        txn.replace(LOAD_COUNTS, create_literal_df(spark, **txn.manifest.counts))
    if not passed.count:
        log.warning(
            "No stock passed: is there data for %s and %s?",
            settings.price_date,
            settings.period_end,
        )
    return passed.rows.orderBy("screen_rank")
