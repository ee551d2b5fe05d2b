"""Purge stocks with incomplete data, which could otherwise pass the screen because of missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from lowtide.operators.completeness import (
    compute_bar_coverage,
    find_incomplete_stocks,
    compute_price_coverage,
)
from lowtide.operators.income import with_income_ids
from lowtide.operators.prices import build_price_table
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sinks.store import Transaction
from lowtide.tables import (
    RETIRED_STOCKS,
    STOCK_DATA,
    STOCK_INCOME_DATA,
    STOCKS_MASTER,
    Table,
)
from lowtide.workspace import materialize

PURGED_STOCKS = Table("purged_stocks")


def bad_stocks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the purge: return the stocks it would delete and the reasons, without modifying any tables."""
    market = Market(spark, data_dir, settings)
    coverage = compute_price_coverage(market.day_prices(), settings.price_date)
    incomplete = find_incomplete_stocks(coverage, market.fresh_income(), settings)
    return incomplete.join(market.master(), "stock_id").select(
        "stock_id", "ticker", "bad_prices", "bad_income"
    )


def purge_master_and_income(
    txn: Transaction,
    master: DataFrame,
    coverage: DataFrame,
    income: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Overwrite the master and income tables with the given rows, excluding incomplete stocks. Returns the master.

    Incomplete stocks are first written to ``purged_stocks`` so that the same set is deleted from every table, and
    their master rows move to ``retired_stocks``. If ``income`` has no ids, they are assigned after filtering.
    """
    purged = txn.replace(
        PURGED_STOCKS, find_incomplete_stocks(coverage, income, settings)
    )
    still_retired = txn.read(RETIRED_STOCKS).join(master, "stock_id", "left_anti")
    txn.replace(
        RETIRED_STOCKS,
        still_retired.unionByName(master.join(purged.rows, "stock_id", "left_semi")),
    )
    retained_master = txn.replace(
        STOCKS_MASTER, master.join(purged.rows, "stock_id", "left_anti")
    )
    retained_income = income.join(retained_master.rows, "stock_id", "left_semi")
    if "id" not in income.columns:
        retained_income = with_income_ids(retained_income)
    income_count = txn.replace(STOCK_INCOME_DATA, retained_income).count
    txn.report(
        stocks_purged=purged.count,
        stocks_kept=retained_master.count,
        income_rows_kept=income_count,
    )
    return retained_master.rows


def purge_incomplete_stocks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Delete stocks with incomplete prices or financials from all three tables.

    A stock is deleted if it has no 52-week high on the price date, or a null or zero amount in a period
    ending on the configured period end. Missing tables are loaded without those stocks, and an existing
    price table is only rewritten if it has rows to delete. Returns every stock in the original master with
    its purge flags and its deleted and retained row counts.
    """
    market = Market(spark, data_dir, settings)
    with market.change() as txn:
        master, income = market.master(), market.fresh_income()
        if not txn.has(STOCK_INCOME_DATA):
            income = materialize(income, "income")
        if txn.has(STOCK_DATA):
            prices = market.prices()
            coverage = materialize(
                compute_price_coverage(prices, settings.price_date), "coverage"
            )
        else:
            bars = market.saved_stock_bars()
            prices = build_price_table(bars)
            coverage = materialize(
                compute_bar_coverage(bars, settings.price_date), "coverage"
            )
        retained_master = purge_master_and_income(
            txn, master, coverage, income, settings
        )
        if (
            txn.has(STOCK_DATA)
            and coverage.join(retained_master, "stock_id", "left_anti").isEmpty()
        ):
            txn.report(
                price_rows_kept=coverage.agg(zeroifnull(F.sum("price_rows"))).first()[0]
            )
        else:
            txn.report(
                price_rows_kept=txn.replace(
                    STOCK_DATA, prices.join(retained_master, "stock_id", "left_semi")
                ).count
            )

    is_purged = col("bad_prices") | col("bad_income")
    count_cols = (
        when(condition, col(f"{dataset}_rows"))
        .otherwise(0)
        .alias(f"{dataset}_rows_{outcome}")
        for outcome, condition in (("deleted", is_purged), ("kept", ~is_purged))
        for dataset in ("price", "income")
    )
    return (
        master.join(txn.read(PURGED_STOCKS), "stock_id", "left")
        .join(coverage.select("stock_id", "price_rows"), "stock_id", "left")
        .join(
            income.groupBy("stock_id").agg(count("*").alias("income_rows")),
            "stock_id",
            "left",
        )
        .fillna(False)
        .fillna(0)
        .select(
            "stock_id",
            "ticker",
            "bad_prices",
            "bad_income",
            is_purged.alias("purged"),
            *count_cols,
        )
    )
