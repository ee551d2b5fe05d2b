"""Publish tables to a target store, remapping stock ids to the target's surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    when,
    zeroifnull,
)

from lowtide.operators.constraints import ConstraintError, validate_keys
from lowtide.operators.income import with_income_ids
from lowtide.operators.master import match_stocks, rekeyed, with_stock_ids
from lowtide.plans.loads.master import read_landed_stocks
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sinks.store import Store
from lowtide.tables import STOCK_DATA, STOCK_INCOME_DATA, STOCKS_MASTER
from lowtide.workspace import materialize, materialize_with_metrics, make_scratch_path


def rekeyed_publish(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the price and income tables in ``target_store_dir``, using the target master's stock ids.

    Stocks are matched by exact ticker, and unmatched stocks are skipped. If the target has no master, one
    is built from the symbol files first; an existing master is never modified. Both tables are committed
    atomically after primary and foreign key validation. Returns, for each source stock, a summary of its
    data in the target and the number of rows skipped.
    """
    market = Market(spark, data_dir, settings)
    target = _prepare_target_store(market)
    prices = market.prices()
    income = materialize(market.fresh_income().drop("id"), "income")
    with target.change() as txn:
        target_master = txn.read(STOCKS_MASTER)
        validate_keys(target_master, STOCKS_MASTER)
        id_mapping, match_metrics = materialize_with_metrics(
            match_stocks(market.master(), target_master),
            "stock-matches",
            stocks_held_back=count_if(isnull("target_id")),
        )
        new_prices = txn.replace(STOCK_DATA, rekeyed(prices, id_mapping))
        new_income = txn.replace(
            STOCK_INCOME_DATA, with_income_ids(rekeyed(income, id_mapping))
        )
        validate_keys(new_prices.rows, STOCK_DATA, target_master)
        validate_keys(new_income.rows, STOCK_INCOME_DATA, target_master)
        txn.report(
            price_rows=new_prices.count, income_rows=new_income.count, **match_metrics
        )

    source_rows = prices.select("stock_id").union(income.select("stock_id"))
    unmatched_counts = (
        source_rows.join(id_mapping.where(isnull("target_id")), "stock_id", "left_semi")
        .groupBy("stock_id")
        .count()
    )
    return (
        id_mapping.join(
            _join_target_summaries(new_prices.rows, new_income.rows),
            "target_id",
            "left",
        )
        .join(unmatched_counts, "stock_id", "left")
        .select(
            col("stock_id").alias("source_id"),
            "ticker",
            "target_id",
            zeroifnull("price_rows").alias("price_rows"),
            zeroifnull("income_rows").alias("income_rows"),
            "last_close",
            "greatest_revenue",
            zeroifnull("count").alias("rows_held_back"),
        )
    )


def _prepare_target_store(market: Market) -> Store:
    target = Store(
        market.spark,
        market.settings.target_store_dir or make_scratch_path(market.spark, "target"),
    )
    if target.root == market.store.root:
        raise ConstraintError("The target must be another store than the source")
    if not target.snapshot().has(STOCKS_MASTER):
        with target.change() as txn:
            txn.report(
                stocks=txn.replace(
                    STOCKS_MASTER, with_stock_ids(read_landed_stocks(market))
                ).count
            )
    return target


def _join_target_summaries(prices: DataFrame, income: DataFrame) -> DataFrame:
    target_id = col("stock_id").alias("target_id")
    last_close = max_by(
        "price_close", when(isnotnull("price_close"), col("price_date"))
    )
    price_summary = prices.groupBy(target_id).agg(
        count("*").alias("price_rows"), last_close.alias("last_close")
    )
    income_summary = income.groupBy(target_id).agg(
        count("*").alias("income_rows"), F.max("revenue").alias("greatest_revenue")
    )
    return price_summary.join(income_summary, "target_id", "full")
