"""Create and seed the master, price and income tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sinks.store import Transaction, Snapshot
from lowtide.streaming.feeds import reset_streams
from lowtide.tables import (
    RETIRED_STOCKS,
    STOCK_DATA,
    STOCK_INCOME_DATA,
    STOCKS_MASTER,
    Table,
)

# Child tables come before the parent table they reference.
STORED_TABLES = (STOCK_INCOME_DATA, STOCK_DATA, STOCKS_MASTER)


def reset_tables(txn: Transaction) -> None:
    """Recreate all three tables empty with their declared schemas, and reset stream state and retired ids."""
    reset_streams(txn)
    txn.drop(RETIRED_STOCKS)
    for table in STORED_TABLES:
        txn.create(table)


def seed_empty_tables(market: Market, txn: Transaction) -> None:
    """Seed the master and income tables from the data directory, skipping any that already have rows."""
    if not txn.has_rows(STOCKS_MASTER):
        txn.report(
            stocks=txn.append(
                STOCKS_MASTER, market.landed(STOCKS_MASTER), strict=False
            ).count
        )
    if not txn.has_rows(STOCK_INCOME_DATA):
        txn.report(
            income_rows=txn.append(
                STOCK_INCOME_DATA, market.given_income(), strict=False
            ).count
        )


def describe_table(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return one row per column of a stored table, with its schema definition and total and non-null row counts."""
    column_stats = [
        struct(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(not field.nullable).alias("required"),
            count("*").alias("table_rows"),
            count(field.name).alias("filled_rows"),
        )
        for position, field in enumerate(snapshot.table(table.name).schema, start=1)
    ]
    return (
        snapshot.read(table)
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )


def create_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recreate the three tables and seed the master and income tables from the data directory.

    Orphaned income rows are dropped, and the price table stays empty until ``price_load`` runs.
    Seed rows that violate key uniqueness or length limits are kept, and the violations are logged and counted.
    Returns a description of every stored column.
    """
    market = Market(spark, data_dir, settings)
    with market.change() as txn:
        reset_tables(txn)
        seed_empty_tables(market, txn)
    snapshot = market.store.snapshot()
    return reduce(
        DataFrame.union,
        (describe_table(snapshot, table) for table in reversed(STORED_TABLES)),
    )
