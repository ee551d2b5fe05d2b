"""Track every stock id ever assigned in the master table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import LongType, StringType

from lowtide.operators.constraints import validate_keys
from lowtide.operators.master import new_stocks
from lowtide.plans.loads.master import read_landed_stocks
from lowtide.plans.loads.purge import purge_incomplete_stocks
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.tables import (
    RETIRED_STOCKS,
    STOCKS_MASTER,
    Table,
    columns,
    optional,
    required,
)

STOCK_ID_LEDGER = Table(
    "stock_id_ledger",
    columns(
        required("stock_id", LongType()),
        required("ticker", StringType()),
        required("status", StringType()),
        optional("previous_id", LongType()),
    ),
    key=("stock_id",),
)


def stock_id_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Purge incomplete stocks, load the listings and return the status of every id. Ids are never reused.

    The two steps commit in separate transactions and share state only through the store. An id is ``kept`` from
    the data directory's master, ``retired`` by a purge, ``new``, or ``relisted``: the new id of a purged ticker,
    with its latest retired id in ``previous_id``. Rerunning the job does not change any ids.
    """
    settings = replace(settings, store_dir=Market(spark, data_dir, settings).store.root)
    purge_incomplete_stocks(spark, data_dir, settings)
    return load_listings(Market(spark, data_dir, settings))


def load_listings(market: Market) -> DataFrame:
    """Insert new listings into the master and rebuild the ledger in one transaction. Returns the ledger."""
    with market.change() as txn:
        old_master = market.master()
        retired = txn.read(RETIRED_STOCKS)
        master = txn.replace(
            STOCKS_MASTER,
            old_master.unionByName(
                new_stocks(old_master, read_landed_stocks(market), retired)
            ),
        )
        ledger = txn.replace(
            STOCK_ID_LEDGER,
            _build_ledger(master.rows, retired, market.landed(STOCKS_MASTER)),
        )
        validate_keys(master.rows, STOCKS_MASTER)
        validate_keys(ledger.rows, STOCK_ID_LEDGER)
        txn.report(stocks=master.count, ids_retired=ledger.count - master.count)
    return ledger.rows


def _build_ledger(
    master: DataFrame, retired: DataFrame, seed_master: DataFrame
) -> DataFrame:
    last_retired = retired.groupBy("ticker").agg(
        F.max("stock_id").alias("last_retired")
    )
    previous_id = when(isnull("is_given"), col("last_retired"))
    status = (
        when(col("is_given"), "kept")
        .when(previous_id.isNotNull(), "relisted")
        .otherwise("new")
    )
    active = (
        master.join(
            seed_master.select("stock_id", lit(True).alias("is_given")),
            "stock_id",
            "left",
        )
        .join(last_retired, "ticker", "left")
        .select(
            "stock_id",
            "ticker",
            status.alias("status"),
            previous_id.alias("previous_id"),
        )
    )
    return active.union(retired.select("stock_id", "ticker", lit("retired"), lit(None)))
