"""Streaming upserts from the income statement feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, isnull
from pyspark.sql.types import StringType, TimestampType

from lowtide.operators.income import PERIOD_KEY
from lowtide.operators.latest import get_latest_per_key
from lowtide.operators.prices import attach_stock_ids
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sinks.store import Transaction
from lowtide.sources.statements import income_periods
from lowtide.streaming.feeds import run_stream, read_feed
from lowtide.tables import (
    STATEMENT_PAYLOADS,
    STOCK_INCOME_DATA,
    Table,
    columns,
    required,
)
from lowtide.workspace import materialize

_FETCHED_AT = required("fetched_at", TimestampType())

LIVE_INCOME = Table(
    "live_income",
    columns(
        *(column for column in STOCK_INCOME_DATA.schema if column.name != "id"),
        _FETCHED_AT
    ),
    key=STOCK_INCOME_DATA.key,
    newest_by="fetched_at",
)

LIVE_INCOME_REJECTS = Table(
    "live_income_rejects",
    columns(required("ticker", StringType()), _FETCHED_AT),
    key=("ticker", "fetched_at"),
)


def stream_income_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert into ``live_income``, keeping each period's figures from the latest download that includes it.

    Malformed payloads leave existing rows unchanged and are recorded in ``live_income_rejects``.
    """
    market = Market(spark, data_dir, settings)
    download_key = list(LIVE_INCOME_REJECTS.key)

    def upsert_income(txn: Transaction, payloads: DataFrame) -> None:
        parsed = payloads.dropDuplicates(download_key).select(
            *download_key, income_periods().alias("periods")
        )
        parsed = materialize(parsed, "statements")
        periods = get_latest_per_key(
            parsed.select(*download_key, inline("periods")), ["ticker", *PERIOD_KEY[1:]]
        )
        txn.report(
            rows_upserted=txn.upsert(
                LIVE_INCOME, attach_stock_ids(periods, market.master())
            ).count,
            failures=txn.upsert(
                LIVE_INCOME_REJECTS, parsed.where(isnull("periods"))
            ).count,
        )

    run_stream(
        market, "income_upsert", read_feed(market, STATEMENT_PAYLOADS), upsert_income
    )
    return market.store.read(LIVE_INCOME)
