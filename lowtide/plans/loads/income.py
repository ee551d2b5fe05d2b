"""Jobs that read landed statements and maintain the income table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, isnull, lit, posexplode_outer

from lowtide.functions.numbers import percent
from lowtide.operators.constraints import validate_keys
from lowtide.operators.income import (
    income_rows,
    upsert_income,
    with_income_ids,
    with_merged_ids,
)
from lowtide.operators.latest import get_latest_per_key
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sources.statements import (
    LINE_ITEMS,
    deduplicate_period_entries,
    get_line_item_amount,
    statement_entries,
)
from lowtide.tables import STATEMENT_PAYLOADS, STOCK_INCOME_DATA, Table
from lowtide.workspace import materialize

UNREADABLE_PAYLOADS = Table("unreadable_payloads", key=("ticker", "fetched_at"))


def income_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the income table from each stock's latest download of annual and quarterly statements.

    Payloads that cannot be parsed are recorded in ``unreadable_payloads`` and do not fail the job.
    """
    market = Market(spark, data_dir, settings)
    with market.change() as txn:
        statements = materialize(market.statements(), "statements")
        income = txn.replace(
            STOCK_INCOME_DATA, with_income_ids(income_rows(statements))
        )
        unreadable = statements.where(isnull("periods")).select(
            *UNREADABLE_PAYLOADS.key
        )
        txn.report(
            rows_loaded=income.count,
            failures=txn.replace(UNREADABLE_PAYLOADS, unreadable).count,
        )
    return income.rows


def income_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the latest downloads into the income table, preserving older periods and existing ids.

    Returns the full table with each row's ``old_id`` and ``action``: ``inserted``, ``updated``,
    ``unchanged``, or ``kept`` if the downloads no longer cover that period.
    """
    market = Market(spark, data_dir, settings)
    with market.change() as txn:
        merged = materialize(
            upsert_income(market.stored_income(), income_rows(market.statements())),
            "merged",
        )
        merged_with_ids = with_merged_ids(merged)
        income = txn.replace(STOCK_INCOME_DATA, merged_with_ids)
        validate_keys(income.rows, STOCK_INCOME_DATA)
        txn.report(rows=income.count)
    return merged_with_ids


def statement_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten all downloads into long format, one row per line item, without filtering or deduplication.

    An entry without items produces one row with ``item_seq`` -1. Payloads that cannot be parsed are
    recorded in ``unreadable_payloads``.
    """
    market = Market(spark, data_dir, settings)
    payload_key = UNREADABLE_PAYLOADS.key
    parsed = materialize(
        market.downloads().select(*payload_key, statement_entries().alias("entries")),
        "statements",
    )
    with market.change() as txn:
        unreadable = parsed.where(isnull("entries")).select(*payload_key)
        txn.report(failures=txn.replace(UNREADABLE_PAYLOADS, unreadable).count)

    entries = parsed.select(*payload_key, inline("entries"))
    return entries.select(
        "*", posexplode_outer("items").alias("item_seq", "item")
    ).select(
        *payload_key,
        "period_type",
        "source_seq",
        coalesce("item_seq", lit(-1)).alias("item_seq"),
        "period_end",
        col("item.name").alias("line_item"),
        col("item.value").alias("amount"),
    )


def statement_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot each ticker's latest download to one row per period, with the main line items and three margins."""
    latest = get_latest_per_key(
        Market(spark, data_dir, settings).landed(STATEMENT_PAYLOADS), ["ticker"]
    )
    periods = latest.select(
        "ticker", inline(deduplicate_period_entries(statement_entries()))
    )
    amounts = (get_line_item_amount("items", name).alias(name) for name in LINE_ITEMS)
    return periods.select("ticker", "period_type", "period_end", *amounts).withColumns(
        {
            "gross_margin_pct": percent("gross_profit", "revenue"),
            "operating_margin_pct": percent("operating_income", "revenue"),
            "net_margin_pct": percent("net_income", "revenue"),
        }
    )
