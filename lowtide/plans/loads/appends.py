"""Append landed rows to populated tables, rejecting individual rows that violate table constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    struct,
    to_json,
    when,
)

from lowtide.functions.columns import any_of
from lowtide.operators.income import PERIOD_KEY, with_income_ids
from lowtide.operators.joins import join_aggregate
from lowtide.operators.latest import get_latest_per_key
from lowtide.operators.master import new_stocks
from lowtide.operators.ranking import greatest_id
from lowtide.plans.loads.income import statement_pivot
from lowtide.plans.loads.setup import seed_empty_tables
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sources.symbols import LINE_ORDER
from lowtide.tables import (
    AMOUNT_COLUMNS,
    AMOUNT_LIMIT,
    COMPANY_PROFILES,
    MAX_TICKER_LENGTH,
    RETIRED_STOCKS,
    STOCK_INCOME_DATA,
    STOCKS_MASTER,
    Table,
)
from lowtide.workspace import materialize

APPEND_REJECTS = Table("append_rejects")

_APPENDED = "appended"


def checked_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate and append the landed listings, then the statements, with new ids. Existing rows are unchanged.

    Missing tables are seeded from the data directory. A row is rejected with the first reason that applies:
    ``bad_symbol``, ``too_large``, ``no_master``, ``duplicate_key``. The latest run's rejected rows are written
    to ``append_rejects`` in the same transaction as both appends. Rerunning with the same input appends
    nothing. Returns input row counts per table, ticker and outcome, with each ticker's stored row count.
    """
    market = Market(spark, data_dir, settings)
    is_accepted = col("outcome") == _APPENDED
    with market.change() as txn:
        seed_empty_tables(market, txn)
        listings = materialize(_validate_listings(market), "offered-listings")
        stocks_to_add = new_stocks(
            market.master(), listings.where(is_accepted), txn.read(RETIRED_STOCKS)
        )
        stocks = txn.append(STOCKS_MASTER, stocks_to_add)

        periods = materialize(
            _validate_periods(market, statement_pivot(spark, data_dir, settings)),
            "offered-periods",
        )
        income_to_add = with_income_ids(
            periods.where(is_accepted), after=greatest_id(market.stored_income(), "id")
        )
        income = txn.append(STOCK_INCOME_DATA, income_to_add, market.master())

        audit_rows = _to_audit_rows(listings, STOCKS_MASTER).union(
            _to_audit_rows(periods, STOCK_INCOME_DATA)
        )
        rejects = txn.replace(APPEND_REJECTS, audit_rows.where(~is_accepted))
        txn.report(
            stocks_appended=stocks.count,
            income_rows_appended=income.count,
            rows_refused=rejects.count,
        )

    stored = (
        market.master()
        .select(lit(STOCKS_MASTER.name).alias("table_name"), "ticker")
        .union(
            market.stored_income()
            .join(market.master(), "stock_id")
            .select(lit(STOCK_INCOME_DATA.name), "ticker")
        )
    )
    key = ["table_name", "ticker"]
    return (
        audit_rows.groupBy(*key, "outcome")
        .agg(count("*").alias("offered_rows"))
        .join(stored.groupBy(*key).agg(count("*").alias("stored_rows")), key, "left")
        .fillna(0)
    )


def _validate_listings(market: Market) -> DataFrame:
    profiles = get_latest_per_key(market.landed(COMPANY_PROFILES), ["ticker"]).drop(
        "fetched_at"
    )
    too_long = any_of(
        length(name) > limit for name, limit in STOCKS_MASTER.max_lengths.items()
    )
    reject_reason = when(
        col("fault").isin("empty_symbol", "banned_character"), "bad_symbol"
    ).when(too_long, "too_large")
    listings = join_aggregate(
        market.listings(), profiles, ["ticker"], "left"
    ).withColumn("fault", reject_reason)

    line_order = struct(*LINE_ORDER)
    first_lines = (
        listings.where(isnull("fault"))
        .groupBy("ticker")
        .agg(F.min(line_order).alias("first_line"))
    )
    is_duplicate = line_order != col("first_line")
    validated = _with_append_outcome(
        join_aggregate(listings, first_lines, ["ticker"], "left"),
        market.master(),
        ["ticker"],
        is_duplicate,
    )
    return validated.drop("first_line")


def _validate_periods(market: Market, pivoted: DataFrame) -> DataFrame:
    stock_ids = (
        market.master().groupBy("ticker").agg(F.min("stock_id").alias("stock_id"))
    )
    too_large = any_of(F.abs(name) >= AMOUNT_LIMIT for name in AMOUNT_COLUMNS)
    too_long = length("ticker") > MAX_TICKER_LENGTH
    periods = (
        pivoted.select("ticker", "period_type", "period_end", *AMOUNT_COLUMNS)
        .join(stock_ids, "ticker", "left")
        .withColumn(
            "fault",
            when(too_large | too_long, "too_large").when(
                isnull("stock_id"), "no_master"
            ),
        )
    )
    stored = market.stored_income().join(market.master(), "stock_id")
    return _with_append_outcome(
        periods, stored, ["ticker", *PERIOD_KEY[1:]], lit(False)
    )


def _with_append_outcome(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], is_duplicate: Column
) -> DataFrame:
    stored_keys = stored.select(*key, lit(True).alias("is_stored")).distinct()
    outcome = coalesce(
        "fault", when(col("is_stored") | is_duplicate, "duplicate_key"), lit(_APPENDED)
    )
    return (
        join_aggregate(incoming, stored_keys, key, "left")
        .withColumn("outcome", outcome)
        .drop("fault", "is_stored")
    )


def _to_audit_rows(validated: DataFrame, table: Table) -> DataFrame:
    row_json = to_json(
        struct(*(name for name in validated.columns if name != "outcome"))
    )
    return validated.select(
        lit(table.name).alias("table_name"),
        "ticker",
        "outcome",
        row_json.alias("offered_row"),
    )
