"""Transform raw statements from the landing zone into the income table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lead,
    struct,
    when,
)

from lowtide.functions.columns import is_distinct_from
from lowtide.operators.latest import get_latest_per_key
from lowtide.operators.prices import attach_stock_ids
from lowtide.operators.ranking import greatest_id, with_sequential_id
from lowtide.operators.series import STOCK_PERIOD_SERIES
from lowtide.operators.timelines import join_intervals
from lowtide.sources.statements import income_periods
from lowtide.tables import AMOUNT_COLUMNS, ANNUAL, STOCK_INCOME_DATA

PERIOD_KEY = list(STOCK_INCOME_DATA.key)


def get_latest_statements(payloads: DataFrame, master: DataFrame) -> DataFrame:
    """Return the latest download for each master stock, with ``periods`` null if the payload cannot be parsed."""
    latest = attach_stock_ids(get_latest_per_key(payloads, ["ticker"]), master)
    return latest.select(
        "stock_id", "ticker", "fetched_at", income_periods().alias("periods")
    )


def income_rows(statements: DataFrame) -> DataFrame:
    """Explode the output of ``get_latest_statements`` into income table rows, without IDs."""
    # With a bare column, Spark infers a non-empty filter below the generator, which would parse each payload again.
    return statements.select("stock_id", inline(coalesce("periods", array())))


def with_income_ids(income: DataFrame, after: int = 0) -> DataFrame:
    """Add a sequential ``id`` in key order, starting at ``after + 1``."""
    return with_sequential_id(income, "id", PERIOD_KEY, after)


def upsert_income(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by period key, returning every period with its ``old_id`` and ``action``."""
    amounts = struct(*AMOUNT_COLUMNS)
    old = existing.select(*PERIOD_KEY, col("id").alias("old_id"), amounts.alias("old"))
    new = updates.select(*PERIOD_KEY, amounts.alias("new"))
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .when(is_distinct_from("old", "new"), "updated")
        .otherwise("unchanged")
    )
    merged_amounts = coalesce("new", "old")
    return old.join(new, PERIOD_KEY, "full").select(
        "old_id",
        *PERIOD_KEY,
        *(merged_amounts[name].alias(name) for name in AMOUNT_COLUMNS),
        action.alias("action")
    )


def with_merged_ids(merged: DataFrame) -> DataFrame:
    """Add ``id`` to the output of ``upsert_income``, keeping existing IDs and numbering inserts after their maximum."""
    is_new = isnull("old_id")
    inserted = with_income_ids(
        merged.where(is_new), after=greatest_id(merged, "old_id")
    )
    existing = merged.where(~is_new).withColumn("id", col("old_id"))
    return existing.unionByName(inserted).select("id", *merged.columns)


def fiscal_years(income: DataFrame) -> DataFrame:
    """Return the annual rows as (stock_id, period_end, revenue, net_income)."""
    return income.where(col("period_type") == ANNUAL).select(
        "stock_id", "period_end", *AMOUNT_COLUMNS
    )


def get_latest_fiscal_year(income: DataFrame, as_of_date: date) -> DataFrame:
    """Return each stock's latest fiscal year ending on or before ``as_of_date``, regardless of year-end month."""
    completed_years = fiscal_years(income).where(col("period_end") <= as_of_date)
    return get_latest_per_key(completed_years, ["stock_id"], by=["period_end"])


def with_fiscal_year(
    prices: DataFrame, income: DataFrame, how: str = "left"
) -> DataFrame:
    """As-of join each price row to the stock's latest fiscal year ending on or before its ``price_date``."""
    intervals = fiscal_years(income).withColumns(
        {
            "valid_from": col("period_end"),
            "valid_to": lead("period_end").over(STOCK_PERIOD_SERIES.forward),
        }
    )
    return join_intervals(prices, intervals, "stock_id", "price_date", how)
