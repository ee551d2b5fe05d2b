"""Checks for raw data that would violate the stored tables' key and column constraints if loaded as is."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnan,
    isnull,
    length,
    lit,
    struct,
    zeroifnull,
)

from lowtide.functions.columns import any_of
from lowtide.functions.text import normalize_ticker
from lowtide.operators.constraints import find_orphan_keys, find_duplicate_keys
from lowtide.operators.latest import get_latest_per_key
from lowtide.operators.master import rejected_listings
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sources.statements import LINE_ITEMS, statement_entries
from lowtide.tables import (
    AMOUNT_COLUMNS,
    AMOUNT_LIMIT,
    COMPANY_PROFILES,
    MAX_NAME_LENGTH,
    MAX_SECTOR_LENGTH,
    MAX_TICKER_LENGTH,
    PRICE_BARS,
    PRICE_COLUMNS,
    PRICE_LIMIT,
    STATEMENT_PAYLOADS,
    STOCK_DATA,
    STOCK_INCOME_DATA,
    STOCKS_MASTER,
    Table,
)


def symbol_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the symbol file records excluded from the master table, with the rejection reason."""
    return rejected_listings(Market(spark, data_dir, settings).listings())


def check_unique_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate keys in the raw bars, statements and listings."""
    market = Market(spark, data_dir, settings)

    def report_duplicates(
        target_table: Table, df: DataFrame, *extra_key_cols: str
    ) -> DataFrame:
        return find_duplicate_keys(df, ["ticker", *extra_key_cols]).select(
            lit(target_table.name).alias("target_table"),
            "ticker",
            concat_ws(
                " ", *(col(name).cast("string") for name in extra_key_cols)
            ).alias("key_rest"),
            "copies",
        )

    latest_payloads_df = get_latest_per_key(
        market.landed(STATEMENT_PAYLOADS), ["ticker"]
    )
    entries_df = latest_payloads_df.select(
        "ticker", inline(statement_entries())
    ).dropna(subset="period_end")
    return (
        report_duplicates(STOCK_DATA, market.landed(PRICE_BARS), "price_date")
        .union(
            report_duplicates(
                STOCK_INCOME_DATA, entries_df, "period_type", "period_end"
            )
        )
        .union(
            report_duplicates(STOCKS_MASTER, market.listings().where(isnull("fault")))
        )
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find keys missing from the master table, with any stock that matches after normalizing case and whitespace."""
    market = Market(spark, data_dir, settings)
    master_df = market.master()

    def report_orphans(source_table: Table, df: DataFrame, key_col: str) -> DataFrame:
        return find_orphan_keys(df, master_df, key_col).select(
            lit(source_table.name).alias("source_table"),
            col(key_col).cast("string").alias("orphan_key"),
            "orphan_rows",
        )

    feeds = (PRICE_BARS, STATEMENT_PAYLOADS, COMPANY_PROFILES)
    orphan_tickers_df = reduce(
        DataFrame.union,
        (report_orphans(feed, market.landed(feed), "ticker") for feed in feeds),
    )
    ticker_lookup_df = master_df.groupBy("ticker").agg(
        F.min("stock_id").alias("near_stock_id")
    )
    orphan_ids_df = report_orphans(
        STOCK_INCOME_DATA, market.stored_income(), "stock_id"
    )
    with_matches_df = orphan_tickers_df.join(
        ticker_lookup_df, normalize_ticker("orphan_key") == col("ticker"), "left"
    ).drop("ticker")
    return with_matches_df.unionByName(orphan_ids_df, allowMissingColumns=True)


def check_column_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count, per rule, the raw values that are missing, too long or out of range for their column."""
    market = Market(spark, data_dir, settings)
    payloads_df = market.downloads()
    stored_items = [LINE_ITEMS[name] for name in AMOUNT_COLUMNS]
    amounts = F.filter("items", lambda item: item["name"].isin(stored_items))["value"]
    out_of_range_amounts = F.filter(
        amounts, lambda amount: F.abs(amount) >= AMOUNT_LIMIT
    )
    result_dfs = (
        _evaluate_rules(
            market.listings(),
            ticker_required=_build_row_rule(col("ticker") == ""),
            ticker_length=_build_row_rule(length("ticker") > MAX_TICKER_LENGTH),
            name_length=_build_row_rule(length("ticker_name") > MAX_NAME_LENGTH),
        ),
        _evaluate_rules(
            market.landed(COMPANY_PROFILES),
            sector_length=_build_row_rule(length("ticker_sector") > MAX_SECTOR_LENGTH),
        ),
        _evaluate_rules(
            market.landed(PRICE_BARS),
            price_range=_build_row_rule(
                any_of(
                    (F.abs(name) >= PRICE_LIMIT) & ~isnan(name)
                    for name in PRICE_COLUMNS
                )
            ),
        ),
        _evaluate_rules(
            payloads_df.select(inline(statement_entries())),
            period_end_required=_build_row_rule(isnull("period_end")),
            amount_range=(
                F.sum(array_size(amounts)),
                F.sum(array_size(out_of_range_amounts)),
            ),
        ),
    )
    return reduce(DataFrame.union, result_dfs)


def _build_row_rule(is_violation: Column) -> tuple[Column, Column]:
    return count("*"), count_if(is_violation)


def _evaluate_rules(df: DataFrame, **rules: tuple[Column, Column]) -> DataFrame:
    """Evaluate the rules in one pass, returning one row each. A rule is a (checked, violations) pair of aggregates."""
    result_structs = (
        struct(
            lit(name).alias("rule_name"),
            zeroifnull(checked_count).alias("checked"),
            zeroifnull(violation_count).alias("violations"),
        )
        for name, (checked_count, violation_count) in rules.items()
    )
    return df.agg(array(*result_structs).alias("rules")).select(inline("rules"))
