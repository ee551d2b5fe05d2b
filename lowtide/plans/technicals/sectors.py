"""Sector comparison reports. Sector sizes can be heavily skewed, so no sector is sorted in a single task."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from lowtide.functions.signals import dip_pct, is_oversold, mean_rsi
from lowtide.operators.ranking import median_by_position, with_row_number
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.workspace import materialize


def sector_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize RSI and pullback on the price date by sector and index membership.

    ``grain`` identifies the grouping set; columns that are not part of it are set to ``All``.
    """
    market = Market(spark, data_dir, settings)
    sector, all_label = col("sector"), lit("All")
    index_group = when(col("sp500_flag"), "member").otherwise("other")
    grouping_sets = {
        "sector_index": (sector, index_group),
        "sector": (sector, all_label),
        "index": (all_label, index_group),
        "total": (all_label, all_label),
    }
    group_structs = (
        struct(
            lit(grain).alias("grain"),
            sector_key.alias("sector"),
            index_key.alias("index_group"),
        )
        for grain, (sector_key, index_key) in grouping_sets.items()
    )
    group_cols = ("grain", "sector", "index_group")
    exploded = (
        market.day_prices()
        .dropna(subset="price_close")
        .join(market.sectors(), "stock_id")
        .withColumn("dip_pct", when(col("week_52_high") > 0, dip_pct()))
        .select(
            "stock_id",
            "rsi",
            "dip_pct",
            isnotnull("dip_pct").alias("has_dip"),
            inline(array(*group_structs)),
        )
    )
    return (
        with_row_number(
            exploded, ["dip_pct", "stock_id"], within=[*group_cols, "has_dip"]
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("stocks"),
            count_if(is_oversold()).alias("oversold"),
            mean_rsi().alias("mean_rsi"),
            median_by_position("dip_pct").alias("median_dip_pct"),
        )
    )


def top_oversold_by_sector(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` non-penny stocks with the lowest RSI per sector and trading day."""
    market = Market(spark, data_dir, settings)
    eligible_prices = market.prices().where(
        (col("price_close") > settings.min_price) & isnotnull("rsi")
    )
    rank_window = Window.partitionBy("price_date", "sector").orderBy("rsi", "ticker")
    # Spark applies the limit in each task before the shuffle, so only each group's local top N rows are shuffled.
    return (
        eligible_prices.join(market.sectors(), "stock_id")
        .withColumn("sector_rank", row_number().over(rank_window))
        .where(col("sector_rank") <= top_n)
        .select("price_date", "sector", "sector_rank", "ticker", "rsi", "price_close")
    )


def sector_relative_pullback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each stock's daily pullback to its sector's exact median, to separate stock-specific from sector-wide declines."""
    market = Market(spark, data_dir, settings)
    group_cols = ["price_date", "sector"]
    dips = (
        market.prices()
        .where(isnotnull("price_close") & (col("week_52_high") > 0))
        .join(market.sectors(), "stock_id")
        .select("stock_id", *group_cols, dip_pct().alias("dip_pct"))
    )
    ranked = with_row_number(dips, ["dip_pct", "stock_id"], within=group_cols)
    sector_medians = ranked.groupBy(*group_cols).agg(
        count("*").alias("peers"), median_by_position("dip_pct").alias("sector_dip_pct")
    )
    return ranked.join(materialize(sector_medians, "medians"), group_cols).select(
        *dips.columns, "peers", "sector_dip_pct"
    )
