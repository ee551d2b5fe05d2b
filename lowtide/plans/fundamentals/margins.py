"""Net margin analysis relative to sector peers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    regr_intercept,
    regr_slope,
    when,
    year,
)
from pyspark.sql.types import DecimalType

from lowtide.functions.margins import net_margin_pct, rounded_margin
from lowtide.functions.numbers import approx_quantiles
from lowtide.operators.joins import join_aggregate
from lowtide.operators.outliers import with_clipping_round
from lowtide.operators.ranking import with_descending_rank
from lowtide.operators.series import STOCK_PERIOD_SERIES, is_last
from lowtide.plans.fundamentals.income import ONE_YEAR_DAY_RANGE, days_since_period
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.tables import ANNUAL

# Enough precision for the largest stored net income divided by one cent of revenue.
_WIDE_MARGIN_TYPE = DecimalType(26, 2)


def _read_comparable_periods(market: Market) -> DataFrame:
    """Read stored periods with positive revenue and non-null net income, adding ``sector`` and ``fiscal_year``."""
    valid_periods = market.stored_income().where(
        (col("revenue") > 0) & isnotnull("net_income")
    )
    return valid_periods.join(market.sectors(), "stock_id").withColumn(
        "fiscal_year", year("period_end")
    )


def _read_comparable_annual_periods(market: Market) -> DataFrame:
    return _read_comparable_periods(market).where(col("period_type") == ANNUAL)


def sector_margin_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank annual net margins within each sector and fiscal year, in descending order. Ties share a rank."""
    group_cols = ("sector", "fiscal_year")
    annual = _read_comparable_annual_periods(Market(spark, data_dir, settings))
    margins = annual.select(
        "stock_id",
        "period_end",
        *group_cols,
        rounded_margin(_WIDE_MARGIN_TYPE).alias("net_margin_pct")
    )
    ranked = with_descending_rank(
        margins, "net_margin_pct", within=group_cols, key=("stock_id", "period_end")
    )
    return ranked.select(
        *margins.columns,
        col("group_size").alias("peers"),
        col("rank").alias("margin_rank")
    )


def approx_margin_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate net margin quartiles per sector, period type and year, as benchmarks for individual stocks."""
    periods = _read_comparable_periods(Market(spark, data_dir, settings)).withColumn(
        "margin", net_margin_pct()
    )
    return periods.groupBy("sector", "period_type", "fiscal_year").agg(
        count("*").alias("periods"), *approx_quantiles("margin", "margin", (25, 50, 75))
    )


def margin_outliers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    deviations: float = 3.0,
) -> DataFrame:
    """Detect annual margin outliers per sector by iterative sigma clipping, until no outliers remain.

    Iteration is needed because near-zero revenue produces extreme margins that mask smaller outliers.
    """
    annual = _read_comparable_annual_periods(Market(spark, data_dir, settings))
    margins = annual.select(
        "id",
        "stock_id",
        "period_end",
        "sector",
        net_margin_pct().alias("net_margin_pct"),
    )
    return with_clipping_round(margins, "net_margin_pct", "sector", deviations)


def margin_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each stock's next annual margin using a per-sector linear regression on the prior year's margin.

    Margins are clamped to +/-100 percent so that a few periods with near-zero revenue do not dominate the fit.
    """
    annual = _read_comparable_annual_periods(Market(spark, data_dir, settings))
    clamped_margin = greatest(lit(-100.0), least(lit(100.0), net_margin_pct()))
    margins = annual.select(
        "stock_id", "sector", "period_end", clamped_margin.alias("margin_pct")
    )
    prior_margin = when(
        days_since_period().between(*ONE_YEAR_DAY_RANGE),
        lag("margin_pct").over(STOCK_PERIOD_SERIES.forward),
    )
    lagged = margins.withColumns(
        {"year_before": prior_margin, "is_latest": is_last(STOCK_PERIOD_SERIES)}
    )

    has_variance = F.min("year_before") < F.max("year_before")
    coefficients = lagged.groupBy("sector").agg(
        count("year_before").alias("training_pairs"),
        when(has_variance, regr_slope("margin_pct", "year_before")).alias("slope"),
        regr_intercept("margin_pct", "year_before").alias("intercept"),
    )
    forecast = col("intercept") + col("slope") * col("margin_pct")
    latest = join_aggregate(lagged.where("is_latest"), coefficients, ["sector"])
    return latest.select(
        *margins.columns, "training_pairs", forecast.alias("forecast_pct")
    )
