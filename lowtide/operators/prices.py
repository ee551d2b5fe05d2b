"""Transform raw landed bars into the stored price table."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from lowtide.functions.columns import is_distinct_from
from lowtide.functions.numbers import finite_or_null, to_decimal
from lowtide.operators.indicators import compute_latest_indicators, with_indicators
from lowtide.operators.latest import get_latest_per_key
from lowtide.operators.series import (
    STOCK_DAILY_SERIES,
    cumulative_frame,
    unbounded_frame,
)
from lowtide.operators.spreading import Census
from lowtide.tables import PRICE_COLUMNS, PRICE_LIMIT, STOCK_DATA
from lowtide.workspace import materialize

BAR_KEY = ("ticker", "price_date")
STORED_VALUE_COLUMNS = (*PRICE_COLUMNS, "rsi", "week_52_high")

_MAX_PRECEDENCE = 2**63 - 1


def deduplicate_bars(landed: DataFrame) -> DataFrame:
    """Return the most recently fetched bar for each ticker and date, even if its prices are null."""
    return get_latest_per_key(landed, BAR_KEY)


def thinned_bars(landed: DataFrame, census: Census) -> DataFrame:
    """Deduplicate the bars of hot tickers only, so that every ticker's rows fit in one task.

    The other tickers have too few duplicates to justify an extra shuffle.
    """
    non_hot_df, hot_df = census.split(landed)
    return non_hot_df.unionByName(deduplicate_bars(hot_df))


def deduplicate_bars_by_ticker(landed: DataFrame, census: Census) -> DataFrame:
    """Deduplicate bars, partitioning by ticker so that downstream windows reuse the same shuffle."""
    return deduplicate_bars(
        thinned_bars(landed, census).repartition(census.tasks, "ticker")
    )


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns({name: finite_or_null(name) for name in PRICE_COLUMNS})


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return the dates on which any ticker has a bar, with ``day_no`` and the previous and next trading days.

    The calendar has one row per date regardless of the number of tickers, so a single-partition window is safe.
    It is materialized so that Spark knows its size and can broadcast it.
    """
    date_window = Window.orderBy("price_date")
    calendar_columns = {
        "day_no": row_number().over(date_window),
        "day_before": lag("price_date").over(date_window),
        "day_after": lead("price_date").over(date_window),
        "last_day": F.max("price_date").over(unbounded_frame(date_window)),
        "days": count("*").over(unbounded_frame(date_window)),
    }
    return materialize(
        bars.select("price_date").distinct().withColumns(calendar_columns), "calendar"
    )


def attach_stock_ids(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``stock_id`` by exact ticker match, dropping rows whose ticker is not in the master table."""
    return df.join(master.select("ticker", "stock_id"), "ticker")


def stock_bars(
    bars: DataFrame, master: DataFrame, start_date: date, *extra_columns: str
) -> DataFrame:
    """Return master-table stocks' bars from ``start_date``, keyed by ``stock_id``, nulling out-of-range prices."""
    matched_df = attach_stock_ids(bars.where(col("price_date") >= start_date), master)
    valid_prices = (
        finite_or_null(name, PRICE_LIMIT).alias(name) for name in PRICE_COLUMNS
    )
    return matched_df.select(
        "stock_id", "price_date", *valid_prices, "fetched_at", *extra_columns
    )


def get_thinned_stock_bars(
    landed: DataFrame,
    census: Census,
    master: DataFrame,
    start_date: date,
    *extra_columns: str
) -> DataFrame:
    """Apply ``stock_bars`` to ``thinned_bars``, keeping join tasks small even if the master cannot be broadcast."""
    bars = census.spread_for_join(
        thinned_bars(landed, census), master.select("ticker", "stock_id")
    )
    return stock_bars(bars, master, start_date, *extra_columns)


def deduplicate_bars_by_stock(
    landed: DataFrame, census: Census, master: DataFrame, start_date: date
) -> DataFrame:
    """Return deduplicated ``stock_bars``, partitioned by stock so that downstream windows reuse the same shuffle."""
    bars = get_thinned_stock_bars(landed, census, master, start_date, "ticker")
    return get_latest_per_key(
        bars.repartition(census.tasks, "stock_id"), ("stock_id", *BAR_KEY)
    ).drop("ticker")


def round_for_storage(indicators: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the price table's columns, rounded to their storage types, and pass ``extra_columns`` through."""
    return indicators.select(
        *STOCK_DATA.key, *map(_to_storage_type, STORED_VALUE_COLUMNS), *extra_columns
    )


@cache
def _to_storage_type(name: str) -> Column:
    return to_decimal(name, STOCK_DATA.schema[name].dataType).alias(name)


def build_price_table(bars: DataFrame) -> DataFrame:
    """Build the price table from ``stock_bars`` output. Indicators are computed before prices are rounded."""
    return round_for_storage(with_indicators(bars))


def get_price_rows_on(bars: DataFrame, as_of_date: date) -> DataFrame:
    """Return the price table rows for ``as_of_date``."""
    latest_df = compute_latest_indicators(bars.where(col("price_date") <= as_of_date))
    return round_for_storage(latest_df.where(col("price_date") == as_of_date))


def get_latest_priced_rows(bars: DataFrame, as_of_date: date) -> DataFrame:
    """Return each stock's latest price table row with a non-null close, on or before ``as_of_date``."""
    remaining_closes = count("price_close").over(
        cumulative_frame(STOCK_DAILY_SERIES.backward)
    )
    counted_df = bars.where(col("price_date") <= as_of_date).withColumn(
        "closes_ahead", remaining_closes
    )
    return round_for_storage(
        compute_latest_indicators(counted_df.where(col("closes_ahead") > 0))
    )


def upsert_bars(landed: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the landed bars, one row per ticker and date. Updates win regardless of fetch time."""
    landed_df = landed.withColumn("precedence", unix_micros("fetched_at"))
    updates_df = updates.select(
        *landed.columns, lit(_MAX_PRECEDENCE).alias("precedence")
    )
    return get_latest_per_key(landed_df.union(updates_df), BAR_KEY, by=["precedence"])


def find_changed_prices(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``incoming`` price rows that are new or differ from ``stored``, labelled with an ``action``."""
    values = struct(*STORED_VALUE_COLUMNS)
    stored_values_df = stored.select(*STOCK_DATA.key, values.alias("earlier"))
    return (
        incoming.join(stored_values_df, list(STOCK_DATA.key), "left")
        .where(is_distinct_from(values, "earlier"))
        .withColumn("action", when(isnull("earlier"), "inserted").otherwise("updated"))
        .drop("earlier")
    )
