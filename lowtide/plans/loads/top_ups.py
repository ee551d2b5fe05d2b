"""Incrementally merge top-up panels into the price table, at a cost proportional to the new panels.

State persisted between merges includes the parsed panel ids, their bars, a fetch-time high-water mark for the
landed bars, and each stock's indicator checkpoint as of a cutoff (``settled_before``) shortly before its last bar.
The next merge resumes from the cutoff and reads only the bars and monthly partitions from then on. A stock is
fully recomputed only if it has no checkpoint yet, or a new panel or fetch contains bars before its cutoff.
A full reload invalidates this state, but a merge that performs the initial load also writes the checkpoints.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, LongType, StringType

from lowtide.functions.columns import null_as_false
from lowtide.operators.heads import HEAD_SCHEMA, build_warmup_bars
from lowtide.operators.indicators import (
    BARS_PER_YEAR,
    compute_latest_indicators,
    with_indicators,
)
from lowtide.operators.latest import get_latest_per_key
from lowtide.operators.prices import (
    BAR_KEY,
    upsert_bars,
    attach_stock_ids,
    find_changed_prices,
    build_price_table,
    round_for_storage,
    stock_bars,
)
from lowtide.operators.spreading import KeyCounts, estimate_num_partitions
from lowtide.plans.market import Market
from lowtide.sinks.store import PARTITION_COLUMN, Transaction, WriteResult
from lowtide.sources.panels import parse_panel_bars
from lowtide.tables import (
    PRICE_BARS,
    PRICE_PANELS,
    STOCK_DATA,
    Table,
    columns,
    optional,
    required,
)
from lowtide.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_bucketed,
    create_empty_df,
)

# Panels overlap by a few days and carry corrections, so a stock's last two weeks are excluded from its checkpoint.
_LOOKBACK_DAYS = 14

_PANEL_ID = required("panel_id", LongType())
_PANELS = Table("top_up_panels", columns(_PANEL_ID))
_BARS = Table(
    "top_up_bars",
    columns(*PRICE_BARS.schema, _PANEL_ID),
    partitioned_by=STOCK_DATA.partitioned_by,
)
_TICKERS = Table(
    "top_up_tickers",
    columns(
        required("ticker", StringType()),
        required("last_day", DateType()),
        optional("fetch_micros", LongType()),
    ),
)
_CHECKPOINTS = Table(
    "top_up_heads",
    columns(*HEAD_SCHEMA, required("settled_before", DateType())),
    key=("stock_id",),
)


def load_prices_with_checkpoints(market: Market, txn: Transaction) -> WriteResult:
    """Load the price table and checkpoint every stock, so that even the first merge avoids a full history scan."""
    _drop_incremental_state(txn)
    ticker_state = _update_ticker_state(
        market, txn, create_empty_df(market.spark, _BARS.schema)
    )
    # The incremental state was just dropped, so these counts cover every landed bar.
    market.reuse_fetch_counts(ticker_state)
    stocks = materialize(
        _find_stocks_to_update(market, txn, ticker_state.per_key), "loaded"
    )
    bars = market.saved_stock_bars()
    prices = txn.replace(STOCK_DATA, build_price_table(bars))
    checkpoint_bars = bars.join(stocks, "stock_id").where(
        col("price_date") < col("settled_before")
    )
    txn.replace(
        _CHECKPOINTS,
        stocks.join(compute_latest_indicators(checkpoint_bars), "stock_id", "left"),
    )
    txn.manifest.origins[_CHECKPOINTS.name] = _get_base_load_id(market, txn)
    return prices


def ingest_new_panels(market: Market, txn: Transaction) -> DataFrame:
    """Ingest unprocessed panels and return the changed price rows, each with its ``action``."""
    base_load_id = _get_base_load_id(market, txn)
    if txn.manifest.origins.get(_CHECKPOINTS.name) != base_load_id:
        txn.manifest.origins[_CHECKPOINTS.name] = base_load_id
        _drop_incremental_state(txn)

    ticker_state = _update_ticker_state(market, txn, _parse_new_panels(market, txn))
    stocks = _find_stocks_to_update(market, txn, ticker_state.per_key)
    max_bars = (
        BARS_PER_YEAR + datediff("settled_before", "resume_from") + _LOOKBACK_DAYS + 1
    )
    stocks, metrics = materialize_with_metrics(
        stocks, "topped-up", since=F.min("resume_from"), bars=F.sum(max_bars)
    )
    if metrics["since"] is None:
        return create_empty_df(market.spark, STOCK_DATA.schema).withColumn(
            "action", lit(None).cast("string")
        )

    num_partitions = estimate_num_partitions(market.spark, metrics["bars"])
    price_date = col("price_date")
    seed_momentum = col("momentum")
    series = _build_incremental_series(
        market, txn, stocks, metrics["since"]
    ).repartition(num_partitions, "stock_id")
    series = materialize_bucketed(series, "stock_id", num_partitions, "series")
    recomputed = round_for_storage(
        with_indicators(series, seed_momentum).where(price_date >= col("resume_from"))
    )
    stored = _filter_from_resume_date(
        _read_rows_since(txn, STOCK_DATA, metrics["since"]), stocks, "stock_id"
    )
    changed = materialize(find_changed_prices(recomputed, stored), "price-changes")
    checkpoints = compute_latest_indicators(
        series.where(price_date < col("settled_before")), seed_momentum
    )
    txn.upsert(_CHECKPOINTS, stocks.join(checkpoints, "stock_id", "left"))
    return changed


def _get_base_load_id(market: Market, txn: Transaction) -> str:
    return f"{txn.folders(STOCK_DATA)[0].rpartition('/')[2]} from {market.settings.start_date}"


def _drop_incremental_state(txn: Transaction) -> None:
    for table in (_PANELS, _BARS, _TICKERS, _CHECKPOINTS):
        txn.drop(table)


def _parse_new_panels(market: Market, txn: Transaction) -> DataFrame:
    panels = market.landed(PRICE_PANELS)
    new_panel_ids = (
        panels.select("panel_id")
        .distinct()
        .join(txn.read(_PANELS), "panel_id", "left_anti")
    )
    new_panel_ids = txn.append(_PANELS, new_panel_ids).rows
    # Predicate pushdown lets the scan skip the panel bodies in older files.
    recent_panels = panels.where(
        col("panel_id") >= lit(new_panel_ids.agg(F.min("panel_id")).first()[0])
    )
    return txn.append(
        _BARS,
        parse_panel_bars(recent_panels.join(new_panel_ids, "panel_id", "left_semi")),
    ).rows


def _update_ticker_state(
    market: Market, txn: Transaction, new_bars: DataFrame
) -> KeyCounts:
    """Update and return the state of every known ticker: its ``last_day``, and ``first_new_day`` if it has new bars.

    Bars before the start date affect neither date, but are included in the ``count`` of newly landed bars.
    """
    previous_state = txn.read(_TICKERS)
    landed = market.landed(PRICE_BARS)
    if (
        high_water_mark := previous_state.agg(F.max("fetch_micros")).first()[0]
    ) is not None:
        landed = landed.where(
            col("fetched_at") > timestamp_micros(lit(high_water_mark))
        )
    is_in_range = col("price_date") >= market.settings.start_date
    in_range_date = when(is_in_range, col("price_date"))
    tickers = (
        landed.withColumns(
            {
                "fetch_micros": when(is_in_range, unix_micros("fetched_at")),
                "is_landed": lit(True),
            }
        )
        .unionByName(new_bars, allowMissingColumns=True)
        .unionByName(previous_state, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            F.max(coalesce(in_range_date, "last_day")).alias("last_day"),
            F.min(in_range_date).alias("first_new_day"),
            F.max("fetch_micros").alias("fetch_micros"),
            count("is_landed").alias("count"),
        )
    )
    tickers, metrics = materialize_with_metrics(
        tickers, "arrivals", rows=zeroifnull(F.sum("count"))
    )
    txn.replace(_TICKERS, tickers.dropna(subset="last_day"))
    return KeyCounts(tickers, metrics["rows"])


def _find_stocks_to_update(
    market: Market, txn: Transaction, tickers: DataFrame
) -> DataFrame:
    """Return stocks with new bars or bars that landed before they joined the master, with resume and cutoff dates."""
    start_date = lit(market.settings.start_date)
    has_valid_checkpoint = null_as_false(col("settled_before") <= col("first_new_day"))
    resume_from = when(has_valid_checkpoint, col("settled_before")).otherwise(
        start_date
    )
    return (
        attach_stock_ids(tickers.dropna(subset="last_day"), market.master())
        .join(txn.read(_CHECKPOINTS), "stock_id", "left")
        .where(isnotnull("first_new_day") | isnull("settled_before"))
        .select(
            "stock_id",
            "ticker",
            has_valid_checkpoint.alias("has_usable_head"),
            resume_from.alias("resume_from"),
            greatest(resume_from, date_sub("last_day", _LOOKBACK_DAYS)).alias(
                "settled_before"
            ),
        )
    )


def _build_incremental_series(
    market: Market, txn: Transaction, stocks: DataFrame, since: date
) -> DataFrame:
    """Return each stock's upserted bars from its resume date on, plus warm-up bars built from its checkpoint."""
    panel_bars = get_latest_per_key(
        _read_rows_since(txn, _BARS, since), BAR_KEY, by=("fetched_at", "panel_id")
    )
    master = market.master().join(stocks, "stock_id", "left_semi")
    landed = _filter_from_resume_date(market.landed(PRICE_BARS), stocks, "ticker")
    bars = stock_bars(upsert_bars(landed, panel_bars), master, since)
    warmup_bars = build_warmup_bars(
        txn.read(_CHECKPOINTS).join(
            stocks.where("has_usable_head"), "stock_id", "left_semi"
        )
    )
    all_bars = bars.unionByName(warmup_bars, allowMissingColumns=True).join(
        stocks.drop("ticker"), "stock_id"
    )
    return all_bars.where(
        isnull("fetched_at") | (col("price_date") >= col("resume_from"))
    )


def _filter_from_resume_date(
    df: DataFrame, stocks: DataFrame, join_key: str
) -> DataFrame:
    """Keep rows on or after each stock's own resume date, so backfilling one stock does not reprocess the others."""
    resume_dates = stocks.select(col(join_key).alias("_key"), "resume_from")
    join_condition = (col(join_key) == col("_key")) & (
        col("price_date") >= col("resume_from")
    )
    return df.join(resume_dates, join_condition, "left_semi")


def _read_rows_since(txn: Transaction, table: Table, since: date) -> DataFrame:
    return txn.read(table, col(PARTITION_COLUMN) >= since.replace(day=1)).where(
        col("price_date") >= since
    )
