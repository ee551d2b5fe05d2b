"""Update indicators incrementally, so that cost scales with the new bars rather than the full history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    least,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampType

from lowtide.functions.columns import is_distinct_from, null_as_false
from lowtide.operators.heads import HEAD_SCHEMA, build_warmup_bars
from lowtide.operators.indicators import (
    BARS_PER_YEAR,
    compute_latest_indicators,
    with_indicators,
)
from lowtide.operators.latest import get_latest_per_key
from lowtide.operators.prices import (
    attach_stock_ids,
    round_for_storage,
    get_thinned_stock_bars,
)
from lowtide.operators.series import STOCK_DAILY_SERIES, cumulative_frame
from lowtide.operators.spreading import Census, KeyCounts, estimate_num_partitions
from lowtide.plans.market import Market
from lowtide.sinks.store import PARTITION_COLUMN, Transaction
from lowtide.tables import PRICE_COLUMNS, STOCK_DATA, Table, columns, optional, required
from lowtide.workspace import materialize_with_metrics, materialize_bucketed

_BARS_SCHEMA = columns(
    required("stock_id", LongType()),
    required("price_date", DateType()),
    *(optional(name, DoubleType()) for name in PRICE_COLUMNS),
    required("fetched_at", TimestampType()),
)
_BUCKET_EXPR = "pmod(hash(stock_id), 32)"


class IndicatorState:
    """Manages a stream's three state tables: all unrounded bars, and each stock's *open bar* and *head*.

    The open bar is the latest bar, which later polls may overwrite. The head is the indicator state as of the
    preceding bar. If all of a stock's new bars are later than its head, computation resumes from these two rows.
    Only stocks with late-arriving bars are recomputed from their history. Bars are bucketed and sorted by
    stock, so a recompute reads only that stock's bucket and skips most of its data. Bars are joined to the
    stock master as of stream start, and unmatched tickers are dropped.
    """

    def __init__(self, market: Market, stream_name: str):
        self._market = market
        self._bars = Table(
            f"{stream_name}_bars",
            _BARS_SCHEMA,
            key=STOCK_DATA.key,
            newest_by="fetched_at",
            sorted_by=STOCK_DATA.key,
            partitioned_by=_BUCKET_EXPR,
        )
        self._heads = Table(f"{stream_name}_heads", HEAD_SCHEMA, key=("stock_id",))
        self._open_bars = Table(
            f"{stream_name}_open_bars", _BARS_SCHEMA, key=("stock_id",)
        )

    def advance(self, txn: Transaction, raw_bars: DataFrame) -> DataFrame:
        """Merge bars into the state and return their stocks' series for ``affected_prices`` or ``get_latest_prices``."""
        batch_stats, batch_stocks = self._summarize(raw_bars)
        previous_heads = txn.read(self._heads)
        needs_recompute = null_as_false(col("earliest_new") <= col("price_date"))
        recompute_id = when(col("is_rewound"), col("stock_id"))
        history_days = zeroifnull(
            datediff("price_date", lit(self._market.settings.start_date))
        )
        estimated_history_rows = when(needs_recompute, history_days).otherwise(
            least(history_days, lit(BARS_PER_YEAR))
        )
        derived_cols = needs_recompute.alias(
            "is_rewound"
        ), estimated_history_rows.alias("old_bars")
        affected_stocks, metrics = materialize_with_metrics(
            batch_stocks.join(previous_heads, "stock_id", "left").select(
                "stock_id", "ticker", *derived_cols
            ),
            "touched-stocks",
            old_bars=zeroifnull(F.sum("old_bars")),
            buckets=collect_set(when(col("is_rewound"), expr(_BUCKET_EXPR))),
            least_id=F.min(recompute_id),
            greatest_id=F.max(recompute_id),
        )

        new_bars = get_thinned_stock_bars(
            raw_bars, batch_stats, affected_stocks, self._market.settings.start_date
        )
        series = new_bars.withColumn("is_new", lit(True))
        if metrics["buckets"]:
            history = (
                txn.read_unmerged(
                    self._bars, col(PARTITION_COLUMN).isin(metrics["buckets"])
                )
                .where(
                    col("stock_id").between(metrics["least_id"], metrics["greatest_id"])
                )
                .join(affected_stocks.where("is_rewound"), "stock_id", "left_semi")
            )
            series = series.unionByName(history, allowMissingColumns=True)
        incremental_stocks = affected_stocks.where("NOT is_rewound")
        open_bars = txn.read(self._open_bars).join(
            incremental_stocks, "stock_id", "left_semi"
        )
        for state_bars in (
            build_warmup_bars(
                previous_heads.join(incremental_stocks, "stock_id", "left_semi")
            ),
            open_bars,
        ):
            series = series.unionByName(state_bars, allowMissingColumns=True)
        # A power-of-two partition count aligns with the buckets, so new bars are written without another shuffle.
        num_partitions = (
            2
            ** (
                estimate_num_partitions(
                    txn.spark, batch_stats.rows + metrics["old_bars"]
                )
                - 1
            ).bit_length()
        )
        series = _deduplicate_daily_bars(series.repartition(num_partitions, "stock_id"))
        # Sort new and open bars to the end of each file, so that their upserts can skip the historical rows.
        series = materialize_bucketed(
            series, "stock_id", num_partitions, "series", sort_by=("is_open", "is_new")
        )
        txn.upsert(
            self._bars,
            get_latest_per_key(series.where("is_new"), STOCK_DATA.key),
            rebalance=False,
        )
        txn.upsert(
            self._heads,
            compute_latest_indicators(series.where("NOT is_open"), col("momentum")),
        )
        txn.upsert(self._open_bars, series.where("is_open"))
        return series

    def _summarize(self, raw_bars: DataFrame) -> tuple[Census, DataFrame]:
        """Compute a batch's key statistics and each stock's ``earliest_new`` date in a single pass."""
        in_range_date = when(
            col("price_date") >= self._market.settings.start_date, col("price_date")
        )
        ticker_stats = raw_bars.groupBy("ticker").agg(
            count("*").alias("count"), F.min(in_range_date).alias("earliest_new")
        )
        ticker_stats, metrics = materialize_with_metrics(
            ticker_stats, "batch-tickers", rows=zeroifnull(F.sum("count"))
        )
        batch_stats = Census.of(
            raw_bars, "ticker", KeyCounts(ticker_stats, metrics["rows"])
        )
        stocks = attach_stock_ids(
            ticker_stats.dropna(subset="earliest_new"), self._market.master()
        )
        # Tickers that share a stock ID form one series.
        return batch_stats, stocks.withColumn(
            "earliest_new", F.min("earliest_new").over(Window.partitionBy("stock_id"))
        )


def get_latest_prices(series: DataFrame) -> DataFrame:
    """Return the latest price row for each series returned by ``advance``."""
    return round_for_storage(compute_latest_indicators(series, col("momentum")))


def affected_prices(series: DataFrame) -> DataFrame:
    """Compute price rows with indicators for the series returned by ``advance``.

    ``is_affected`` is true from each stock's earliest new bar onward. Earlier rows are warm-up
    rows, and only the last of them is guaranteed to have correct indicators.
    """
    flagged_bars = series.withColumn(
        "is_affected",
        count_if("is_new").over(cumulative_frame(STOCK_DAILY_SERIES.forward)) > 0,
    )
    return round_for_storage(
        with_indicators(flagged_bars, col("momentum")), "is_affected"
    )


def _deduplicate_daily_bars(bars: DataFrame) -> DataFrame:
    """Keep the latest fetch per stock and date. Ties keep the existing row, so a redelivery is a no-op.

    ``is_open`` flags each stock's latest bar. Skewed tickers have already been reduced, so each stock fits in one task.
    """
    latest_first_window = Window.partitionBy("stock_id").orderBy(
        desc("price_date"), desc("fetched_at"), "is_new"
    )
    previous_row_date = lag("price_date").over(latest_first_window)
    flagged_bars = bars.withColumns(
        {
            "is_best": is_distinct_from("price_date", previous_row_date),
            "is_open": previous_row_date.isNull(),
        }
    )
    return flagged_bars.where("is_best").drop("is_best")
