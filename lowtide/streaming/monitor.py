"""Data quality monitoring for the price feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    datediff,
    expr,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from lowtide.functions.dates import to_utc_date, truncate_to_utc_hour
from lowtide.functions.numbers import finite_or_null
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.sinks.store import PARTITION_COLUMN, Transaction
from lowtide.streaming.feeds import run_stream, read_feed
from lowtide.tables import PRICE_BARS, Table, columns, required

_COUNT_COLUMNS = ("delivered", "distinct_rows", "late_rows", "blank_rows")

FEED_HOURS = Table(
    "feed_hours",
    columns(
        required("hour_start", TimestampType()),
        *(required(name, LongType()) for name in _COUNT_COLUMNS),
        required("max_delay_days", IntegerType()),
    ),
    key=("hour_start",),
)

# The delivery log is partitioned into 30-day ranges of fetch time and sorted by that time. It is stored as
# epoch microseconds so that Parquet statistics let a batch skip data outside its time range.
_MICROS_PER_DAY = 86_400 * 10**6
_DAYS_PER_PARTITION = 30
_DELIVERIES = Table(
    "feed_monitor_deliveries",
    columns(
        required("ticker", StringType()),
        required("price_date", DateType()),
        required("fetched_micros", LongType()),
        required("copies", LongType()),
        required("is_blank", BooleanType()),
        required("is_first", BooleanType()),
    ),
    sorted_by=("fetched_micros",),
    partitioned_by=f"floor(fetched_micros div {_MICROS_PER_DAY} / {_DAYS_PER_PARTITION})",
)
_FETCH_KEY = ["ticker", "price_date", "fetched_micros"]


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain ``feed_hours``, which counts delivered, distinct, late and blank bars per UTC fetch hour.

    Duplicates are detected across batches, no matter how long after the first delivery they arrive.
    """
    market = Market(spark, data_dir, settings)
    run_stream(
        market, "feed_monitor", read_feed(market, PRICE_BARS), _update_hourly_counts
    )
    return market.store.read(FEED_HOURS)


def _update_hourly_counts(change: Transaction, bars: DataFrame) -> None:
    fetched_at = timestamp_micros("fetched_micros")
    is_first = col("is_first")
    delay_days = datediff(to_utc_date(fetched_at), "price_date")
    batch_counts = _record_deliveries(change, bars).select(
        truncate_to_utc_hour(fetched_at).alias("hour_start"),
        col("copies").alias("delivered"),
        is_first.cast("bigint").alias("distinct_rows"),
        (is_first & (delay_days > 0)).cast("bigint").alias("late_rows"),
        (is_first & col("is_blank")).cast("bigint").alias("blank_rows"),
        delay_days.alias("max_delay_days"),
    )
    hourly_counts = (
        batch_counts.unionByName(change.read(FEED_HOURS))
        .groupBy("hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("max_delay_days").alias("max_delay_days"),
        )
    )
    change.report(hours=change.replace(FEED_HOURS, hourly_counts).count)


def _record_deliveries(change: Transaction, bars: DataFrame) -> DataFrame:
    """Append the batch's deduplicated rows to the delivery log, flagging first deliveries with ``is_first``."""
    timestamped_bars = bars.withColumn("fetched_micros", unix_micros("fetched_at"))
    fetched_micros = col("fetched_micros")
    fetch_day = expr(f"fetched_micros div {_MICROS_PER_DAY}")
    min_micros, max_micros, batch_days = timestamped_bars.agg(
        F.min(fetched_micros), F.max(fetched_micros), collect_set(fetch_day)
    ).first()
    delivery_log = change.read(
        _DELIVERIES,
        col(PARTITION_COLUMN).isin({day // _DAYS_PER_PARTITION for day in batch_days}),
    )
    is_match_candidate = (
        col("is_first")
        & fetched_micros.between(min_micros, max_micros)
        & fetch_day.isin(batch_days)
    )
    seen_keys = delivery_log.where(is_match_candidate).select(
        *_FETCH_KEY, lit(True).alias("seen")
    )
    deliveries = (
        timestamped_bars.groupBy(*_FETCH_KEY)
        .agg(
            count("*").alias("copies"),
            bool_and(finite_or_null("price_close").isNull()).alias("is_blank"),
        )
        .join(seen_keys, _FETCH_KEY, "left")
        .withColumn("is_first", isnull("seen"))
    )
    return change.append(_DELIVERIES, deliveries).rows
