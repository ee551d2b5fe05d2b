"""Adjust prices for announced stock splits and validate price jumps against them.

Prices are adjusted only for announced splits, because closes alone cannot distinguish a real 50% drop
from a split. Price changes that look like splits are flagged instead, with these statuses:

- ``confirmed`` or ``not_shown``: a split is announced, and the price change does or does not roughly match its ratio.
- ``suspected``: no split is announced, but the price jumps and the level shift holds across the surrounding bars.
- ``transient``: the price jumps, but the level shift does not hold, as with a bad tick.
- ``undecided``: the price jumps too close to either end of the series to classify.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    product,
    try_divide,
    when,
)

from lowtide.functions.columns import null_as_false
from lowtide.functions.numbers import finite_or_null
from lowtide.operators.latest import get_latest_per_key
from lowtide.operators.prices import attach_stock_ids
from lowtide.operators.series import preceding_frame, cumulative_frame
from lowtide.tables import PRICE_COLUMNS, PRICE_LIMIT

JUMP_RATIO = Decimal("1.3")
TOLERANCE = Decimal("0.15")

_BARS_BEFORE, _BARS_AFTER = 3, 2


def get_latest_splits(announcements: DataFrame, master: DataFrame) -> DataFrame:
    """Return the latest announced ``ratio`` per stock and ``effective_date``. An invalid ratio cancels the split."""
    active_splits_df = get_latest_per_key(
        announcements, ["ticker", "effective_date"]
    ).where(finite_or_null("ratio") > 0)
    return attach_stock_ids(active_splits_df, master).select(
        "stock_id", "effective_date", "ratio"
    )


def with_split_factors(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``split_factor`` and ``split_ratio`` to ``bars``, which must have one row per stock and date.

    ``split_factor`` is the product of all split ratios after the bar, up to the stock's last bar. ``split_ratio``,
    on bars with a positive close, is the product of those since the previous such bar, or null if there are none.
    """
    events_df = bars.unionByName(
        splits.withColumnRenamed("effective_date", "price_date"),
        allowMissingColumns=True,
    )
    is_bar = isnull("ratio")
    has_positive_close = col("price_close") > 0
    descending_window = Window.partitionBy("stock_id").orderBy(
        desc("price_date"), asc_nulls_first("ratio")
    )
    annotated_df = events_df.withColumns(
        {
            "_has_taken_effect": bool_or(is_bar).over(
                cumulative_frame(descending_window)
            ),
            "_shown_on": F.min(when(has_positive_close, col("price_date"))).over(
                cumulative_frame(descending_window)
            ),
        }
    )
    split_columns = {
        "split_factor": coalesce(
            product("ratio").over(preceding_frame(descending_window)), lit(1.0)
        ),
        "split_ratio": when(
            has_positive_close,
            product("ratio").over(Window.partitionBy("stock_id", "_shown_on")),
        ),
    }
    return (
        annotated_df.where("_has_taken_effect")
        .withColumns(split_columns)
        .where(is_bar)
        .select(*bars.columns, *split_columns)
    )


def with_step_status(
    bars: DataFrame, jump_ratio: Decimal = JUMP_RATIO, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Add ``step`` (previous positive close / current close) and ``step_status`` to ``with_split_factors`` output.

    The status is null for an ordinary price change. Bars without a positive close are skipped.
    """
    close = col("price_close")
    has_positive_close = null_as_false(close > 0)
    window = Window.partitionBy("stock_id", has_positive_close).orderBy("price_date")
    closes_before = [
        lag(close, offset).over(window) for offset in range(1, _BARS_BEFORE + 1)
    ]
    closes_after = [
        close,
        *(lead(close, offset).over(window) for offset in range(1, _BARS_AFTER + 1)),
    ]

    def has_price_gap(left: list[Column], right: list[Column]) -> Column:
        lows, highs = (
            [agg_fn(array(*closes)) for closes in (left, right)]
            for agg_fn in (array_min, array_max)
        )
        return (lows[0] >= highs[1] * jump_ratio) | (lows[1] >= highs[0] * jump_ratio)

    step = when(
        has_positive_close,
        try_divide(closes_before[0].cast("double"), close.cast("double")),
    )
    matches_split_ratio = try_divide(step, "split_ratio").between(
        float(1 - tolerance), float(1 + tolerance)
    )
    status = (
        when(step.isNull(), None)
        .when(
            isnotnull("split_ratio"),
            when(matches_split_ratio, "confirmed").otherwise("not_shown"),
        )
        .when(~has_price_gap(closes_before[:1], closes_after[:1]), None)
        .when(closes_before[-1].isNull() | closes_after[-1].isNull(), "undecided")
        .when(has_price_gap(closes_before, closes_after), "suspected")
        .otherwise("transient")
    )
    return bars.withColumns({"step": step, "step_status": status})


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Back-adjust the prices in ``with_split_factors`` output to the share basis of each stock's last bar."""
    return bars.withColumns(
        {
            name: finite_or_null(try_divide(name, "split_factor"), PRICE_LIMIT)
            for name in PRICE_COLUMNS
        }
    )
