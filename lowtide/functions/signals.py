"""Signals derived from stored price rows: RSI band and pullback from the 52-week high."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, when

from lowtide.functions.columns import ColumnOrName, as_column
from lowtide.functions.numbers import percent

OVERSOLD_RSI = 30
OVERBOUGHT_RSI = 70
UNKNOWN = "Unknown"

# RSI bands by inclusive upper bound. Dashboards filter on these exact spellings.
RSI_LEVELS = (
    (20, "Extremely Oversold"),
    (OVERSOLD_RSI, "Oversold"),
    (OVERBOUGHT_RSI, "Neutral"),
    (80, "Overbrought"),
    (100, "Extremely Overbrought"),
)

# Pullback categories and the bin edges between them, in percent below the 52-week high.
PULLBACK_CATEGORIES = ("Near High", "Mild", "Moderate", "Deep", "Severe")
PULLBACK_EDGES = (5, 10, 20, 40)


def is_oversold(rsi: ColumnOrName = "rsi") -> Column:
    """Return whether the RSI is in one of the two oversold bands."""
    return as_column(rsi) <= OVERSOLD_RSI


def is_overbought(rsi: ColumnOrName = "rsi") -> Column:
    """Return whether the RSI is in one of the two overbought bands."""
    return as_column(rsi) > OVERBOUGHT_RSI


def mean_rsi(rsi: ColumnOrName = "rsi") -> Column:
    """Return an aggregate expression for the unrounded mean of the non-null RSI values."""
    return avg(as_column(rsi).cast("double"))


def rsi_level(
    rsi: ColumnOrName = "rsi", levels: Sequence[tuple[int, str]] = RSI_LEVELS
) -> Column:
    """Return the RSI band label, or ``Unknown`` if the RSI is null or out of range."""
    bands = (when(as_column(rsi).between(0, upper), label) for upper, label in levels)
    return coalesce(*bands, lit(UNKNOWN))


def dip() -> Column:
    """Return the close minus the 52-week high, normally 0 or negative."""
    return col("price_close") - col("week_52_high")


def dip_pct() -> Column:
    """Return the dip as a percentage of the 52-week high, or null if the high is null or 0."""
    return percent(dip(), "week_52_high")


def high_ratio() -> Column:
    """Return the ratio of the close to the 52-week high, capped at 1."""
    ratio = try_divide(
        col("price_close").cast("double"), col("week_52_high").cast("double")
    )
    return when(ratio > 1, 1.0).otherwise(ratio)


def pullback_category(edges: Sequence[Decimal | int] = PULLBACK_EDGES) -> Column:
    """Return the pullback category. Decimal comparison puts a close exactly on an edge in the deeper category."""
    *labels, deepest_label = PULLBACK_CATEGORIES
    close = col("price_close")
    high = col("week_52_high")
    signed_close = when(high < 0, -close).otherwise(close)
    category = when(close.isNull() | high.isNull() | (high == 0), UNKNOWN)
    for edge, label in zip(edges, labels, strict=True):
        category = category.when(
            signed_close > F.abs(high) * remaining_fraction_after_pullback(edge), label
        )
    return category.otherwise(deepest_label)


def remaining_fraction_after_pullback(pullback_pct: Decimal | int) -> Column:
    """Return the exact fraction of a price that remains after a drop of ``pullback_pct`` percent."""
    return lit(1 - Decimal(str(pullback_pct)) / 100)
