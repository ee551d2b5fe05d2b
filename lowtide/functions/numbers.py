"""Numeric expressions for missing values, rounding and percentages."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, rint, try_divide, when
from pyspark.sql.types import DecimalType

from lowtide.functions.columns import ColumnOrName, as_column

# Up to this many digits, the floating-point error from scaling is far below the tolerance around a rounding tie.
_SAFE_DIGITS = 12
_ROUNDING_TIE_THRESHOLD = 0.499


def finite_or_null(value: ColumnOrName, limit: float = math.inf) -> Column:
    """Return the value, or null if it is NaN or its magnitude is at least ``limit``.

    Spark orders NaN above every number, so a NaN would otherwise be returned by ``max`` and pass
    every minimum-price filter.
    """
    return when(F.abs(value) < limit, as_column(value))


def to_decimal(value: ColumnOrName, decimal_type: DecimalType) -> Column:
    """Round a double half away from zero to ``decimal_type``, returning null on overflow.

    The result matches ``try_cast``. That cast converts each double to a string first, so it is only
    used for near ties and very large values; all others take an arithmetic fast path.
    """
    value = as_column(value)
    scaled = value * 10.0**decimal_type.scale
    units = rint(scaled)
    use_fast_path = (F.abs(scaled - units) < _ROUNDING_TIE_THRESHOLD) & (
        F.abs(units) < 10.0**_SAFE_DIGITS
    )
    unit = lit(Decimal(1).scaleb(-decimal_type.scale))
    rounded = units.try_cast("bigint").try_cast(DecimalType(_SAFE_DIGITS, 0)) * unit
    return when(use_fast_path, rounded.try_cast(decimal_type)).otherwise(
        value.try_cast(decimal_type)
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        100.0 * as_column(numerator).cast("double"),
        as_column(denominator).cast("double"),
    )


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage change from ``base`` to ``value``."""
    return percent(as_column(value) - as_column(base), base)


def approx_quantiles(
    value: ColumnOrName, prefix: str, percentiles: Sequence[int]
) -> list[Column]:
    """Return approximate percentile aggregates named like ``<prefix>_p50``: actual values, within 0.1% rank error."""
    quantiles = percentile_approx(value, [pct / 100 for pct in percentiles], 1000)
    return [quantiles[i].alias(f"{prefix}_p{pct}") for i, pct in enumerate(percentiles)]
