"""Net margin and profitability expressions over decimal ``revenue`` and ``net_income`` columns."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, signum, try_divide, try_mod, when
from pyspark.sql.types import DecimalType

from lowtide.functions.columns import ColumnOrName, as_column, null_as_false

DISPLAY_MARGIN_TYPE = DecimalType(10, 2)


def to_billions(amount: ColumnOrName) -> Column:
    """Convert an amount to billions."""
    return as_column(amount).cast("double") / 1e9


def net_margin_pct(
    net_income: ColumnOrName = "net_income", revenue: ColumnOrName = "revenue"
) -> Column:
    """Return the unrounded net margin in percent, or null if either amount is null or revenue is 0.

    Amounts are scaled to whole cents before dividing, so equal ratios produce identical doubles.
    """
    return try_divide(
        (as_column(net_income) * 10_000).cast("double"),
        (as_column(revenue) * 100).cast("double"),
    )


def rounded_margin(decimal_type: DecimalType = DISPLAY_MARGIN_TYPE) -> Column:
    """Return the margin rounded half away from zero to two decimals, or null if it is null or overflows.

    Decimal division also rounds, so the remainder is subtracted first to avoid double rounding.
    """
    dividend = F.abs("net_income") * 20_000 + F.abs("revenue")
    divisor = F.abs("revenue") * 2
    basis_points = try_divide(dividend - try_mod(dividend, divisor), divisor)
    signed_unit = when(has_negative_margin(), lit(Decimal("-0.01"))).otherwise(
        lit(Decimal("0.01"))
    )
    return (basis_points * signed_unit).try_cast(decimal_type)


def format_margin(margin: ColumnOrName) -> Column:
    """Format a rounded margin like ``12.50%``. A null margin yields just ``%``."""
    return concat_ws("", as_column(margin).cast("string"), lit("%"))


def has_negative_margin() -> Column:
    """Return whether the unrounded margin is negative. A null margin yields false."""
    return null_as_false(signum("net_income") * signum("revenue") < 0)


def profitability() -> Column:
    """``Not Profitable`` for a negative margin and ``Profitable`` for any other, even an unknown one."""
    return when(has_negative_margin(), "Not Profitable").otherwise("Profitable")
