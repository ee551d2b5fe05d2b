"""Per-stock indicator state (*heads*): the latest unrounded values, for incremental updates without the full history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, when
from pyspark.sql.types import ArrayType, DateType, DoubleType, LongType

from lowtide.operators.prices import STORED_VALUE_COLUMNS
from lowtide.tables import columns, optional, required

_RSI_STATE_SCHEMA = columns(
    optional("rises", DoubleType()),
    optional("movement", DoubleType()),
    optional("changes", LongType()),
)
_DATED_HIGH_SCHEMA = columns(
    optional("price_date", DateType()), optional("price_high", DoubleType())
)

# Output schema of ``compute_latest_indicators``.
HEAD_SCHEMA = columns(
    required("stock_id", LongType()),
    optional("price_date", DateType()),
    *(optional(name, DoubleType()) for name in STORED_VALUE_COLUMNS),
    optional("momentum", _RSI_STATE_SCHEMA),
    optional("recent_highs", ArrayType(_DATED_HIGH_SCHEMA)),
)


def build_warmup_bars(heads: DataFrame) -> DataFrame:
    """Build warm-up bars that replace a stock's history: one per recent high, with close and momentum on the latest."""
    is_latest = col("recent.price_date") == col("price_date")
    return heads.withColumn("recent", explode("recent_highs")).select(
        "stock_id",
        "recent.price_date",
        "recent.price_high",
        *(
            when(is_latest, col(name)).alias(name)
            for name in ("price_close", "momentum")
        ),
    )
