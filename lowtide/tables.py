"""Schema and key definitions for the store and landing tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE_TYPE = DecimalType(18, 4)
RSI_TYPE = DecimalType(6, 2)
AMOUNT_TYPE = DecimalType(20, 2)

# Absolute values at or above these limits overflow the decimal types.
PRICE_LIMIT = 10.0 ** (PRICE_TYPE.precision - PRICE_TYPE.scale)
AMOUNT_LIMIT = 10.0 ** (AMOUNT_TYPE.precision - AMOUNT_TYPE.scale)

# Maximum lengths of the master table's string columns, in code points.
MAX_TICKER_LENGTH = 16
MAX_NAME_LENGTH = 255
MAX_SECTOR_LENGTH = 128

ANNUAL = "annual"
QUARTERLY = "quarterly"
PERIOD_TYPES = (ANNUAL, QUARTERLY)

PRICE_COLUMNS = ("price_close", "price_high", "price_low")
AMOUNT_COLUMNS = ("revenue", "net_income")


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, constraints and storage layout.

    Attributes:
        schema: The table schema. If None, it is inferred from the DataFrame being written.
        key: Primary key columns, used to match rows in upserts.
        also_unique: Additional columns with a unique constraint.
        defaults: Default values for columns missing from a write.
        newest_by: Version column for upserts, where the highest value wins. If None, the last write wins.
        sorted_by: Sort order within each file, which enables data skipping for filters on these columns.
        partitioned_by: SQL expression over the key that defines the partition directories, for partition pruning.
        max_lengths: Maximum lengths of string columns, in code points.
    """

    name: str
    schema: StructType | None = None
    key: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    newest_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    partitioned_by: str | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)


def required(name: str, data_type: DataType) -> StructField:
    """Create a non-nullable field."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Create a nullable field."""
    return StructField(name, data_type, nullable=True)


def columns(*fields: StructField) -> StructType:
    """Build a schema from the given fields."""
    return StructType(list(fields))


STOCKS_MASTER = Table(
    "stocks_master",
    columns(
        required("stock_id", LongType()),
        required("ticker", StringType()),
        optional("ticker_name", StringType()),
        optional("ticker_description", StringType()),
        optional("ticker_sector", StringType()),
        required("sp500_flag", BooleanType()),
    ),
    key=("stock_id",),
    also_unique=("ticker",),
    defaults={"sp500_flag": False},
    max_lengths={
        "ticker": MAX_TICKER_LENGTH,
        "ticker_name": MAX_NAME_LENGTH,
        "ticker_sector": MAX_SECTOR_LENGTH,
    },
)

# Rows purged from the master table. Their IDs are never reused for another stock.
RETIRED_STOCKS = Table("retired_stocks", STOCKS_MASTER.schema, key=STOCKS_MASTER.key)

STOCK_DATA = Table(
    "stock_data",
    columns(
        required("stock_id", LongType()),
        required("price_date", DateType()),
        optional("price_close", PRICE_TYPE),
        optional("price_high", PRICE_TYPE),
        optional("price_low", PRICE_TYPE),
        optional("rsi", RSI_TYPE),
        optional("week_52_high", PRICE_TYPE),
    ),
    key=("stock_id", "price_date"),
    sorted_by=("price_date",),
    partitioned_by="trunc(price_date, 'month')",
)

STOCK_INCOME_DATA = Table(
    "stock_income_data",
    columns(
        required("id", LongType()),
        required("stock_id", LongType()),
        required("period_type", StringType()),
        required("period_end", DateType()),
        optional("revenue", AMOUNT_TYPE),
        optional("net_income", AMOUNT_TYPE),
    ),
    key=("stock_id", "period_type", "period_end"),
    also_unique=("id",),
    max_lengths={"period_type": 32},
)

PRICE_BARS = Table(
    "price_bars",
    columns(
        required("ticker", StringType()),
        required("price_date", DateType()),
        optional("price_close", DoubleType()),
        optional("price_high", DoubleType()),
        optional("price_low", DoubleType()),
        required("fetched_at", TimestampType()),
    ),
)

PRICE_PANELS = Table(
    "price_panels",
    columns(
        required("panel_id", LongType()),
        required("fetched_at", TimestampType()),
        optional("requested", ArrayType(StringType())),
        optional("body", StringType()),
    ),
)

STATEMENT_PAYLOADS = Table(
    "statement_payloads",
    columns(
        required("ticker", StringType()),
        required("fetched_at", TimestampType()),
        optional("payload", StringType()),
    ),
)

INDEX_PAGES = Table(
    "index_pages",
    columns(
        required("page_id", LongType()),
        required("url", StringType()),
        required("fetched_at", TimestampType()),
        optional("html", StringType()),
    ),
)

SYMBOL_LINES = Table(
    "symbol_lines",
    columns(
        required("file_name", StringType()),
        required("line_no", LongType()),
        required("line_text", StringType()),
    ),
)

COMPANY_PROFILES = Table(
    "company_profiles",
    columns(
        required("ticker", StringType()),
        required("fetched_at", TimestampType()),
        optional("ticker_description", StringType()),
        optional("ticker_sector", StringType()),
    ),
)

STOCK_SPLITS = Table(
    "stock_splits",
    columns(
        required("ticker", StringType()),
        required("effective_date", DateType()),
        optional("ratio", DoubleType()),
        required("fetched_at", TimestampType()),
    ),
)

TICKER_LOOKUPS = Table(
    "ticker_lookups",
    columns(
        required("lookup_id", LongType()),
        optional("ticker", StringType()),
        optional("as_of_date", DateType()),
    ),
)
