"""String expressions for normalizing tickers, sectors and other text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import isnull, translate, trim, when

from lowtide.functions.columns import ColumnOrName, as_column

DEFAULT_SECTOR = "Uncategorized"


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only spaces. Tabs and other whitespace count as content."""
    return isnull(text) | (trim(text) == "")


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only, so that Unicode case mapping cannot produce a false ticker match."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalize_ticker(raw_ticker: ColumnOrName) -> Column:
    """Trim and uppercase a ticker to match the ticker master."""
    return ascii_upper(trim(raw_ticker))


def normalize_index_symbol(symbol: ColumnOrName) -> Column:
    """Convert a symbol from an index page to the price feed's format: ``abc.b`` becomes ``ABC-B``."""
    return ascii_upper(translate(symbol, ".", "-"))


def sector_or_default(sector: ColumnOrName = "ticker_sector") -> Column:
    """Return the sector unchanged, or ``DEFAULT_SECTOR`` if it is blank."""
    return when(is_blank(sector), DEFAULT_SECTOR).otherwise(as_column(sector))
