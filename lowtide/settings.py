"""Per-run job configuration."""

from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from lowtide.functions.signals import PULLBACK_EDGES
from lowtide.sources.symbols import BANNED_CHARACTERS


@dataclass(frozen=True)
class Settings:
    """Configuration passed to every job along with its input directory.

    Attributes:
        store_dir: Directory that tables are published to. If unset, a job publishes to a new directory under
            ``spark.checkpoint.dir`` and reports derive their tables from the landed data.
        start_date: First day of price history. Affects RSI, which depends on all prior price changes.
        price_date: Trading day used by the screen and the purge.
        period_end: Fiscal year end used by the screen and the purge.
        min_price: A stock closing at or below this price is a penny stock.
        max_rsi: Maximum RSI for a candidate.
        min_pullback_pct: Minimum percentage that a candidate must close below its 52-week high.
        pullback_edges: Lower bounds, in percent below the high, of mild, moderate, deep and severe pullbacks.
        banned_characters: Symbols containing any of these are excluded from the master table.
        holdout_date: Models train on data known before this date and score dates on or after it.
        jdbc_url: URL of the SQL database that ``database_publish`` reloads.
        jdbc_chunk_size: Number of rows per JDBC batch.
        jdbc_connections: Maximum number of tasks writing to the database concurrently.
        target_store_dir: Target store that ``rekeyed_publish`` writes to. If unset, a new directory is used.
        stream_interval: Trigger interval at which a stream polls for new files, such as ``"1 minute"``. If
            unset, a stream processes the available files and stops.
    """

    store_dir: str | None = None
    start_date: date = date(2023, 1, 1)
    price_date: date = date(2026, 4, 20)
    period_end: date = date(2025, 12, 31)
    min_price: Decimal = Decimal(5)
    max_rsi: Decimal = Decimal(35)
    min_pullback_pct: Decimal = Decimal(20)
    pullback_edges: tuple[Decimal | int, ...] = PULLBACK_EDGES
    banned_characters: str = BANNED_CHARACTERS
    holdout_date: date = date(2025, 7, 1)
    jdbc_url: str | None = field(default=None, repr=False)
    jdbc_chunk_size: int = 50_000
    jdbc_connections: int = 8
    target_store_dir: str | None = None
    stream_interval: str | None = None


DEFAULTS = Settings()
