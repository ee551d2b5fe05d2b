"""Table access for jobs, backed by raw input data and the published store."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lowtide.functions.text import sector_or_default
from lowtide.operators.income import (
    PERIOD_KEY,
    get_latest_statements,
    income_rows,
    upsert_income,
)
from lowtide.operators.latest import get_latest_per_key
from lowtide.operators.prices import (
    get_latest_priced_rows,
    deduplicate_bars_by_stock,
    deduplicate_bars_by_ticker,
    get_price_rows_on,
    build_price_table,
    with_finite_prices,
)
from lowtide.operators.splits import get_latest_splits
from lowtide.operators.spreading import Census, KeyCounts, read_with_min_partitions
from lowtide.settings import DEFAULTS, Settings
from lowtide.sinks.store import PARTITION_COLUMN, Transaction, Store
from lowtide.sources.landing import is_landed, read_landed
from lowtide.sources.symbols import listings
from lowtide.tables import (
    PRICE_BARS,
    STATEMENT_PAYLOADS,
    STOCK_DATA,
    STOCK_INCOME_DATA,
    STOCK_SPLITS,
    STOCKS_MASTER,
    SYMBOL_LINES,
    Table,
)
from lowtide.workspace import materialize_bucketed, create_empty_df, make_scratch_path


class Market:
    """Provides access to the raw data in ``data_dir`` and the tables published in the store.

    Published tables are read from a store snapshot taken when this object is created. Unpublished
    tables are derived from the raw data, so any report can also run standalone.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self._published = self.store.snapshot() if settings.store_dir else None

    @cached_property
    def store(self) -> Store:
        """The store that jobs publish to."""
        return Store(
            self.spark,
            self.settings.store_dir or make_scratch_path(self.spark, "store"),
        )

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a store transaction. Subsequent reads through this object see the transaction's writes."""
        with self.store.change() as txn:
            self._published = txn
            yield txn

    def landed(self, table: Table) -> DataFrame:
        """Read a raw table from the data directory."""
        return read_landed(self.spark, self.data_dir, table)

    def landed_or_empty(self, table: Table) -> DataFrame:
        """Read an optional raw table, returning an empty DataFrame if it is missing."""
        if is_landed(self.spark, self.data_dir, table):
            return self.landed(table)
        return create_empty_df(self.spark, table.schema)

    def listings(self) -> DataFrame:
        """Return the parsed symbol file records, with any validation error in ``fault``."""
        return listings(self.landed(SYMBOL_LINES), self.settings.banned_characters)

    def splits(self) -> DataFrame:
        """Return the announced splits for stocks in the master table, empty if there are no split notices."""
        return get_latest_splits(self.landed_or_empty(STOCK_SPLITS), self.master())

    def master(self) -> DataFrame:
        """Return the stock master table."""
        return self._published_or_landed(STOCKS_MASTER)

    def sectors(self) -> DataFrame:
        """Return each stock's ticker, S&P 500 flag and ``sector``, with a default for blank sectors."""
        return self.master().select(
            "stock_id", "ticker", sector_or_default().alias("sector"), "sp500_flag"
        )

    @cached_property
    def fetch_census(self) -> Census:
        """Skew statistics for the raw bars: the total row count and the hot tickers."""
        return Census.of(self.landed(PRICE_BARS), "ticker")

    def reuse_fetch_counts(self, key_counts: KeyCounts) -> None:
        """Set ``fetch_census`` from precomputed per-ticker counts of all raw bars."""
        self.fetch_census = Census.of(self.landed(PRICE_BARS), "ticker", key_counts)

    def fetches(self) -> DataFrame:
        """Read all raw bars in partitions small enough for each task to shuffle all of its rows."""
        read_fn = partial(read_landed, data_dir=self.data_dir, table=PRICE_BARS)
        return read_with_min_partitions(self.spark, self.fetch_census.rows, read_fn)

    def bars(self) -> DataFrame:
        """Return the latest bar per ticker and day, including unknown tickers, without NaN or infinite prices."""
        return with_finite_prices(
            deduplicate_bars_by_ticker(self.fetches(), self.fetch_census)
        )

    def bars_since_start(self) -> DataFrame:
        """Return ``bars`` on or after the start date."""
        return self.bars().where(col("price_date") >= self.settings.start_date)

    def stock_bars(self) -> DataFrame:
        """Return the deduplicated, unrounded bars used to build the price table."""
        return deduplicate_bars_by_stock(
            self.fetches(), self.fetch_census, self.master(), self.settings.start_date
        )

    def saved_stock_bars(self) -> DataFrame:
        """Materialize the prices from ``stock_bars`` for jobs that scan them more than once."""
        bars_df = self.stock_bars().drop("fetched_at")
        return materialize_bucketed(
            bars_df, "stock_id", self.fetch_census.tasks, "stock-bars"
        )

    def prices(self) -> DataFrame:
        """Return the price table."""
        if self._is_published(STOCK_DATA):
            return self._published.read(STOCK_DATA)
        return build_price_table(self.stock_bars())

    def price_series(self) -> DataFrame:
        """Return ``prices`` in bounded-size partitions keyed by stock, for per-stock window functions."""
        if self._is_published(STOCK_DATA):
            return self._published.read_by_key(STOCK_DATA, "stock_id")
        return self.prices()

    def day_prices(self) -> DataFrame:
        """Return the price table rows for the price date."""
        price_date = self.settings.price_date
        if self._is_published(STOCK_DATA):
            month_df = self._published.read(
                STOCK_DATA, col(PARTITION_COLUMN) == price_date.replace(day=1)
            )
            return month_df.where(col("price_date") == price_date)
        return get_price_rows_on(self.stock_bars(), price_date)

    def last_prices(self) -> DataFrame:
        """Return each stock's latest price row with a non-null close, as of the price date."""
        if self._is_published(STOCK_DATA):
            as_of_df = self.prices().where(
                col("price_date") <= self.settings.price_date
            )
            return get_latest_per_key(
                as_of_df.dropna(subset="price_close"), ["stock_id"], by=["price_date"]
            )
        return get_latest_priced_rows(self.stock_bars(), self.settings.price_date)

    def downloads(self) -> DataFrame:
        """Return the raw statement payloads, deduplicated by ticker and fetch time."""
        return self.landed(STATEMENT_PAYLOADS).dropDuplicates(["ticker", "fetched_at"])

    def statements(self) -> DataFrame:
        """Return each stock's latest statement payload, parsed."""
        return get_latest_statements(self.landed(STATEMENT_PAYLOADS), self.master())

    def stored_income(self) -> DataFrame:
        """Return the published income table, falling back to the copy in the data directory."""
        return self._published_or_landed(STOCK_INCOME_DATA)

    def given_income(self) -> DataFrame:
        """Return the data directory's income rows for stocks whose ID and ticker match the master table."""
        matched_stocks_df = self.landed_or_empty(STOCKS_MASTER).join(
            self.master(), ["stock_id", "ticker"], "left_semi"
        )
        return self.landed(STOCK_INCOME_DATA).join(
            matched_stocks_df, "stock_id", "left_semi"
        )

    def fresh_income(self) -> DataFrame:
        """Return the published income table, falling back to the periods in the latest statement payloads."""
        if self._is_published(STOCK_INCOME_DATA):
            return self.stored_income()
        return income_rows(self.statements())

    def income_history(self) -> DataFrame:
        """Merge all known periods, preferring the latest payloads, then the income table, then its raw copy.

        A reload keeps only the few years the payloads cover, so older periods still come from the raw copy.
        """
        if not self._is_published(STOCK_INCOME_DATA):
            return upsert_income(self.stored_income(), self.fresh_income())
        stored_df = self.stored_income()
        if is_landed(self.spark, self.data_dir, STOCK_INCOME_DATA):
            stored_df = (
                self.given_income()
                .join(stored_df, PERIOD_KEY, "left_anti")
                .unionByName(stored_df)
            )
        statements_df = get_latest_statements(
            self.landed_or_empty(STATEMENT_PAYLOADS), self.master()
        )
        return upsert_income(stored_df, income_rows(statements_df))

    def _is_published(self, table: Table) -> bool:
        return self._published is not None and self._published.has(table)

    def _published_or_landed(self, table: Table) -> DataFrame:
        return (
            self._published.read(table)
            if self._is_published(table)
            else self.landed(table)
        )
