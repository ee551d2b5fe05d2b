"""Row builders for small landing tables. All tickers, names, pages and values are synthetic."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lowtide import tables

DAY = date(2026, 4, 20)

LANDED_TABLES = (
    tables.STOCKS_MASTER,
    tables.STOCK_INCOME_DATA,
    tables.PRICE_BARS,
    tables.PRICE_PANELS,
    tables.STATEMENT_PAYLOADS,
    tables.INDEX_PAGES,
    tables.SYMBOL_LINES,
    tables.COMPANY_PROFILES,
    tables.TICKER_LOOKUPS,
    tables.STOCK_SPLITS,
)


def write_landing_tables(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Append one Parquet file to each given table in ``folder``. Other tables are created empty if missing."""
    for table in LANDED_TABLES:
        table_dir = folder / f"{table.name}.parquet"
        if table.name in rows_by_table or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            records = [
                dict(zip(table.schema.names, row, strict=True))
                for row in rows_by_table.get(table.name, ())
            ]
            arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
            pq.write_table(
                arrow_table,
                table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
            )
    return str(folder)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after midnight UTC on the screening date."""
    return datetime(2026, 4, 20, tzinfo=UTC) + timedelta(hours=hours)


def day(days_back: int) -> date:
    """Return the date ``days_back`` days before the screening date."""
    return DAY - timedelta(days=days_back)


def make_stock(
    stock_id: int, ticker: str, name=None, description=None, sector=None, flagged=False
) -> tuple:
    """Build a ``stocks_master`` row."""
    return stock_id, ticker, name, description, sector, flagged


def make_daily_bars(
    ticker: str,
    closes: Sequence,
    highs: Sequence | None = None,
    end: date = DAY,
    hours=22,
) -> list:
    """Build bars for consecutive days through ``end``, all with the same fetch time. Lows equal the closes."""
    dates = [
        end - timedelta(days=days_back) for days_back in reversed(range(len(closes)))
    ]
    bars = zip(dates, closes, highs or closes, closes, strict=True)
    return [(ticker, *bar, at(hours)) for bar in bars]


def make_period_entry(period_end: str | None, revenue=None, net_income=None) -> dict:
    """Build one period entry for a statement payload."""
    items = [
        {"name": "Total Revenue", "value": revenue},
        {"name": "Net Income", "value": net_income},
    ]
    return {"period_end": period_end, "items": items}


def make_statement_row(ticker: str, annual=(), quarterly=(), hours: float = 0) -> tuple:
    """Build a ``statement_payloads`` row."""
    return (
        ticker,
        at(hours),
        json.dumps({"annual": list(annual), "quarterly": list(quarterly)}),
    )


def make_income_rows(rows: Iterable[tuple], first_id: int = 1) -> list[tuple]:
    """Build income rows with sequential IDs from (stock_id, period_type, period_end, revenue, net_income)."""
    return [
        (
            row_id,
            stock_id,
            period_type,
            date.fromisoformat(end),
            *(None if x is None else Decimal(str(x)) for x in amounts),
        )
        for row_id, (stock_id, period_type, end, *amounts) in enumerate(
            rows, start=first_id
        )
    ]


def split(ticker: str, days_back: int, ratio: float | None, hours: float = 0) -> tuple:
    """Build a ``stock_splits`` row effective ``days_back`` days before the screening date."""
    return ticker, day(days_back), ratio, at(hours)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite the files with zeros so that any job that reads them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def make_member_page(*symbols: str) -> str:
    """Build a minimal HTML index membership page that lists the given symbols."""
    return (
        "<table><tr><th>Symbol</th></tr>"
        + "".join(f"<tr><td>{s}</td></tr>" for s in symbols)
        + "</table>"
    )
