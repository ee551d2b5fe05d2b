"""Parse index members from arbitrary HTML: nested tables, spanning cells, entities and malformed markup.

Most pages are simple and are parsed with built-in Spark functions in ``index_pages``. Regular expressions cannot
handle nesting, so the remaining pages fall back to Python's HTML parser. The UDF only extracts the cells;
Spark expressions select the table, its header and the symbols.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    forall,
    get,
    isnotnull,
    isnull,
    lower,
    pandas_udf,
    regexp_extract,
    struct,
    transform,
    when,
)

from lowtide.functions.columns import ColumnOrName, null_as_false
from lowtide.sources.index_pages import parse_pages
from lowtide.workspace import materialize

SYMBOL_HEADINGS = ("symbol", "ticker", "ticker symbol")

_IGNORED_TAGS = frozenset({"script", "style", "sup"})
_MAX_COLSPAN = 1000
_MAX_ROWSPAN = 65534
_CELLS_SCHEMA = """array<struct<
    table: int, number: int, column: bigint, width: int, own_text: string, nested_text: string,
    is_open: boolean, is_table_closed: boolean
>>"""

# Detect pages that the regex parser may have misread. Markup is only checked up to the end of the first table.
_PLAIN_TICKER_PATTERN = r"\A(?!(?:SYMBOL|TICKER)\z)[A-Z0-9-]+\z"
_UP_TO_TABLE_END_PATTERN = r"(?is)\A.*?</table"
_COMPLEX_MARKUP_PATTERN = "(?is)" + "|".join(
    [
        r"<!--(?![^<>]*-->)|<[^a-z/!]|<!\[",  # a comment containing tags, or a "<" that does not start a tag
        r"<(script|style|title|textarea|xmp|iframe|noembed|noframes|plaintext)\b(?![^<]*</\1)",  # tags in raw text
        r"<sup\b|\A(?>.*?<table).*<(?:script|style)\b",  # elements whose text must be ignored
        r"""=\s*(?:"[^"<>]*[<>]|'[^'<>]*[<>])""",  # an angle bracket in an attribute value
        r">\s*(?:ticker|(?!(?-i:Symbol)\s*<)symbol)",  # another candidate for the symbol header
    ]
)


@dataclass
class _Cell:
    width: int
    height: int
    own_text: list[str] = field(default_factory=list)
    nested_text: list[str] = field(default_factory=list)


@dataclass
class _Table:
    rows: list[list[_Cell]] = field(default_factory=lambda: [[]])
    open_cell: _Cell | None = None
    closed: bool = False


class _TableParser(HTMLParser):
    """Collects a page's tables in document order."""

    def __init__(self):
        super().__init__()
        self.tables: list[_Table] = []
        self._open: list[_Table] = []
        self._muted = False

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append(_Table())
            self._open.append(self.tables[-1])
        elif tag in _IGNORED_TAGS:
            self._muted = True
        elif self._open and tag == "tr":
            self._open[-1].rows.append([])
            self._open[-1].open_cell = None
        elif self._open and tag in ("td", "th"):
            attr_map = dict(attrs)
            cell = _Cell(
                _parse_span(attr_map.get("colspan"), _MAX_COLSPAN),
                _parse_span(attr_map.get("rowspan"), _MAX_ROWSPAN),
            )
            self._open[-1].rows[-1].append(cell)
            self._open[-1].open_cell = cell
            self._muted = False

    def handle_endtag(self, tag):
        if tag in _IGNORED_TAGS:
            self._muted = False
        elif self._open and tag in ("td", "th", "tr", "table"):
            self._open[-1].open_cell = None
            if tag == "table":
                self._open.pop().closed = True

    def handle_data(self, data):
        if self._muted or not self._open or self._open[-1].open_cell is None:
            return
        self._open[-1].open_cell.own_text.append(data)
        if len(self._open) > 1 and self._open[-2].open_cell:
            self._open[-2].open_cell.nested_text.append(data)


def _parse_span(value: str | None, max_span: int) -> int:
    try:
        return min(max(int(value), 1), max_span)
    except (TypeError, ValueError):
        return 1


def _iter_positioned_cells(table: _Table) -> Iterator[tuple[int, _Cell]]:
    """Yield (start column, cell) pairs, skipping columns occupied by a rowspan from an earlier row."""
    next_free_row: dict[int, int] = {}
    for row_index, row in enumerate(table.rows):
        column = 0
        for cell in row:
            while next_free_row.get(column, 0) > row_index:
                column += 1
            yield column, cell
            next_free_row.update(
                dict.fromkeys(
                    range(column, column + cell.width), row_index + cell.height
                )
            )
            column += cell.width


def _parse_cells(html: str | None) -> list[dict]:
    parser = _TableParser()
    # HTMLParser fails on a malformed marked section; browsers treat it as a comment.
    parser.feed((html or "").replace("<![", "<! ["))
    return [
        {
            "table": table_index,
            "number": cell_index,
            "column": column,
            "width": cell.width,
            "own_text": " ".join("".join(cell.own_text).split()),
            "nested_text": " ".join("".join(cell.nested_text).split()),
            "is_open": cell is table.open_cell,
            "is_table_closed": table.closed,
        }
        for table_index, table in enumerate(parser.tables)
        for cell_index, (column, cell) in enumerate(_iter_positioned_cells(table))
    ]


def with_member_table(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with a ``table`` struct as in ``member_table``. Symbols may already be normalized to tickers."""
    has_complex_markup = regexp_extract("html", _UP_TO_TABLE_END_PATTERN, 0).rlike(
        _COMPLEX_MARKUP_PATTERN
    )
    is_simple = (
        null_as_false(
            forall("tickers", lambda ticker: ticker.rlike(_PLAIN_TICKER_PATTERN))
        )
        & ~has_complex_markup
    )
    classified_pages = materialize(
        parse_pages(pages, "html").withColumn("html", when(~is_simple, col("html"))),
        "pages",
    )
    regex_result = struct(
        coalesce("tickers", array()).alias("symbols"),
        isnull("reason").alias("complete"),
    )
    simple_pages = classified_pages.where(isnull("html")).withColumn(
        "table", regex_result
    )
    complex_pages = classified_pages.where(isnotnull("html")).withColumn(
        "table", member_table("html")
    )
    return simple_pages.union(complex_pages).drop("html", "tickers", "reason")


def member_table(html: ColumnOrName) -> Column:
    """Return the ``symbols`` of the first table with a symbol header, and whether it was closed (``complete``)."""
    return _evaluate_once(extract_table_cells(html), _find_first_member_table)


def extract_table_cells(html: ColumnOrName) -> Column:
    """Extract every cell of a page with its start column, grouped by table in document order."""

    @pandas_udf(_CELLS_SCHEMA)
    def parse_batch(pages: pd.Series) -> pd.Series:
        return pd.Series([_parse_cells(page) for page in pages])

    return parse_batch(html)


def _find_first_member_table(cells: Column) -> Column:
    def extract_symbols(header: Column) -> Column:
        def is_symbol(cell: Column) -> Column:
            is_below = (
                (cell.table == header.table)
                & (cell.column == header.column)
                & (cell.number > header.number)
            )
            # Skip cells wider than the header (banner rows) and unclosed cells (truncated symbols).
            return (
                is_below
                & ~_is_symbol_heading(cell)
                & (cell.width <= header.width)
                & ~cell.is_open
            )

        symbols = array_remove(
            transform(F.filter(cells, is_symbol), _get_cell_text), ""
        )
        return struct(
            symbols.alias("symbols"),
            null_as_false(header.is_table_closed).alias("complete"),
        )

    return _evaluate_once(get(F.filter(cells, _is_symbol_heading), 0), extract_symbols)


def _is_symbol_heading(cell: Column) -> Column:
    return lower(cell.own_text).isin(*SYMBOL_HEADINGS)


def _get_cell_text(cell: Column) -> Column:
    return when(cell.own_text != "", cell.own_text).otherwise(cell.nested_text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than once per cell."""
    return transform(array(value), func)[0]
