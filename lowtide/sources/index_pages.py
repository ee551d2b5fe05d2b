"""Parse saved web pages whose first table lists index members under a ``Symbol`` header.

Only flat tables with a closing tag are supported. Anything else is rejected with a reason, because
an incorrect member list would change stored flags. See ``html_tables`` for other layouts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    explode,
    get,
    inline,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from lowtide.functions.columns import null_as_false
from lowtide.functions.text import normalize_index_symbol
from lowtide.operators.latest import get_latest_per_key

SYMBOL_HEADING = "Symbol"

# An unterminated tag consumes the remaining input. Otherwise the match would fail and be retried at every "<".
_REST_OF_TAG_PATTERN = r"[^>]*(?:>|\z)"
_UP_TO_LAST_TAG_PATTERN = r"(?s)\A.*>"
_QUOTED_VALUE_PATTERN = r"""=\s*(?:"[^"<>]*"|'[^'<>]*')"""
_SPAN_ATTRIBUTE_PATTERN = r"(?i)<[a-z][^<>]*[\s/](?:col|row)span[\s=/>]"
_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"


def parse_pages(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each page into ``tickers`` in table order or a rejection ``reason``, retaining ``passthrough_cols``."""
    table = col("halves")[0]
    rows = col("rows")
    symbol_index = col("place")
    cells = transform(
        F.slice(rows, 2, size(rows)),
        lambda row: _extract_text(get(_extract_cells(row), symbol_index)),
    )
    reject_reason = (
        when(isnull("halves"), "no_table")
        .when(size("halves") < 2, "unclosed")
        .when(table.rlike(_build_opening_tag_pattern("table")), "nested")
        .when(
            regexp_replace(table, _QUOTED_VALUE_PATTERN, "= ").rlike(
                _SPAN_ATTRIBUTE_PATTERN
            ),
            "spanning",
        )
        .when(~null_as_false(symbol_index >= 0), "no_symbol_header")
        .when(size("symbols") == 0, "no_members")
    )
    tickers = when(
        isnull("fault"),
        transform("symbols", lambda symbol: normalize_index_symbol(symbol)),
    )
    parse_result = struct(tickers.alias("tickers"), col("fault").alias("reason"))
    after_opening_tag = get(
        split(
            regexp_extract("html", _UP_TO_LAST_TAG_PATTERN, 0),
            _build_opening_tag_pattern("table"),
            2,
        ),
        1,
    )
    headers = transform(_extract_cells(get(rows, 0)), _extract_text)
    return (
        pages.withColumn(
            "halves", split(after_opening_tag, _build_closing_tag_pattern("table"), 2)
        )
        .withColumn("rows", _extract_elements(table, "tr"))
        .withColumn("place", (array_position(headers, SYMBOL_HEADING) - 1).cast("int"))
        .withColumn("symbols", F.filter(cells, lambda text: text != ""))
        .withColumn("fault", reject_reason)
        # The generator blocks predicate pushdown, so downstream filters on the result do not repeat the parsing.
        .select(
            "page_id",
            "url",
            "fetched_at",
            *passthrough_cols,
            inline(array(parse_result)),
        )
    )


def extract_member_lists(pages: DataFrame) -> DataFrame:
    """Return the successfully parsed pages with their ``tickers``."""
    return parse_pages(pages).where(isnull("reason")).drop("reason")


def get_current_members(pages: DataFrame) -> DataFrame:
    """Return the tickers on the latest valid page per URL, with the number of ``urls`` that list each one."""
    latest_pages = get_latest_per_key(
        extract_member_lists(pages), ["url"], by=["fetched_at", "page_id"]
    )
    members = latest_pages.select(explode(array_distinct("tickers")).alias("ticker"))
    return members.groupBy("ticker").agg(count("*").alias("urls"))


def _build_opening_tag_pattern(tag: str) -> str:
    return rf"(?i)<{tag}(?=[\s/>]){_REST_OF_TAG_PATTERN}"


def _build_closing_tag_pattern(tag: str) -> str:
    return rf"(?i)</{tag}\s*>"


def _extract_elements(html: Column, tag: str) -> Column:
    """Extract the inner HTML of each ``tag`` element. An unclosed element ends where the next one starts."""
    pattern = rf"(?s){_build_opening_tag_pattern(tag)}(.*?)(?={_build_closing_tag_pattern(tag)}|{_build_opening_tag_pattern(tag)}|\z)"
    return regexp_extract_all(html, lit(pattern), 1)


def _extract_cells(row: Column) -> Column:
    return _extract_elements(row, "t[dh]")


def _extract_text(cell: Column) -> Column:
    return regexp_replace(
        regexp_replace(cell, f"<{_REST_OF_TAG_PATTERN}", ""), _TRIM_PATTERN, ""
    )
