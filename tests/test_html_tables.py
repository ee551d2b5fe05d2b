"""Tests for parsing index members from arbitrary HTML layouts. All pages, including malformed ones, are synthetic."""

import pytest
from pyspark.sql.functions import inline, isnull, lit, transform

from lowtide.functions.text import normalize_index_symbol
from lowtide.plans.universe.index import (
    index_constituents,
    index_page_rejects,
    index_tables_any_layout,
)
from lowtide.sources import html_tables
from lowtide.sources.html_tables import (
    member_table,
    extract_table_cells,
    with_member_table,
)
from lowtide.sources.landing import read_landed
from lowtide.tables import INDEX_PAGES
from lowtide.workspace import create_literal_df
from tests.awkward import index_pages
from tests.builders import at, write_landing_tables, make_member_page
from tests.comparison import assert_same_rows

HEADER = "<tr><th>Sector</th><th>Symbol</th></tr>"

COMPLETE_PAGES = {
    "notice first": (
        "<table><tr><td>Under review</td></tr></table>"
        + make_member_page("A")
        + make_member_page("B"),
        ["A"],
    ),
    "no members": (make_member_page() + make_member_page("REMOVED"), []),
    "inside a layout table": (
        f"<table><tr><td>{make_member_page('A', 'B')}</td></tr></table>",
        ["A", "B"],
    ),
    "empty inside a layout table": (
        f"<table><tr><td>{make_member_page()}</td></tr><tr><td>Footer</td></tr></table>",
        [],
    ),
    "table in another cell": (
        f"<table>{HEADER}<tr><td>{make_member_page('X')}</td><td>A</td></tr></table>",
        ["A"],
    ),
    "table in a symbol cell": (
        make_member_page("<table><tr><td>A</td></tr></table>", "B<table><td>x</table>"),
        ["A", "B"],
    ),
    "rowspan": (
        f"<table>{HEADER}<tr><td rowspan=2>Fuel<td>A<tr><td>B<tr><td>Ore<td>C</table>",
        ["A", "B", "C"],
    ),
    "colspan": (
        "<table><tr><th colspan=2>Name<th>Symbol<tr><td><td><td>A<tr><td colspan=2><td>B</table>",
        ["A", "B"],
    ),
    "banner": (
        '<table><tr><th>Symbol<th>Name<tr><td>A<td>x<tr><td colspan="2">End</table>',
        ["A"],
    ),
    "two header rows": (
        f"<table><tr><th colspan=2>Members</th></tr>{HEADER}<tr><td><td>A{HEADER}</table>",
        ["A"],
    ),
    "entities": (
        make_member_page("&nbsp;A&amp;B&#46;C ", "D<sup>[1]</sup>"),
        ["A&B.C", "D"],
    ),
    "comments and scripts": (
        f"<!-- {make_member_page('X')} --><script>'<table>'</script>{make_member_page('A')}",
        ["A"],
    ),
    "odd markup": (
        '<![oops]></td><TABLE><TR><TH title="a>b">ticker<TR><TD colspan=x>A</TABLE>',
        ["A"],
    ),
}


@pytest.fixture
def read_member_table(spark):
    """Return a function that parses a page into its symbols and a table completeness flag."""
    return (
        lambda html: create_literal_df(spark, html=html)
        .select(member_table("html"))
        .first()[0]
    )


def test_extract_table_cells_returns_cells_from_all_tables(spark):
    html = f"<table><td>Notice</table><table>{HEADER}<tr><td rowspan=2>Fuel<td>A<tr><td>B</table>"
    page_df = create_literal_df(spark, html=html)
    cells = (
        page_df.select(inline(extract_table_cells("html")))
        .select("table", "column", "own_text")
        .collect()
    )
    assert cells == [
        (0, 0, "Notice"),
        (1, 0, "Sector"),
        (1, 1, "Symbol"),
        (1, 0, "Fuel"),
        (1, 1, "A"),
        (1, 1, "B"),
    ]


@pytest.mark.parametrize("layout", COMPLETE_PAGES)
def test_extracts_member_symbols(read_member_table, layout):
    html, symbols = COMPLETE_PAGES[layout]
    assert read_member_table(html) == (symbols, True)


def test_truncated_page_returns_only_complete_symbols(read_member_table):
    assert read_member_table(make_member_page("AAA", "BBB").split("B</td>")[0]) == (
        ["AAA"],
        False,
    )
    assert (
        read_member_table(None)
        == read_member_table("<p>Service unavailable")
        == ([], False)
    )


def test_job_counts_listings_and_skips_empty_pages(spark, tmp_path):
    html_pages = [
        make_member_page("a.b", "A-B", "&nbsp;"),
        None,
        "",
        make_member_page("C").removesuffix("</table>"),
    ]
    data_dir = write_landing_tables(
        tmp_path,
        index_pages=[(n, "list", at(0), html) for n, html in enumerate(html_pages)],
    )
    actual_df = index_tables_any_layout(spark, data_dir).drop("url", "fetched_at")
    assert sorted(actual_df.collect()) == [(0, "A-B", 2, True), (3, "C", 1, False)]


def test_python_parser_is_only_a_fallback_and_symbols_match(
    spark, samples, tmp_path, monkeypatch
):
    edge_case_pages = [
        make_member_page("A<!-- <b>B -->", "C<script>D</script>"),
        make_member_page("A", "Symbol", "B  C"),
        make_member_page("A<sup>1</sup>"),
        make_member_page('<a title="x>B">A</a>'),
        "<table><tr><th>Ticker</th><th>Symbol</th></tr><tr><td>A</td><td>B</td></tr></table>",
        *(html for html, _ in COMPLETE_PAGES.values()),
    ]
    edge_case_dir = write_landing_tables(
        tmp_path,
        index_pages=index_pages()
        + [(-n, "a", at(0), html) for n, html in enumerate(edge_case_pages, 1)],
    )
    pages_df = read_landed(spark, str(samples / "sf0.1"), INDEX_PAGES).union(
        read_landed(spark, edge_case_dir, INDEX_PAGES)
    )
    columns = (
        "page_id",
        transform("table.symbols", lambda symbol: normalize_index_symbol(symbol)),
        "table.complete",
    )
    expected = (
        pages_df.withColumn("table", member_table("html")).select(*columns).collect()
    )
    assert sorted(with_member_table(pages_df).select(*columns).collect()) == sorted(
        expected
    )

    monkeypatch.setattr(html_tables, "member_table", lambda html: lit(None))
    assert (
        with_member_table(pages_df).where(isnull("table")).count() < len(expected) / 4
    )


def test_lenient_parser_matches_strict_parser_and_recovers_rejected_pages(
    spark, samples
):
    data_dir = str(samples / "sf0.1")
    lenient_df = index_tables_any_layout(spark, data_dir)
    rejects_df = index_page_rejects(spark, data_dir)
    assert_same_rows(
        lenient_df.join(rejects_df, "page_id", "left_anti").drop("complete"),
        index_constituents(spark, data_dir),
    )
    recovered = set(
        lenient_df.join(rejects_df, "page_id").select("reason", "complete").collect()
    )
    assert recovered >= {
        ("spanning", True),
        ("no_symbol_header", True),
        ("unclosed", False),
    }
