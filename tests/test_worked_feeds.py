"""Test raw feed ingestion and data quality checks against hand-computed rows. Malformed input is synthetic."""

from math import inf, nan

from tests.builders import (
    DAY,
    at,
    make_daily_bars,
    day,
    make_statement_row,
    make_period_entry,
    make_member_page,
    make_stock,
    make_income_rows,
)
from tests.comparison import assert_rows


def test_bar_anomalies(run):
    bars = (
        make_daily_bars("A", [10, 15, 0, nan, 22.6])
        + make_daily_bars("A", [-1], hours=1)
        + [("B", DAY, inf, 4, 6, at(0))]
    )
    assert_rows(
        run("bar_anomalies", price_bars=bars),
        ("A", day(2), "not_positive"),
        ("A", DAY, "jump"),
        *(
            ("B", DAY, anomaly)
            for anomaly in ("too_large", "high_below_low", "close_outside_range")
        ),
    )


def test_bar_revisions(run):
    polled_bars = [
        bar
        for hour, close in enumerate([1, 1, 4, nan, None, 50])
        for bar in make_daily_bars("A", [close], hours=hour)
    ]
    revisions_df = run(
        "bar_revisions", price_bars=polled_bars * 2 + make_daily_bars("B", [1]) * 2
    )
    assert_rows(revisions_df, ("A", DAY, 6, 3, at(0), at(5), 1, 50, 3))


def test_price_gaps_and_stale_prices(run):
    bars = make_daily_bars("A", [None, 7, 7, None, nan, 7, 7, 7]) + make_daily_bars(
        "B", [2] * 4, end=day(3)
    )
    assert_rows(
        run("price_gaps", price_bars=bars + make_daily_bars("C", [None])),
        ("A", day(4), day(3), 2, False),
        ("B", day(2), DAY, 3, True),
    )
    assert_rows(run("stale_prices"), ("A", day(6), DAY, 5, 7, True))


def test_raw_rows_are_validated_against_table_constraints(run):
    lines = [
        "Symbol",
        "a|One",
        "A|Two",
        "|None",
        "A.B",
        "L" * 17,
        f"N|{'n' * 256}",
        " ",
        "File Creation Time",
    ]
    entries = [
        make_period_entry("2025-12-31", 1e18, 1),
        make_period_entry("2025-12-31", None, -1),
        make_period_entry("2025-02-30"),
    ]
    violations_df = run(
        "check_column_rules",
        stocks_master=[make_stock(1, "A")],
        stock_income_data=make_income_rows(
            [(1, "annual", "2025-12-31", 1, 1), (9, "annual", "2025-12-31", 1, 1)]
        ),
        symbol_lines=[("f", n, text) for n, text in enumerate(lines, 1)],
        company_profiles=[("Z", at(0), None, "s" * 129)] * 2
        + [("A", at(0), None, "é" * 128)],
        price_bars=make_daily_bars("A", [nan]) * 2 + make_daily_bars(" a", [-1e14]),
        statement_payloads=[make_statement_row("A", entries)] * 2,
    )
    assert_rows(
        violations_df,
        *(
            (rule, 6, 1)
            for rule in (
                "ticker_required",
                "ticker_length",
                "name_length",
                "amount_range",
            )
        ),
        ("sector_length", 3, 2),
        ("price_range", 3, 1),
        ("period_end_required", 3, 1),
    )
    assert_rows(
        run("check_foreign_keys"),
        ("price_bars", " a", 1, 1),
        ("company_profiles", "Z", 2, None),
        ("stock_income_data", "9", 1, None),
    )
    assert_rows(
        run("check_unique_keys"),
        ("stock_data", "A", "2026-04-20", 2),
        ("stock_income_data", "A", "annual 2025-12-31", 2),
        ("stocks_master", "A", "", 2),
    )
    assert_rows(
        run("symbol_rejects"),
        ("f", 3, "A", "repeated"),
        ("f", 4, "", "empty_symbol"),
        ("f", 5, "A.B", "banned_character"),
        ("f", 6, "L" * 17, "symbol_too_long"),
        ("f", 7, "N", "name_too_long"),
    )


def test_sector_history(run):
    profiles = [
        ("A", at(n), f"v{n}", sector)
        for n, sector in enumerate(["Ore", " ", "Ore", "ore", None, "Ore"])
    ]
    assert_rows(
        run("sector_history", company_profiles=profiles * 2),
        ("A", at(0), at(3), "Ore", 2),
        ("A", at(3), at(5), "ore", 1),
        ("A", at(5), None, "Ore", 1),
    )


def test_index_membership_over_time(run):
    snapshots = {
        -72: make_member_page("A"),
        -60: "Error",
        -50: make_member_page("A"),
        -24: make_member_page("B", "X.Y", "Z"),
    }
    history_df = run(
        "index_membership_history",
        stocks_master=[make_stock(1, "A"), make_stock(2, "b ")],
        price_bars=make_daily_bars("A", list(range(40, 20, -1))),
        index_pages=[
            (n, "u", at(hours), html)
            for n, (hours, html) in enumerate(snapshots.items())
        ],
    )
    added_members = [("u", ticker, at(-24), None, 1) for ticker in ("B", "X-Y", "Z")]
    assert_rows(history_df, ("u", "A", at(-72), at(-24), 2), *added_members)
    assert_rows(run("index_member_breadth"), (day(3), 1, 1, 0), (day(2), 1, 1, 0))
    assert_rows(
        run("unmatched_index_members"),
        ("X-Y", 1, "banned_character"),
        ("Z", 1, "not_in_master"),
    )
    assert_rows(run("index_members").select("stock_id"), (2,))
