"""Test financial statement and income reports against hand-computed rows."""

from datetime import date

from tests.builders import (
    at,
    make_statement_row,
    make_period_entry,
    make_stock,
    make_income_rows,
)
from tests.comparison import assert_rows

Y22, Y23, Y24, Y25 = (date(year, 12, 31) for year in range(2022, 2026))
QUARTER_ENDS = ("2024-03-31", "2024-06-30", "2024-09-30", "2024-12-31")


def years(stock_id: int, *net_incomes, revenue=100, last: int = 2025) -> list[tuple]:
    first_year = last - len(net_incomes) + 1
    return [
        (stock_id, "annual", f"{year}-12-31", revenue, net_income)
        for year, net_income in enumerate(net_incomes, first_year)
    ]


def test_income_report(run):
    amounts = [(2e9, -1e7), (100_000, -1), (0, 5), (-800, -1)]
    rows = [
        (1, "annual", f"{year}-12-31", *pair) for year, pair in enumerate(amounts, 2022)
    ] + years(9, 1)
    assert_rows(
        run(
            "income_report",
            stocks_master=[make_stock(1, "A")],
            stock_income_data=make_income_rows(rows),
        ),
        (1, "A", "annual", Y22, 2, -0.01, "-0.50%", "Not Profitable"),
        (2, "A", "annual", Y23, 0.0001, 0, "0.00%", "Not Profitable"),
        (3, "A", "annual", Y24, 0, 0, "%", "Profitable"),
        (4, "A", "annual", Y25, -0.000001, 0, "0.13%", "Profitable"),
    )


def test_profit_streaks(run):
    rows = make_income_rows(
        years(1, 1, 1, 1, None, 1) + years(2, 1, 1, last=2022) + years(2, 1, 0)
    )
    assert_rows(
        run("profit_streaks", stock_income_data=rows),
        (1, 5, 4, 3, 1, Y25),
        (2, 4, 3, 2, 0, Y25),
    )


def test_revenue_growth(run):
    rows = (
        years(1, 5, last=2022)
        + years(1, 2, revenue=150, last=2023)
        + years(1, 9)
        + years(2, None, 1, revenue=-5)
    )
    assert_rows(
        run("revenue_growth", stock_income_data=make_income_rows(rows)).drop(
            "period_type"
        ),
        (1, Y22, None, None, None),
        (1, Y23, Y22, 50, -3),
        (1, Y25, None, None, None),
        (2, Y24, None, None, None),
        (2, Y25, Y24, None, None),
    )


def test_trailing_twelve_months_and_annual_reconciliation(run):
    rows = [
        (stock_id, "quarterly", end, 25, 2)
        for stock_id in (1, 2)
        for end in QUARTER_ENDS
    ]
    rows += [
        (3, "quarterly", end, 25, None if end == "2024-06-30" else 2)
        for end in (*QUARTER_ENDS, "2025-06-30")
    ]
    rows += years(1, 8, last=2024) + years(2, 7, last=2024) + years(3, 8, 8)
    assert_rows(
        run("trailing_twelve_months", stock_income_data=make_income_rows(rows)),
        (1, Y24, 100, 8, 8),
        (2, Y24, 100, 8, 8),
        (3, Y24, 100, None, None),
    )
    assert_rows(
        run("annual_quarterly_check"),
        (1, Y24, 4, 0, 0, "match"),
        (2, Y24, 4, 0, -1, "mismatch"),
        (3, Y24, 4, None, None, "incomplete"),
        (3, Y25, 1, None, None, "incomplete"),
    )


def test_margins_are_forecast_and_ranked_within_their_sector(run):
    stocks = [
        make_stock(1, "A", sector="Ore"),
        make_stock(2, "B", sector="Ore"),
        make_stock(3, "C", sector="Ore"),
        make_stock(4, "D"),
    ]
    rows = make_income_rows(
        years(1, 10, 30) + years(2, 20, 50) + years(3, 30) + years(4, 5, 900)
    )
    assert_rows(
        run("margin_forecast", stocks_master=stocks, stock_income_data=rows),
        (1, "Ore", Y25, 30, 2, 70),
        (2, "Ore", Y25, 50, 2, 110),
        (3, "Ore", Y25, 30, 2, 70),
        (4, "Uncategorized", Y25, 100, 1, None),
    )
    assert_rows(
        run("sector_margin_rank").where("fiscal_year = 2025"),
        (1, Y25, "Ore", 2025, 30, 3, 2),
        (2, Y25, "Ore", 2025, 50, 3, 1),
        (3, Y25, "Ore", 2025, 30, 3, 2),
        (4, Y25, "Uncategorized", 2025, 900, 1, 1),
    )


def test_statement_pivot(run):
    full_entry = make_period_entry("2025-12-31", 200, 10)
    extra_items = {
        "Gross Profit": 80,
        "Operating Income": 30,
        "Cost Of Revenue": 120,
        "Net Income": 99,
    }
    full_entry["items"] += [
        {"name": name, "value": value} for name, value in extra_items.items()
    ]
    latest_payload = make_statement_row(
        "A",
        [
            full_entry,
            make_period_entry("2025-12-31", 1, 1),
            make_period_entry("soon", 1, 1),
        ],
        [{"period_end": "2024-12-31"}],
        1,
    )
    # The truncated JSON payload is synthetic.
    payloads = [
        latest_payload,
        make_statement_row("A", [make_period_entry("2022-12-31", 1, 1)]),
        make_statement_row("B", [full_entry]),
        ("B", at(1), "{"),
    ]
    assert_rows(
        run("statement_pivot", statement_payloads=payloads),
        ("A", "annual", Y25, 200, 120, 80, 30, 10, 40, 15, 5),
        ("A", "quarterly", Y24, *[None] * 8),
    )


def test_statement_restatements(run):
    amounts_by_hour = {1: (5, None), 2: (5, None), 4: (5, 1), 5: (6, 1)}
    payloads = [
        make_statement_row("A", [make_period_entry("2025-12-31", *pair)], hours=hours)
        for hours, pair in amounts_by_hour.items()
    ]
    assert_rows(
        run(
            "statement_restatements",
            statement_payloads=[*payloads, *payloads, make_statement_row("A", hours=3)],
        ),
        ("A", "annual", Y25, at(4), at(2), 5, 5, None, 1),
        ("A", "annual", Y25, at(5), at(4), 5, 6, 1, 1),
    )


def test_previous_fiscal_year(run):
    payloads = [
        make_statement_row(
            "A",
            [
                make_period_entry("2026-04-21", 1, 1),
                make_period_entry("2026-04-20", 7, 0),
                make_period_entry("2025-04-20", 1, 1),
            ],
        ),
        make_statement_row(
            "B",
            [
                make_period_entry("2025-12-31", 3, None),
                make_period_entry("2024-12-31", 1, 1),
            ],
            [make_period_entry("2026-03-31", 1, 1)],
        ),
    ]
    assert_rows(
        run(
            "previous_fiscal_year",
            stocks_master=[make_stock(1, "A"), make_stock(2, "B")],
            statement_payloads=payloads,
        ),
        (1, "A", date(2026, 4, 20), 7, 0, 0, False),
        (2, "B", Y25, 3, None, 110, None),
    )


def test_tickers_are_loaded_in_batches(run):
    stocks = [make_stock(100 - n, f"T{n:02}") for n in range(40)]
    payloads = [
        make_statement_row("T00", [make_period_entry("2025-12-31")] * 2),
        make_statement_row("T01"),
        ("T25", at(0), "busy"),
    ]
    assert_rows(
        run("income_load_audit", stocks_master=stocks, statement_payloads=payloads),
        (1, "T00", 25, 15, 62.5, 1, 0, 1, 0),
        (2, "T25", 40, 0, 100, 0, 1, 1, 1),
    )
    batch_boundary_df = run("ticker_universe").where("ticker IN ('T24', 'T25')")
    assert_rows(
        batch_boundary_df.select("ticker", "stock_id", "price_batch", "income_batch"),
        ("T24", 76, 1, 1),
        ("T25", 75, 1, 2),
    )
    assert_rows(run("bad_stocks"), (100, "T00", False, True))


def test_issuer_groups(run):
    names = ["Élan Co - Class A", " élan co - Class B", "Elan Co", "Other", "", ""]
    rows = years(2, 7) + years(4, 7) + years(5, 0) + years(6, 0)
    stocks = [make_stock(n, f"T{n}", name) for n, name in enumerate(names, 1)]
    groups_df = run(
        "issuer_groups", stocks_master=stocks, stock_income_data=make_income_rows(rows)
    ).drop("ticker")
    assert_rows(
        groups_df, (1, 1, 3), (2, 1, 3), (3, 3, 1), (4, 1, 3), (5, 5, 1), (6, 6, 1)
    )
