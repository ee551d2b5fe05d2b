"""Test stock screens and technical reports against hand-computed rows."""

from datetime import date

import pytest

from tests.builders import (
    DAY,
    make_daily_bars,
    day,
    make_statement_row,
    make_period_entry,
    write_landing_tables,
    make_stock,
)
from tests.comparison import assert_rows

YEAR_END = date(2025, 12, 31)
DOWN_PCT = -100 * 14 / 24


@pytest.fixture
def market(tmp_path):
    """Write landing tables where DOWN falls and UP rises for 14 days, so only the last day has an RSI (0 and 100)."""
    net_incomes = {"DOWN": 10, "UP": -1, "PENNY": 1}
    write_landing_tables(
        tmp_path / "data",
        stocks_master=[
            make_stock(1, "DOWN", sector="Ore", flagged=True),
            make_stock(2, "UP", sector="Ore"),
            make_stock(3, "PENNY", sector=" "),
            make_stock(4, "NONE"),
        ],
        price_bars=make_daily_bars("DOWN", range(24, 9, -1))
        + make_daily_bars("UP", range(10, 25))
        + make_daily_bars("PENNY", [4, 5]),
        statement_payloads=[
            make_statement_row(
                ticker, [make_period_entry("2025-12-31", 100, net_income)]
            )
            for ticker, net_income in net_incomes.items()
        ],
    )


def test_ticker_detail(run, market):
    detail_df = run("ticker_detail")
    assert_rows(
        detail_df.select(detail_df.columns[:11]),
        (
            1,
            "DOWN",
            None,
            "Ore",
            DAY,
            10,
            0,
            24,
            "Extremely Oversold",
            DOWN_PCT,
            "Severe",
        ),
        (
            2,
            "UP",
            None,
            "Ore",
            DAY,
            24,
            100,
            24,
            "Extremely Overbrought",
            0,
            "Near High",
        ),
        (3, "PENNY", None, " ", DAY, 5, None, 5, "Unknown", 0, "Near High"),
        (4, "NONE", None, None, None, None, None, None, "Unknown", None, "Unknown"),
    )
    assert_rows(
        detail_df.select("stock_id", *detail_df.columns[11:]),
        (1, YEAR_END, 100, 10, 10, "Profitable"),
        (2, YEAR_END, 100, -1, -1, "Not Profitable"),
        (3, YEAR_END, 100, 1, 1, "Profitable"),
        (4, None, None, None, None, "Profitable"),
    )


def test_ticker_lookup_answers(run, market):
    lookups = [
        (1, " down ", None),
        (2, "DOWN", day(8)),
        (3, "UP", day(-9)),
        (4, "UP", day(15)),
        (5, None, DAY),
    ]
    assert_rows(
        run("ticker_lookup_answers", ticker_lookups=lookups),
        (1, 1, "ok", DAY, 10, 0, 24, DOWN_PCT),
        (2, 1, "ok", day(8), 18, None, 24, -25),
        (3, 2, "ok", DAY, 24, 100, 24, 0),
        (4, 2, "no_prices", *[None] * 5),
        (5, None, "unknown_ticker", *[None] * 5),
    )


def test_screen_funnel(run, market):
    funnel_df = run(
        "screen_funnel",
        stocks_master=[
            make_stock(5, "SILENT"),
            make_stock(6, "JUNE"),
            make_stock(7, "BLANK"),
        ],
        price_bars=make_daily_bars("SILENT", [9])
        + make_daily_bars("JUNE", [9])
        + make_daily_bars("BLANK", [None]),
        statement_payloads=[
            make_statement_row("JUNE", [make_period_entry("2025-06-30")]),
            make_statement_row("BLANK", [make_period_entry("2025-12-31")]),
        ],
    )
    outcomes = "passed not_profitable penny_stock no_price_row no_annual_statement other_period_end no_close"
    assert_rows(funnel_df.drop("ticker"), *enumerate(outcomes.split(), 1))


def test_oversold_candidates(run, market):
    closes = {"EDGE": 80, "NEAR": 80.0001, "NIL": 50}
    candidates_df = run(
        "oversold_candidates",
        stocks_master=[make_stock(n, ticker) for n, ticker in enumerate(closes, 5)],
        price_bars=[
            bar
            for ticker, last_close in closes.items()
            for bar in make_daily_bars(ticker, [*range(100, 86, -1), last_close])
        ],
        statement_payloads=[
            make_statement_row(
                ticker,
                [make_period_entry("2025-12-31", 100, 0 if ticker == "NIL" else 9)],
            )
            for ticker in closes
        ],
    )
    assert_rows(
        candidates_df,
        ("EDGE", None, None, 80, 100, 0, 9, "9.00%", -20, 1),
        ("DOWN", None, "Ore", 10, 24, 0, 10, "10.00%", DOWN_PCT, 2),
    )


def test_screen_history_uses_point_in_time_fiscal_year(run, market):
    turnaround = make_statement_row(
        "UP",
        [
            make_period_entry("2026-04-20", None, 1),
            make_period_entry("2025-04-20", 100, -1),
        ],
        hours=1,
    )
    assert_rows(
        run("screen_history", statement_payloads=[turnaround]).where(
            "price_date >= '2026-04-19'"
        ),
        (day(1), 1, "DOWN", 11, None, YEAR_END, 10, 1),
        (DAY, 1, "DOWN", 10, 0, YEAR_END, 10, 1),
        (DAY, 2, "UP", 24, 100, DAY, None, 2),
    )
    assert_rows(
        run(
            "candidate_changes", price_bars=make_daily_bars("DOWN", [9, 5], end=day(-2))
        ),
        (1, DAY, "DOWN", "entered", 10, 0),
        (1, day(-2), "DOWN", "left", 5, 0),
    )


def test_market_breadth(run, market):
    assert_rows(
        run("market_breadth").where(
            "price_date IN ('2026-04-06', '2026-04-19', '2026-04-20')"
        ),
        (day(14), 2, 0, 0, 2, 0, 0, None, 0),
        (day(1), 3, 1, 1, 2, 0, 0, None, 0),
        (DAY, 3, 2, 1, 2, 1, 1, 50, 1),
    )


def test_sector_reports(run, market):
    assert_rows(
        run("sector_summary"),
        ("sector_index", "Ore", "member", 1, 1, 0, DOWN_PCT),
        ("sector_index", "Ore", "other", 1, 0, 100, 0),
        ("sector_index", "Uncategorized", "other", 1, 0, None, 0),
        ("sector", "Ore", "All", 2, 1, 50, DOWN_PCT / 2),
        ("sector", "Uncategorized", "All", 1, 0, None, 0),
        ("index", "All", "member", 1, 1, 0, DOWN_PCT),
        ("index", "All", "other", 2, 0, 100, 0),
        ("total", "All", "All", 3, 1, 50, 0),
    )
    assert_rows(
        run("sector_relative_pullback").where("price_date = '2026-04-20'"),
        (1, DAY, "Ore", DOWN_PCT, 2, DOWN_PCT / 2),
        (2, DAY, "Ore", 0, 2, DOWN_PCT / 2),
        (3, DAY, "Uncategorized", 0, 1, 0),
    )
    assert_rows(
        run("top_oversold_by_sector"),
        (DAY, "Ore", 1, "DOWN", 0, 10),
        (DAY, "Ore", 2, "UP", 100, 24),
    )


def test_rsi_band_transitions(run, market):
    assert_rows(
        run("rsi_band_transitions"),
        ("Unknown", "Unknown", 27, 3, 27 / 29),
        ("Unknown", "Extremely Oversold", 1, 1, 1 / 29),
        ("Unknown", "Extremely Overbrought", 1, 1, 1 / 29),
    )


def test_pullback_category_boundaries_and_forward_returns(run):
    bars = make_daily_bars("A", [100, 95.01, 95, 90, 80, 60, None, 114])
    assert_rows(
        run(
            "pullback_categories", stocks_master=[make_stock(1, "A")], price_bars=bars
        ).drop("stock_id", "price_date"),
        *[(0, 0, "Near High")] * 2,
        (-4.99, -4.99, "Near High"),
        (-5, -5, "Mild"),
        (-10, -10, "Moderate"),
        (-20, -20, "Deep"),
        (-40, -40, "Severe"),
        (None, None, "Unknown"),
    )
    assert_rows(
        run("signal_forward_returns"),
        (5, "Unknown", "Near High", 1, 0, -40, -40, -40),
        (5, "Unknown", "Mild", 1, 1, 20, 20, 20),
    )


def test_closed_and_open_episodes_and_round_trips(run):
    bars = make_daily_bars(
        "A", [*range(24, 7, -1), 8, 500, *range(450, 0, -50), *[None] * 60, 50, 1]
    )
    oversold_df = run(
        "oversold_episodes", stocks_master=[make_stock(1, "A")], price_bars=bars
    )
    assert_rows(
        oversold_df.drop("lowest_rsi"),
        (1, day(75), day(72), 4, day(75), 8, False),
        (1, DAY, DAY, 1, DAY, 1, True),
    )
    assert_rows(
        run("rsi_round_trips"),
        (1, day(75), 10, day(71), 500, 4900, 8),
        (1, DAY, 1, None, None, None, 1),
    )
    assert_rows(
        run("drawdown_episodes"),
        ("A", day(89), 24, day(73), 8, 200 / 3, 17, day(71)),
        ("A", day(71), 500, DAY, 1, 99.8, 11, None),
    )


def test_monthly_bars(run):
    closes = {date(2026, 1, 31): [8, 10, None], date(2026, 2, 9): [12], DAY: [6]}
    bars = [
        bar
        for end, series in closes.items()
        for bar in make_daily_bars("A", series, end=end)
    ]
    assert_rows(
        run("monthly_bars", price_bars=bars),
        ("A", date(2026, 1, 1), 3, 10, 8, 10, None),
        ("A", date(2026, 2, 1), 1, 12, 12, 12, 20),
        ("A", date(2026, 4, 1), 1, 6, 6, 6, None),
    )


def test_rsi_with_one_gain_and_one_loss_across_timeframes(run):
    closes = [*[10] * 13, 24, 11]
    multi_week_bars = [
        bar
        for n, close in enumerate(reversed(closes))
        for bar in make_daily_bars("W", [1, close], end=day(7 * n + 1))
    ]
    rsi_by_period_df = run(
        "rsi_by_period", price_bars=make_daily_bars("A", closes) + multi_week_bars
    ).where("price_date = '2026-04-20'")
    assert_rows(rsi_by_period_df, ("A", DAY, 100 * 7 / 20, 100 * 12 / 25, 50, None))
    expected_ewma = 13 / sum((13 / 14) ** lag for lag in range(14))
    assert_rows(
        run("rsi_components").where("ticker = 'A' AND price_date >= '2026-04-19'"),
        ("A", day(1), 14, 14, 0, None, None),
        ("A", DAY, -13, 0, 13, expected_ewma, expected_ewma),
    )
    recent_weeks_df = run("weekly_rsi").where(
        "ticker = 'W' AND week_start >= '2026-04-06'"
    )
    assert_rows(recent_weeks_df, ("W", day(14), 24, None), ("W", day(7), 11, 50))


def test_week_52_range(run):
    bars = make_daily_bars("A", [90, 50, 50, 10, *[None] * 247, 30, 20])
    assert_rows(
        run("week_52_range", price_bars=bars).where("price_date >= '2026-04-19'"),
        ("A", day(1), 90, 10, day(252), 251, 0.25),
        ("A", DAY, 50, 10, day(250), 250, 0.25),
    )
