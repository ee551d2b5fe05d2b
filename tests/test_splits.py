"""Check that split-adjusted prices match the equivalent series without stock splits."""

import math
from datetime import date

import pytest

from lowtide.plans.market import Market
from lowtide.plans.quality.bars import split_audit
from lowtide.plans.screens.backtest import candidate_backtest
from lowtide.plans.technicals.indicators import split_adjusted_indicators
from tests.builders import (
    DAY,
    at,
    make_daily_bars,
    write_landing_tables,
    split,
    make_stock,
    make_income_rows,
)
from tests.comparison import assert_same_rows

TRUE_CLOSES = [round(40 + 3 * math.sin(n / 3), 2) for n in range(90)]


def landed(data_dir, closes_by_ticker, splits=()) -> str:
    master = [
        make_stock(stock_id, ticker) for stock_id, ticker in enumerate(closes_by_ticker)
    ]
    bars = [
        bar
        for ticker, closes in closes_by_ticker.items()
        for bar in make_daily_bars(ticker, closes)
    ]
    return write_landing_tables(
        data_dir, stocks_master=master, price_bars=bars, stock_splits=splits
    )


def test_prices_are_adjusted_for_forward_and_reverse_splits(spark, tmp_path):
    closes = [*TRUE_CLOSES[:30], None, *TRUE_CLOSES[31:]]
    split_factors = [0.6] * 30 + [0.15] * 30 + [1.5] * 10 + [1] * 20
    unadjusted_closes = [
        close and close * factor for close, factor in zip(closes, split_factors)
    ]
    valid_splits = [
        split("AAA", 59, 4),
        split("AAA", 59, 4),
        split("AAA", 29, 0.1, hours=1),
        split("AAA", 19, 1.5),
    ]
    superseded_splits = [
        split("AAA", 29, 10),
        split("AAA", 9, 2),
        split("AAA", 9, None, hours=1),
    ]
    ignored_splits = [
        split("AAA", -1, 2),
        split("aaa", 5, 2),
        split("AAA", 4, math.nan),
        split("AAA", 3, 0),
    ]
    data_dir = landed(
        tmp_path / "quoted",
        {"AAA": unadjusted_closes},
        valid_splits + superseded_splits + ignored_splits,
    )
    adjusted_df = split_adjusted_indicators(spark, data_dir)
    expected_df = Market(spark, landed(tmp_path / "true", {"AAA": closes})).prices()
    assert_same_rows(adjusted_df.select(*expected_df.columns), expected_df)
    split_events_df = (
        adjusted_df.dropna(subset="step_status")
        .orderBy("price_date")
        .select("split_ratio", "step_status")
    )
    assert split_events_df.collect() == [
        (4, "confirmed"),
        (0.1, "confirmed"),
        (1.5, "confirmed"),
    ]


def test_price_jumps_without_split_records_are_flagged_but_not_adjusted(
    spark, tmp_path
):
    before, after = TRUE_CLOSES[:40], TRUE_CLOSES[41:]
    closes_by_ticker = {
        "SPIKE": [*before, before[-1] * 10, *after],
        "ZERO": [*before, 0, -40, *after],
        "CRASH": [*before, *(close * 0.53 for close in after)],
        "SILENT": [*before, *[None] * 30, *(close / 2 for close in after)],
        "LAST": [*before, before[-1] * 10],
    }
    data_dir = landed(tmp_path, closes_by_ticker)
    unadjusted_df = Market(spark, data_dir).prices()
    adjusted_df = split_adjusted_indicators(spark, data_dir)
    assert_same_rows(adjusted_df.select(*unadjusted_df.columns), unadjusted_df)
    flags = adjusted_df.select("stock_id", "step_status").dropna().collect()
    assert sorted(flags) == [
        (0, "transient"),
        (0, "transient"),
        (2, "suspected"),
        (3, "suspected"),
        (4, "undecided"),
    ]


def test_split_audit_edge_cases(spark, tmp_path):
    closes_by_ticker = {
        "BOTH": [60, None, 0, 10, 10],
        "FLAT": [10, 10],
        "EDGE": [10, 10, 10, 13, 13, 13],
        "NEAR": [10, 12.9999],
    }
    splits = [
        split("BOTH", 3, 2),
        split("BOTH", 1, 3),
        split("BOTH", 4, 5),
        split("FLAT", 0, 2),
    ]
    actual = split_audit(spark, landed(tmp_path, closes_by_ticker, splits)).collect()
    assert sorted(
        (row.stock_id, (DAY - row.price_date).days, *row[2:]) for row in actual
    ) == [
        (0, 1, 6.0, 6.0, "confirmed"),
        (1, 0, 1.0, 2.0, "not_shown"),
        (2, 2, 10 / 13, None, "suspected"),
    ]


def test_backtest_adjusts_for_splits_and_sells_delisted_stocks(spark, tmp_path):
    january = date(2026, 1, 31)
    february = date(2026, 2, 27)
    march = date(2026, 3, 10)
    closes = [
        ("DIP", february, 30),
        ("DIP", march, 15),
        ("GONE", january, 10),
        ("GONE", date(2026, 2, 5), 7),
    ]
    bars = make_daily_bars(
        "DIP", list(range(70, 49, -1)), end=january
    ) + make_daily_bars("PENNY", [5], end=january)
    data_dir = write_landing_tables(
        tmp_path,
        stocks_master=[
            make_stock(1, "DIP"),
            make_stock(2, "GONE"),
            make_stock(3, "PENNY"),
        ],
        stock_income_data=make_income_rows(
            [(1, "annual", "2025-02-01", 9, 1), (1, "annual", "2026-02-01", 9, -1)]
        ),
        price_bars=bars
        + [
            bar
            for ticker, price_date, close in closes
            for bar in make_daily_bars(ticker, [close], end=price_date)
        ],
        stock_splits=[("DIP", date(2026, 2, 14), 2.0, at(0))],
    )
    actual = sorted(candidate_backtest(spark, data_dir).collect())
    assert [(*row[:5], list(row[5:])) for row in actual] == [
        ("candidates", january, february, 1, 1, pytest.approx([1.2, 1.2, 1.2])),
        ("candidates", february, march, 0, 0, pytest.approx([1, 1.2, 1.2])),
        ("market", january, february, 2, 2, pytest.approx([0.95, 0.95, 1])),
        ("market", february, march, 1, 0, pytest.approx([0.5, 0.475, 1])),
    ]
