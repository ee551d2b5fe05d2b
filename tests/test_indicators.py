"""Tests for RSI and the 52-week high against hand-computed values and reference implementations."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lowtide.operators.indicators import (
    compute_latest_indicators,
    with_indicators,
    with_rsi,
)
from lowtide.operators.series import STOCK_DAILY_SERIES, with_rolling_max, with_ewma
from tests.awkward import BASE_CLOSES


def make_series_df(spark, all_closes):
    rows = [
        (
            stock_id,
            date(1950, 1, 1) + timedelta(days=n),
            *[None if close is None else float(close)] * 3,
        )
        for stock_id, closes in enumerate(all_closes)
        for n, close in enumerate(closes)
    ]
    random.Random(0).shuffle(rows)
    schema = "stock_id long, price_date date, price_close double, price_high double, price_low double"
    return spark.createDataFrame(rows, schema)


def collect_ordered_values(df, column: str) -> list:
    return [
        value
        for (value,) in df.orderBy("stock_id", "price_date").select(column).collect()
    ]


def compute_reference_rsi(closes, period=14) -> list:
    """Compute RSI iteratively from its definition, using Decimal to avoid underflow over long flat periods."""
    gain_sum = abs_change_sum = Decimal(0)
    change_count, rsi_values = 0, []
    for prev_close, close in zip([None, *closes], closes):
        gain_sum, abs_change_sum = (
            total * (period - 1) / period for total in (gain_sum, abs_change_sum)
        )
        if prev_close is not None and close is not None:
            change = Decimal(close - prev_close)
            gain_sum, abs_change_sum, change_count = (
                gain_sum + max(change, 0),
                abs_change_sum + abs(change),
                change_count + 1,
            )
        rsi_values.append(
            float(100 * gain_sum / abs_change_sum)
            if change_count >= period and abs_change_sum
            else None
        )
    return rsi_values


def compute_rolling_max(values, window_size) -> list:
    frames = (
        values[max(0, end - window_size) : end] for end in range(1, len(values) + 1)
    )
    return [
        max((value for value in frame if value is not None), default=None)
        for frame in frames
    ]


def generate_random_walk(length: int, seed: int) -> list:
    rng = random.Random(seed)
    return [
        None if rng.random() < 0.03 else 100 + rng.gauss(0, 5) for _ in range(length)
    ]


@pytest.mark.parametrize(
    ("closes", "last_six"),
    [
        (BASE_CLOSES, [33.5304, 42.8841, 35.6755, 34.1308, 44.4849, 48.8172]),
        (
            [*BASE_CLOSES[:16], None, *BASE_CLOSES[17:]],
            [33.5304, 42.8841, 42.8841, 42.8841, 53.7277, 58.0193],
        ),
        (
            [*BASE_CLOSES[:5], None, *BASE_CLOSES[6:]],
            [None, None, 37.1835, 35.4137, 46.4028, 50.9011],
        ),
        (range(1, 21), [100] * 6),
        (range(20, 0, -1), [0] * 6),
        ([7] * 20, [None] * 6),
        ([None] * 20, [None] * 6),
    ],
)
def test_rsi_matches_hand_computed_values(spark, closes, last_six):
    actual = collect_ordered_values(with_rsi(make_series_df(spark, [closes])), "rsi")
    assert actual == pytest.approx([None] * 14 + last_six, abs=5e-5)


def test_rsi_is_numerically_stable_over_long_series_and_flat_periods(spark):
    all_closes = [
        generate_random_walk(20_000, seed=1),
        [*BASE_CLOSES, *[46] * 9000, *[None] * 9000, 46, 47, 45],
        [1e300 * close for close in BASE_CLOSES]
        + generate_random_walk(1100, seed=2)[:500],
    ]
    periods = {"rsi_2": 2, "rsi_14": 14, "rsi_28": 28}
    rows = (
        with_rsi(make_series_df(spark, all_closes), periods)
        .orderBy("stock_id", "price_date")
        .collect()
    )
    for name, period in periods.items():
        expected = [
            value
            for closes in all_closes
            for value in compute_reference_rsi(closes, period)
        ]
        assert [row[name] for row in rows] == pytest.approx(expected, abs=1e-9)


def test_rsi_rejects_period_below_two(spark):
    with pytest.raises(ValueError, match="at least 2"):
        with_rsi(make_series_df(spark, [BASE_CLOSES]), {"rsi": 1})


def test_ewma_matches_pandas(spark):
    values = generate_random_walk(9000, seed=3)
    ewma_df = with_ewma(
        make_series_df(spark, [values]),
        {"mean": col("price_close")},
        14,
        STOCK_DAILY_SERIES,
    )
    expected = pd.Series(values, dtype=float).ewm(alpha=1 / 14, min_periods=14).mean()
    pd.testing.assert_series_equal(
        pd.Series(collect_ordered_values(ewma_df, "mean"), dtype=float),
        expected,
        rtol=1e-11,
    )


def test_52_week_high_uses_252_bar_window(spark):
    highs = collect_ordered_values(
        with_indicators(make_series_df(spark, [[100, *[10] * 300]])), "week_52_high"
    )
    assert highs == [100] * 252 + [10] * 49


def test_latest_indicators_match_last_row(spark):
    all_closes = [
        generate_random_walk(length, seed=length)
        for length in (1, 14, 15, 16, 251, 252, 253, 5000)
    ]
    all_closes += [
        [*BASE_CLOSES, *[46] * 12_000],
        [*BASE_CLOSES, None],
        [None] * 30,
        [7] * 30,
    ]
    latest_rows = (
        compute_latest_indicators(make_series_df(spark, all_closes))
        .orderBy("stock_id")
        .collect()
    )
    assert [row.rsi for row in latest_rows] == pytest.approx(
        [compute_reference_rsi(closes)[-1] for closes in all_closes]
    )
    assert [row.week_52_high for row in latest_rows] == [
        compute_rolling_max(closes[-252:], 252)[-1] for closes in all_closes
    ]
    assert [row.price_close for row in latest_rows] == [
        closes[-1] for closes in all_closes
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    all_closes=st.lists(
        st.lists(st.none() | st.integers(-3, 6), min_size=1, max_size=40),
        min_size=10,
        max_size=20,
    ),
    length=st.integers(2, 9),
)
def test_rolling_max_and_rsi_match_brute_force(spark, all_closes, length):
    highs_df = with_rolling_max(
        make_series_df(spark, all_closes),
        {"high": col("price_high")},
        length,
        STOCK_DAILY_SERIES,
    )
    rows = (
        with_rsi(highs_df, {"rsi": length}).orderBy("stock_id", "price_date").collect()
    )
    assert [row.high for row in rows] == [
        high for closes in all_closes for high in compute_rolling_max(closes, length)
    ]
    expected = [
        value
        for closes in all_closes
        for value in compute_reference_rsi(closes, length)
    ]
    assert [row.rsi for row in rows] == pytest.approx(expected, abs=1e-9)


def test_rsi_propagates_extreme_price_change_across_blocks(spark):
    closes = [
        *generate_random_walk(508, 1),
        100,
        1e300,
        1e300,
        *generate_random_walk(1200, 2),
    ]
    actual = collect_ordered_values(
        with_rsi(make_series_df(spark, [closes]), {"fast": 2}), "fast"
    )
    assert actual == pytest.approx(compute_reference_rsi(closes, 2))
